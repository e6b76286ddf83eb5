"""A compressed index of many short sequences for backward search."""

from __future__ import annotations

import numpy as np

WORD = np.uint64(64)


class Bits:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view("<u8")
        self.words = packed
        self.before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int32))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts of any symbol before any place of a sequence, one row of bits for each binary digit."""

    def __init__(self, sequence: np.ndarray, kinds: int):
        self.levels: list[tuple[int, Bits]] = []
        for digit in range(max(int(kinds - 1).bit_length(), 1) - 1, -1, -1):
            bits = (sequence >> digit & 1).astype(bool)
            self.levels.append((digit, Bits(bits)))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        self.start = self.descend(np.arange(kinds), np.zeros(kinds, np.int64))

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> digit & 1, bits.zeros + ones, at - ones)
        return at


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by sorting prefixes of doubling length."""
    rank, step = codes.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-step] = rank[step:] + 1
        keys = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(keys, kind="stable")
        new = np.append(0, np.cumsum(np.diff(keys[order]) != 0))
        rank = np.empty_like(rank)
        rank[order] = new
        step *= 2
        if new[-1] == len(rank) - 1 or step >= len(rank):
            return order


class FMIndex:
    """Finds which stretches of other sequences occur in indexed ones of a smaller owner.

    ``sequences`` hold symbols from 1 to ``kinds`` - 1, each row its first
    ``sizes`` ones.
    """

    def __init__(self, sequences: np.ndarray, sizes: np.ndarray, owners: np.ndarray, kinds: int):
        rows, width = sequences.shape
        closed = np.column_stack([sequences, np.zeros(rows, sequences.dtype)])
        used = np.arange(width + 1) <= sizes[:, None]
        closed[np.arange(rows), sizes] = 0
        text, owner = closed[used], np.repeat(owners, sizes + 1)
        ends = text == 0
        # Each sequence ends with a sign of its own, so that no two suffixes are equal.
        order = suffix_array(np.where(ends, np.cumsum(ends) - 1, text + rows))
        self.size = len(text)
        self.tree = WaveletTree(text[order - 1], kinds)
        self.shift = np.append(0, np.cumsum(np.bincount(text, minlength=kinds)))[:kinds] - self.tree.start
        self.least = [owner[order]]
        while 2 << (len(self.least) - 1) <= self.size:
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))
        self.flat = np.concatenate(self.least)
        self.level = np.append(0, np.cumsum([len(x) for x in self.least]))

    def smallest_owner(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest owner of the suffixes from ``first`` up to ``last``, which are not none."""
        power = np.frexp((last - first).astype(np.float64))[1] - 1
        return np.minimum(self.flat[self.level[power] + first], self.flat[self.level[power] + last - (1 << power)])

    def first_match(self, sequences: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
        """For each sequence the first place where ``length`` symbols start that a smaller owner has too, or -1.

        A window is searched from its end. Where the search fails, no window
        that holds both that place and the end can match, and the next one
        starts behind it.
        """
        found = np.full(len(sequences), -1)
        row = np.flatnonzero(sizes >= length)
        place = np.zeros(len(row), np.int64)
        at = place + length - 1
        first, last = np.zeros(len(row), np.int64), np.full(len(row), self.size)
        while len(row):
            symbol = sequences[row, at]
            first, last = (self.tree.descend(symbol, x) + self.shift[symbol] for x in (first, last))
            some = last > first
            some[some] = self.smallest_owner(first[some], last[some]) < owners[row[some]]
            done = some & (at == place)
            found[row[done]] = place[done]
            place = np.where(some, place, at + 1)
            at = np.where(some, at - 1, place + length - 1)
            first, last = np.where(some, first, 0), np.where(some, last, self.size)
            on = ~done & (place + length <= sizes[row])
            row, place, at, first, last = row[on], place[on], at[on], first[on], last[on]
        return found
