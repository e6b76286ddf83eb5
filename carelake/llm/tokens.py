"""Byte-level BPE for whole columns of text.

A column is cut into words by array operations, each distinct word is encoded
once, and the words' ids are put back by position. The ids are those that the
``tokenizers`` library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from carelake.llm.common import binary_array, raw_bytes

#: How the vocabulary's tokenizer cuts a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE, UNASSIGNED, NONE = range(6)
CACHED_WORDS = 400_000


def default_vocabulary() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of each Unicode code point; unassigned ones may have a class in a newer Unicode."""
    kinds = {"L": LETTER, "N": NUMBER}
    found = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))
        found[code] = UNASSIGNED if kind == "Cn" else kinds.get(kind[0], OTHER)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F:
            found[code] = SPACE
    return found


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, the number of words before each text (and in all), and the
    texts that hold unassigned characters, whose words are uncertain."""
    data, offsets = raw_bytes(texts)
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64), np.zeros(len(texts), bool)
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.zeros(len(code) + 1, np.int64)
    np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), out=at[1:])
    edges = np.searchsorted(at, offsets)
    edge = np.zeros(len(code) + 4, bool)
    edge[edges] = True
    edge[len(code) :] = True
    kind = character_classes()[code]
    before = np.concatenate([[NONE], kind[:-1]])
    before[edge[: len(code)]] = NONE
    blank = kind == SPACE
    word_next = np.append(~blank[1:], False) & ~edge[1 : len(code) + 1]
    joined = (before == SPACE) & (np.concatenate([[0], code[:-1]]) == 0x20)
    begin = np.where(blank, (before != SPACE) | word_next, (before != kind) & ~joined)

    quote = np.flatnonzero((code == 0x27) & begin)
    if len(quote):
        ahead = np.concatenate([code, [0, 0, 0]])
        one, two = ahead[quote + 1], ahead[quote + 2]
        inside = ~edge[quote + 1]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        pair = one * 256 + np.minimum(two, 255)
        long = inside & ~edge[quote + 2] & np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        begin = np.append(begin, [True] * 3)
        begin[quote[short | long] + 1] = False
        begin[quote[long] + 2] = False
        begin[quote[short] + 2] = True
        begin[quote[long] + 3] = True
        begin = begin[: len(code)]

    first = np.flatnonzero(begin)
    words = binary_array(data, np.append(at[first], len(data)))
    unsure = np.zeros(len(texts), bool)
    odd = np.flatnonzero(kind == UNASSIGNED)
    if len(odd):
        unsure[np.searchsorted(edges, odd, "right") - 1] = True
    return words, np.searchsorted(first, edges), unsure


class Coder:
    """Encodes and decodes columns with one vocabulary; keeps the codes of words it has seen."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        with open(vocabulary, encoding="utf-8") as f:
            content = json.load(f)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        alphabet = byte_alphabet()
        pieces = {i: bytes(alphabet[c] for c in piece) for piece, i in content["model"]["vocab"].items() if piece not in self.special}
        self.ranked = np.array(sorted(pieces), np.int32)
        pieces |= {i: s.encode() for s, i in self.special.items()}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())
        self.piece_bytes = pc.binary_length(self.pieces).to_numpy()
        self.known: dict[bytes, bytes] = {}

    # The two encoders take most of a coder's memory, so each is built when it is first needed: decoding
    # needs neither, and few texts need the second.

    @cached_property
    def bpe(self) -> tiktoken.Encoding:
        """Encodes single words."""
        ranks = dict(zip(self.pieces.take(pa.array(self.ranked)).to_pylist(), self.ranked.tolist()))
        return tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def whole(self) -> Tokenizer:
        """Encodes whole texts, for those with special tokens or characters of an unknown class."""
        found = Tokenizer.from_file(self.vocabulary)
        found.no_truncation()
        found.no_padding()
        return found

    def learn(self, words: list[bytes], codes: list[bytes]) -> None:
        """Take over codes of words that were encoded elsewhere."""
        self.known.update(zip(words, codes))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        found = [b""] * len(words)
        apart = []
        run = [i for i, w in enumerate(words) if w[:1] == b" " and not w[1:2].isspace() and len(w) > 1 or apart.append(i)]
        for i in apart:
            found[i] = np.array(self.bpe.encode_ordinary(words[i].decode()), "<u4").tobytes()
        for k in range(0, len(run), 2000):
            some = run[k : k + 2000]
            # Words that start with a blank stay apart when they are set end to end.
            ids = np.array(self.bpe.encode_ordinary(b"".join([words[i] for i in some]).decode()), "<u4")
            ends = np.searchsorted(np.cumsum(self.piece_bytes[ids]), np.cumsum([len(words[i]) for i in some])) + 1
            raw, start = ids.tobytes(), 0
            for i, end in zip(some, ends.tolist()):
                found[i] = raw[4 * start : 4 * end]
                start = end
        return found

    def codes(self, words: pa.Array) -> pa.Array:
        """The ids of each distinct word, from memory where it was seen before."""
        listed = words.to_pylist()
        found = list(map(self.known.get, listed))
        new = [i for i, code in enumerate(found) if code is None]
        if new:
            fresh = [listed[i] for i in new]
            coded = self.encode_words(fresh)
            for i, code in zip(new, coded):
                found[i] = code
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
            self.known.update(zip(fresh, coded))
        return pa.array(found, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids before each text (and in all)."""
        words, before, whole = split_words(texts)
        for content in self.special:
            whole = whole | pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        distinct = words.dictionary_encode()
        coded = self.codes(distinct.dictionary).take(distinct.indices)
        data, offsets = raw_bytes(coded)
        ids, offsets = data.view("<u4"), offsets[before] // 4
        if whole.any():
            parts = [
                np.array(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4") if odd else ids[offsets[i] : offsets[i + 1]]
                for i, odd in enumerate(whole)
            ]
            ids, offsets = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        known = (ids >= 0) & (ids < len(self.pieces))
        data, at = raw_bytes(self.pieces.take(pa.array(np.where(known, ids, 0).astype(np.int32))))
        if not known.all():
            return [b"".join(self.pieces[int(i)].as_py() for i in ids[a:b] if 0 <= i < len(self.pieces)).decode(errors="replace") for a, b in zip(offsets, offsets[1:])]
        ends = at[offsets]
        return [data[a:b].tobytes().decode(errors="replace") for a, b in zip(ends, ends[1:])]


@lru_cache(2)
def coder(vocabulary: str) -> Coder:
    """This process's coder for a vocabulary file."""
    return Coder(vocabulary)
