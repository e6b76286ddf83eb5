"""Words of whole text columns as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from carelake.llm.common import binary_array, raw_bytes

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends in ``data``, and the words before each text (and in all).

    ``between`` marks the bytes that separate words; texts begin at ``offsets``.
    """
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after_gap = np.concatenate([[True], gap[:-1]]) | edge
    starts = np.flatnonzero(~gap & after_gap)
    ends = np.flatnonzero(~np.concatenate([[True], gap[:-1]]) & (gap | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, between: np.ndarray = BLANK, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word of ``texts`` end to end, and the words before each text (and in all)."""
    data, offsets = raw_bytes(texts)
    if lower:
        data = LOWER[data]
    starts, ends, before = word_spans(data, offsets, between)
    words = binary_array(data[~between[data]], np.append(0, np.cumsum(ends - starts))).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return hashes[words.indices.to_numpy()], before
