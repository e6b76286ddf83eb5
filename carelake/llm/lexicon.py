"""Distinct words of whole text columns, with the place of each occurrence."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from carelake.llm.common import binary_array, raw_bytes
from carelake.llm.words import LOWER, word_spans


class Words(NamedTuple):
    """The words of a text column end to end.

    ``distinct`` holds each different word and ``hashes`` its 64-bit hash;
    ``codes`` gives the number of each occurrence's word among them. ``before``
    counts the words before each text (and in all), ``starts`` are the places
    of words in ``data``, the bytes of all texts with A-Z lower-cased.
    """

    distinct: pa.Array
    hashes: np.ndarray
    codes: np.ndarray
    before: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def bytes_marked(*values: int) -> np.ndarray:
    """For each byte, whether it is one of ``values``."""
    marked = np.zeros(256, bool)
    marked[list(values)] = True
    return marked


def lower_words(texts: pa.Array, between: np.ndarray) -> Words:
    """The words of ``texts`` that the bytes marked in ``between`` separate."""
    data, offsets = raw_bytes(texts)
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets, between)
    coded = binary_array(data[~between[data]], np.append(0, np.cumsum(ends - starts))).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return Words(coded.dictionary, hashes, coded.indices.to_numpy().astype(np.int64), before, starts, data)
