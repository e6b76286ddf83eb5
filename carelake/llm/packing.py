"""Training sequences that never cross documents.

Every document is cut into pieces whose lengths are powers of two (full-length
pieces first, then the binary digits of the rest). Each piece is a sequence of
its own, so nothing is padded and no attention reaches another document;
sequences of one length form a bucket, from which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import binary_array, text_slices
from carelake.llm.encoding import SLICE
from carelake.llm.tokens import coder, default_vocabulary

PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, at most ``longest``, that add up to ``tokens``, largest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, vocabulary: str | None = None, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of each document's ids, ended by ``end_id``.

    ``longest`` is a power of two. ``ids`` holds little-endian unsigned 32-bit
    ids, ``start`` the document's ids before the piece, ``doc_tokens`` the
    document's ids with the end id. ``sequence_id`` is unique; ``offset`` is 0,
    as a piece fills its sequence. A null or empty text is its end id alone.
    Repeated rows and rows without a doc_id are packed like any other; other
    columns are dropped.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    vocabulary = vocabulary or default_vocabulary()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, most=SLICE):
            ids, before = coder(vocabulary).encode(batch.column("text"))
            ids = np.insert(ids, before[1:], end_id)
            totals = np.diff(before) + 1
            pieces = [piece_lengths(n, longest) for n in totals.tolist()]
            doc = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
            length = np.concatenate(pieces).astype(np.int64)
            ends = np.cumsum(length)
            doc_start = np.cumsum(totals) - totals
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(ends - length - doc_start[doc]),
                    pa.array(length),
                    binary_array(ids.astype("<u4").view(np.uint8), np.append(0, ends * 4)),
                    pa.array(totals[doc]),
                    pa.array(np.arange(sequence, sequence + len(length))),
                    pa.array(np.zeros(len(length), np.int64)),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(length)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(packed, PACKED)


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store packed sequences in one folder for each length, ready to be batched."""
    packed.write.partitionBy("length").parquet(path)
