"""Passages of words that an earlier document has already.

Documents are searched against compressed FM-indexes, each over one shard of
the places where passages may repeat. Matching statistics come from backward
search: how far a stretch of words reaches while a document with a smaller
doc_id still has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.anchors import Windows, by_key, distinct_contexts, merged, shared_anchors, stretches, with_bytes
from carelake.llm.common import binary_array, identified, raw_bytes, text_slices
from carelake.llm.fm_index import FMIndex
from carelake.llm.words import BLANK, word_hashes, word_spans

#: Contexts that one index holds.
INDEXED = 4_000
LAST = (1 << 63) - 1


def word_stretches(texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data, offsets = raw_bytes(texts)
    begin, end, before = word_spans(data, offsets)
    return stretches(data, begin[before[rows] + starts], end[np.minimum(before[rows] + ends, before[rows + 1]) - 1])


def earlier_stretch(codes: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where in each sequence the first window starts, and the last one ends, that a smaller owner has too; -1, -1 without one.

    All windows of a sequence overlap in its anchor, so what they cover is one stretch.
    """
    first, end = np.full(len(codes), -1), np.full(len(codes), -1)
    kinds = int(codes.max(initial=0)) + 1
    back = np.where(np.arange(codes.shape[1]) < sizes[:, None], np.take_along_axis(codes, np.maximum(sizes[:, None] - 1 - np.arange(codes.shape[1]), 0), 1), 0)
    for k in range(0, len(codes), INDEXED):
        part = slice(k, k + INDEXED)
        ahead = FMIndex(codes[part], sizes[part], owners[part], kinds).first_match(codes, sizes, owners, length)
        first = np.where((ahead >= 0) & ((first < 0) | (ahead < first)), ahead, first)
        hit = np.flatnonzero(ahead >= 0)
        behind = FMIndex(back[part], sizes[part], owners[part], kinds).first_match(back[hit], sizes[hit], owners[hit], length)
        end[hit] = np.maximum(end[hit], sizes[hit] - behind)
    return first, end


def earlier_spans(texts: DataFrame, dealt: DataFrame, length: int, run: int) -> DataFrame:
    """(uid, spans): the stretches of words in each text that documents with a smaller doc_id have too.

    ``dealt`` has the rows of ``texts`` partitioned by uid, as what follows needs them.
    """
    windows = Windows(length, run, word_hashes, word_stretches)
    anchors = shared_anchors(texts, windows)
    contexts = distinct_contexts(anchors)

    def measure(group: pa.Table) -> pa.RecordBatch:
        hashes, before = word_hashes(group.column("content").combine_chunks())
        sizes = np.diff(before)
        codes = np.zeros((len(sizes), int(sizes.max())), np.int64)
        codes[np.arange(codes.shape[1]) < sizes[:, None]] = np.unique(hashes, return_inverse=True)[1] + 1
        owners = group.column("doc_id").fill_null(LAST).to_numpy()
        lead = group.column("lead").to_numpy()
        first, end = earlier_stretch(codes, sizes, owners, length)
        found = pa.array(first >= 0)
        return pa.RecordBatch.from_arrays(
            [group.column(c).combine_chunks().filter(found) for c in ("key", "context")] + [pa.array(x[first >= 0].astype(np.int32)) for x in (lead - first, end - lead)],
            names=["key", "context", "before", "after"],
        )

    searched = by_key(with_bytes(contexts.where("not alone"), dealt, windows), INDEXED)(measure, "key long, context long, before int, after int")
    known = contexts.select("key", "context", F.coalesce("doc_id", F.lit(LAST)).alias("owner")).join(searched, ["key", "context"], "left")
    # Whoever comes after a context's first document repeats all of it.
    later = F.coalesce("doc_id", F.lit(LAST)) > F.col("owner")
    before, after = F.when(later, windows.lead).otherwise(F.col("before")), F.when(later, length).otherwise(F.col("after"))
    spans = anchors.join(known, ["key", "context"])
    spans = spans.select("uid", F.struct(F.greatest(F.col("at") - before, F.lit(0)).alias("from"), (F.col("at") + after).alias("to")).alias("span"))
    return spans.where("span.to is not null").groupBy("uid").agg(F.collect_set("span").alias("spans"))


def remove_earlier_passages(docs: DataFrame, length: int = 50, run: int = 8) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) of every document, without passages that an earlier one has.

    A word is removed if a window of ``length`` words that covers it also
    occurs in a document with a smaller doc_id. ``kept`` joins the remaining
    words by single spaces. Null texts have no words; documents without a
    doc_id come after all others and not before each other. Other columns are
    dropped.
    """
    texts = identified(docs)
    dealt = texts.repartition("uid")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = raw_bytes(batch.column("text"))
            starts, ends, before = word_spans(data, offsets)
            keep = np.ones(len(starts), bool)
            for start, end, spans in zip(before, before[1:], batch.column("spans")):
                if spans.is_valid:
                    for a, b in merged(np.array([list(s.values()) for s in spans.as_py()], np.int64)):
                        keep[start + a : min(start + b, end)] = False
            words = np.append(0, np.cumsum(keep))[before]
            sizes = (ends - starts)[keep]
            gaps = np.ones(len(sizes), np.int64)
            gaps[words[1:][np.diff(words) > 0] - 1] = 0
            at = np.append(0, np.cumsum(sizes + gaps))
            joined = np.full(at[-1], 0x20, np.uint8)
            letters = np.ones(at[-1], bool)
            letters[(at[1:] - 1)[gaps > 0]] = False
            joined[letters] = data[~BLANK[data]][np.repeat(keep, ends - starts)]
            kept = binary_array(joined, at[words]).cast(pa.string())
            total = np.diff(before)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), kept, pa.array(total), pa.array(total - np.diff(words))], names=["doc_id", "kept", "n_words", "n_removed"])

    found = dealt.join(earlier_spans(texts, dealt, length, run), "uid", "left").select("doc_id", "text", "spans")
    return found.mapInArrow(removed, "doc_id long, kept string, n_words long, n_removed long")
