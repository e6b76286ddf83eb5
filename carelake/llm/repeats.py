"""Passages of bytes that a corpus holds more than once.

The contexts of shared anchors are put in the order of what follows the anchor
(an enhanced suffix array of the anchors). A scan with a stack turns the common
prefixes of neighbours into a tree of intervals, each a set of occurrences that
agree up to some length. In each interval the occurrences are ordered by what
precedes the anchor: where neighbours agree far enough, they and all between
are one repeat, and where they differ it ends. This gives maximal repeats with
all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.anchors import Windows, by_key, distinct_contexts, merged, shared_anchors, stretches, with_bytes
from carelake.llm.common import binary_array, identified, raw_bytes, text_slices

SYMBOLS = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
MEMBERS = 400_000
#: Contexts whose bytes are looked at together; the arrays this takes are many times as large.
ROWS = 10_000


def byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(texts)
    return SYMBOLS[data], offsets


def byte_stretches(texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data, offsets = raw_bytes(texts)
    return stretches(data, offsets[rows] + starts, np.minimum(offsets[rows] + ends, offsets[rows + 1]))


def padded(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int, step: int) -> np.ndarray:
    """A row of ``width`` bytes from each start on (``step`` 1) or back (-1); beyond its size, zeros."""
    reach = np.arange(width)
    found = np.zeros((len(starts), width), np.uint8)
    for k in range(0, len(starts), ROWS):
        at = starts[k : k + ROWS, None] + step * reach
        np.copyto(found[k : k + ROWS], data[np.clip(at, 0, len(data) - 1, out=at)], where=reach < sizes[k : k + ROWS, None])
    return found


def order(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Lexicographic order of padded rows; equal ones by size."""
    keys = np.concatenate([rows, (sizes >> 8)[:, None].astype(np.uint8), (sizes & 255)[:, None].astype(np.uint8), np.ones((len(rows), 1), np.uint8)], axis=1)
    return np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable")


def agreement(rows: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bytes rows ``a`` and ``b`` have in common."""
    found = np.empty(len(a), np.int64)
    for k in range(0, len(a), ROWS):
        differ = rows[a[k : k + ROWS]] != rows[b[k : k + ROWS]]
        found[k : k + ROWS] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(found, np.minimum(sizes[a], sizes[b]))


def prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(first, last, length) of every interval of an ordered list whose members share ``length`` symbols,
    ``least`` or more; ``common`` has the common prefix of each member with the next."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), 0]):
        start = i
        while stack and stack[-1][1] > length:
            start, shared = stack.pop()
            yield start, i, shared
        if length >= least and (not stack or stack[-1][1] < length):
            stack.append((start, length))


def longest_repeats(left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray, least: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far each occurrence is repeated before and after its anchor by repeats of ``length`` bytes or more; 0, 0 without one.

    ``least`` is the length of an anchor, which occurrences share if they share anything.
    """
    before, after = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    suffixes = order(right, right_sizes)
    common = agreement(right, right_sizes, suffixes[:-1], suffixes[1:])
    rank = np.empty(len(left), np.int64)
    rank[order(left, left_sizes)] = np.arange(len(left))

    def test(intervals: np.ndarray) -> None:
        first, last, shared = intervals.T
        sizes = last - first + 1
        node = np.repeat(np.arange(len(intervals)), sizes)
        member = suffixes[np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)]
        by_left = np.lexsort((rank[member], node))
        node, member = node[by_left], member[by_left]
        a, b, same = member[:-1], member[1:], node[:-1] == node[1:]
        a, b, node = a[same], b[same], node[:-1][same]
        back = agreement(left, left_sizes, a, b)
        enough = back + shared[node] >= length
        for side in (a, b):
            np.maximum.at(before, side[enough], back[enough])
            np.maximum.at(after, side[enough], shared[node[enough]])

    held, members = [], 0
    for interval in prefix_intervals(common, least):
        held.append(interval)
        members += interval[1] - interval[0] + 1
        if members > MEMBERS:
            test(np.array(held))
            held, members = [], 0
    if held:
        test(np.array(held))
    return before, after


def inner_characters(data: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """The stretch of whole UTF-8 characters within ``start`` and ``end``."""
    inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    while start < end and inside(start):
        start += 1
    while end > start and inside(end):
        end -= 1
    return start, end


def repeated_spans(texts: DataFrame, dealt: DataFrame, length: int, run: int) -> DataFrame:
    """(uid, spans): the stretches of each text covered by strings of ``length`` bytes that start elsewhere too.

    ``dealt`` has the rows of ``texts`` partitioned by uid, as what follows needs them.
    """
    windows = Windows(length, run, byte_symbols, byte_stretches)
    anchors = shared_anchors(texts, windows)
    contexts = distinct_contexts(anchors)

    def measure(group: pa.Table) -> pa.RecordBatch:
        data, offsets = raw_bytes(group.column("content").combine_chunks())
        lead = group.column("lead").to_numpy().astype(np.int64)
        at, rest = offsets[:-1] + lead, np.diff(offsets) - lead
        before, after = longest_repeats(padded(data, at - 1, lead, windows.lead, -1), lead, padded(data, at, rest, length, 1), rest, run, length)
        found = pa.array(after > 0)
        return pa.RecordBatch.from_arrays(
            [group.column(c).combine_chunks().filter(found) for c in ("key", "context")] + [pa.array(x[after > 0].astype(np.int32)) for x in (before, after)],
            names=["key", "context", "before", "after"],
        )

    compared = by_key(with_bytes(contexts.where("not alone"), dealt, windows), 50_000)(measure, "key long, context long, before int, after int")
    # A context that occurs twice repeats as a whole.
    whole = contexts.where("n > 1").select("key", "context", F.lit(windows.lead).alias("before"), F.lit(length).alias("after"))
    extents = whole.unionByName(compared.join(contexts.where("n > 1"), ["key", "context"], "left_anti"))
    spans = anchors.join(extents, ["key", "context"]).select("uid", F.struct(F.greatest(F.col("at") - F.col("before"), F.lit(0)).alias("from"), (F.col("at") + F.col("after")).alias("to")).alias("span"))
    return spans.groupBy("uid").agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200, run: int = 64, characters: bool = False, others: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text, kept, spans) of every document, without the bytes that repeats cover.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts anywhere else, in the same document or another; all copies go.
    ``kept`` holds the remaining bytes, ``spans`` the removed stretches as
    (from, to). With ``characters``, characters that a stretch covers in part
    stay. Null texts count as empty. Rows that repeat an id and text are copies
    of each other. Of the other columns, the struct ``others`` keeps those named.
    """
    dealt = identified(docs, others).repartition("uid")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = raw_bytes(batch.column("text"))
            keep = np.ones(len(data), bool)
            found = []
            for start, end, spans in zip(offsets, offsets[1:], batch.column("spans")):
                spans = merged(np.array([list(s.values()) for s in spans.as_py()], np.int64)) if spans.is_valid else np.empty((0, 2), np.int64)
                spans = np.minimum(spans, end - start)
                if characters:
                    spans = np.array([inner_characters(data[start:end], a, b) for a, b in spans], np.int64).reshape(-1, 2)
                for a, b in spans:
                    keep[start + a : start + b] = False
                found.append([{"from": a, "to": b} for a, b in spans.tolist()])
            ends = np.append(0, np.cumsum(keep))[offsets]
            spans = pa.array(found, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))
            columns = {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "kept": binary_array(data[keep], ends), "spans": spans}
            columns |= {"others": batch.column("others")} if others else {}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    found = dealt.join(repeated_spans(identified(docs), dealt, length, run), "uid", "left").drop("uid")
    schema = StructType.fromDDL("doc_id long, text string, kept binary, spans array<struct<`from`:int,`to`:int>>")
    schema = schema.add(found.schema["others"]) if others else schema
    return found.mapInArrow(removed, schema)
