"""Places where texts may repeat each other, found without comparing them.

Of every window of symbols (bytes or words), the short run with the smallest
hash is its anchor. Equal windows have the same anchor at the same place, so
texts share a window only where they share an anchor. A few anchors stand for
each text; only those that occur again are followed up, each with its context:
all windows that contain it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import binary_array, stored, text_slices

ODD = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64((1 << 31) - 1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * ODD


@dataclass(frozen=True)
class Windows:
    """``length`` symbols to a window, ``run`` (a power of two) to an anchor.

    ``symbols`` gives the hashes of all symbols of a text column end to end and
    the number before each text; ``cut`` the bytes of a column's stretches of
    symbols (text, from, to).
    """

    length: int
    run: int
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    cut: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Array]

    @property
    def lead(self) -> int:
        """Symbols that a window can have before its anchor."""
        return self.length - self.run


def sample(symbols: np.ndarray, before: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows: their text, place in it, hash, and the hash of their context."""
    sizes = np.diff(before)
    long = sizes >= windows.length
    if not long.any():
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    runs, step = symbols, 1
    while step < windows.run:
        runs = mixed(runs[:-step]) + runs[step:]
        step *= 2
    runs = mixed(runs)
    least = (runs & ~PLACE) | np.arange(len(runs), dtype=np.uint64)
    wide, width = windows.lead + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[: width - wide], least[wide - width :])
    inside = np.zeros(len(least) + 1, np.int8)
    inside[before[:-1][long]] += 1
    inside[before[1:][long] - windows.length + 1] -= 1
    place = (least[np.cumsum(inside[:-1]) > 0] & PLACE).astype(np.int64)
    place = place[np.append(True, place[1:] != place[:-1])]
    text = np.searchsorted(before, place, "right") - 1
    start = np.maximum(place - windows.lead, before[text])
    end = np.minimum(place + windows.length, before[text + 1])
    context = mixed((place - start).astype(np.uint64)) + (end - place).astype(np.uint64)
    for ahead in range(0, windows.lead + windows.length, windows.run):
        context = mixed(context) + runs[np.minimum(start + ahead, end - windows.run)]
    return text, place - before[text], runs[place], context


def shared_anchors(texts: DataFrame, windows: Windows) -> DataFrame:
    """(uid, doc_id, at, key, context) of the anchors whose ``key`` occurs more than once; stored.

    ``texts`` has uid, doc_id and text.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=1 << 20):
            text, at, key, context = sample(*windows.symbols(batch.column("text")), windows)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("uid").take(rows), batch.column("doc_id").take(rows), pa.array(at.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(context.view(np.int64))],
                names=["uid", "doc_id", "at", "key", "context"],
            )

    found = stored(texts.mapInArrow(sampled, "uid long, doc_id long, at int, key long, context long"))
    # Stored, so that the join below reads plain shuffles, of which Spark can split a frequent key.
    again = stored(found.groupBy("key").count().where("count > 1").select("key"))
    return stored(found.join(again, "key").select("uid", "doc_id", "at", "key", "context"))


def distinct_contexts(anchors: DataFrame) -> DataFrame:
    """One row per key and context: its number ``n``, and the first occurrence's doc_id, uid and place; stored.

    ``alone`` says that all occurrences of the key have this context.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "uid", "at")
    contexts = stored(anchors.groupBy("key", "context").agg(F.count("*").alias("n"), F.min(order).alias("first")))
    alone = stored(contexts.groupBy("key").agg((F.count("*") == 1).alias("alone")))
    return contexts.join(alone, "key").select("key", "context", "n", "alone", F.col("first.doc_id").alias("doc_id"), F.col("first.uid").alias("uid"), F.col("first.at").alias("at"))


def with_bytes(contexts: DataFrame, texts: DataFrame, windows: Windows) -> DataFrame:
    """(key, context, n, doc_id, lead, content): the bytes of each context and its symbols before the anchor."""
    wanted = contexts.groupBy("uid").agg(F.collect_list(F.struct("key", "context", "n", "at")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows that repeat an id and text share a uid, and are cut once.
        seen: set[int] = set()
        for batch in text_slices(batches):
            uids = batch.column("uid").to_pylist()
            first = np.zeros(len(uids), bool)
            for i, uid in enumerate(uids):
                first[i] = uid not in seen
                seen.add(uid)
            batch = batch.filter(pa.array(first))
            lists = batch.column("wanted")
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            key, context, n, at = lists.flatten().flatten()
            doc_id = batch.column("doc_id").take(pa.array(rows))
            at = at.to_numpy().astype(np.int64)
            content = windows.cut(batch.column("text"), rows, np.maximum(at - windows.lead, 0), at + windows.length)
            yield pa.RecordBatch.from_arrays([key, context, n, doc_id, pa.array(np.minimum(at, windows.lead).astype(np.int32)), content], names=["key", "context", "n", "doc_id", "lead", "content"])

    return texts.join(wanted, "uid").select("uid", "doc_id", "text", "wanted").mapInArrow(cut, "key long, context long, n long, doc_id long, lead int, content binary")


def by_key(rows: DataFrame, most: int) -> Callable[[Callable[[pa.Table], pa.RecordBatch], str], DataFrame]:
    """Apply a function to all rows of a key together, several keys at a time up to about ``most`` rows."""

    def apply(function: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
        def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            count = 0
            for batch in batches:
                if not batch.num_rows:
                    continue
                if count >= most:
                    keys = batch.column("key").to_numpy()
                    last = held[-1].column("key")[-1].as_py()
                    same = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
                    held.append(batch.slice(0, same))
                    count += same
                    if same == len(keys):
                        continue
                    yield function(pa.Table.from_batches(held))
                    batch, held, count = batch.slice(same), [], 0
                held.append(batch)
                count += batch.num_rows
            if held:
                yield function(pa.Table.from_batches(held))

        return rows.repartition("key").sortWithinPartitions("key").mapInArrow(grouped, schema)

    return apply


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``data`` from each start to its end."""
    # Whole stretches are copied: the place of every single byte would take many times their memory.
    view = memoryview(data)
    joined = b"".join([view[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
    return binary_array(np.frombuffer(joined, np.uint8), np.append(0, np.cumsum(ends - starts)))


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (from, to) in order, those that touch or overlap as one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.append(True, spans[1:, 0] > reach[:-1])
    return np.column_stack([spans[first, 0], reach[np.append(first[1:], True)]])
