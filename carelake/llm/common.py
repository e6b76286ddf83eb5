"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.storage import COMPRESSION, shared_dir

SLICE_BYTES = 4 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Who keeps a list of the tables that are stored.
_LISTS: list[list[str]] = []


@contextmanager
def listing_stored(paths: list[str]) -> Iterator[None]:
    """Add the path of each table that is ``stored`` inside to ``paths``."""
    _LISTS.append(paths)
    try:
        yield
    finally:
        _LISTS.remove(paths)


def remove_stored(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete tables of ``listing_stored``; what was computed from them must be written elsewhere by now."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, small: bool = False) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The files outlive lost executors, and what follows reads them instead of
    computing ``df`` again. ``small`` takes more time to write for less disk.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    for paths in _LISTS:
        paths.append(path)
    df.write.options(**{"compression": COMPRESSION} if small else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def identified(docs: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """(uid, doc_id, text) of every row, null texts as empty; with ``others``, a struct of the columns named.

    ``uid`` follows from doc_id and text, so rows that repeat an id with
    another text, or have none, are told apart; rows equal in both share it.
    """
    text = F.coalesce("text", F.lit(""))
    held = [F.struct(*others).alias("others")] if others else []
    return docs.select(F.xxhash64("doc_id", text).alias("uid"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *held)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text, to bound a task's memory."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // most, prepend=0))
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if b > a:
                    yield batch.slice(a, b - a)


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and the offset of each value (one more than values)."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Values cut from ``data`` (bytes) at ``offsets``."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(data)]
    )
