"""Which stored layers hold what was built from which input, for all applications that share a folder."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import __version__
from carelake.sources.raw import table_path
from carelake.sources.storage import append_rows, read_if_exists, shared_dir

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)


def durable_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which later applications see too; else this application's own."""
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")


def fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...], *options: str) -> str:
    """Changes with any file of ``tables`` in ``data_dir`` (its path, size or time), an option or the library's version."""
    paths = [table_path(data_dir, t) for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(paths)
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    n, sums = files.agg(F.count(F.lit(1)), total).first()
    return hashlib.sha256("\x1f".join([str(n), str(sums), __version__, *tables, *options]).encode()).hexdigest()


class Catalogue:
    """The stored list of layers; each row is added once its layer is complete."""

    def __init__(self, root: str):
        self.path = f"{root.rstrip('/')}/carelake-catalogue"

    def rows(self, spark: SparkSession) -> DataFrame | None:
        return read_if_exists(spark, self.path, CATALOGUE_SCHEMA)

    def find(self, spark: SparkSession, layer: str, input_mark: str) -> str | None:
        """Root of the newest ``layer`` built from this input, or ``None``."""
        rows = self.rows(spark)
        if rows is None:
            return None
        found = rows.where((F.col("layer") == layer) & (F.col("input") == input_mark)).orderBy(F.desc("stored_at")).first()
        return found["root"] if found else None

    def add(self, spark: SparkSession, layer: str, input_mark: str, root: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_rows(spark, [(layer, input_mark, root, now)], CATALOGUE_SCHEMA, self.path)
