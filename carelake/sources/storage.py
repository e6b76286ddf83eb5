"""Stored layers under a warehouse root.

Layout (all Parquet):

* ``bronze/landed``, ``bronze/files`` and ``bronze/loads``: landed rows and the
  manifest of each numbered load; a load counts once its row stands in ``loads``.
* ``staging/<run_id>/<table>``: every checked raw row with its typed values and
  reject reason, written once per cleaning run so that the silver insert, the
  reject audit and the counts read it instead of recomputing the joins.
  Folders that end in ``-keys`` beside it hold packed key sets of the same run.
* ``silver/<table>``: insert-only typed tables, one row per key.
* ``audit/reject_audit`` and ``audit/attempts``: partitioned by ``table_name``,
  ``run_id`` and ``attempt``; readers take the newest attempt of each run.
* ``gold/runs/<run_id>/<mart>`` plus ``gold/_published``: marts are written to a
  fresh run folder and become visible only when a publication row is appended.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


#: Codec of the large stored layers: a third smaller than Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings.

    When none is configured and Spark runs in local mode, a private folder is
    created and registered as the checkpoint folder; on a cluster a missing
    setting is an error, because executors need a shared file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="carelake-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


class MissingLayer(LookupError):
    """A stored table that a step needs was never written."""


class Warehouse:
    """Paths of the stored layers under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse inside the session's shared checkpoint folder."""
        return cls(f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def bronze(self, table: str) -> str:
        return self.path("bronze", table)

    def staging(self, run_id: str, table: str) -> str:
        return self.path("staging", run_id, table)

    def silver(self, table: str) -> str:
        return self.path("silver", table)

    @property
    def merged_patients(self) -> str:
        return self.path("merges", "patients")

    @property
    def audit(self) -> str:
        return self.path("audit", "reject_audit")

    def attempts(self, table: str = "") -> str:
        return self.path("audit", "attempts", *([f"table_name={table}"] if table else []))

    def gold_run(self, run_id: str) -> str:
        return self.path("gold", "runs", run_id)

    @property
    def gold_published(self) -> str:
        return self.path("gold", "_published")

    def local_path(self, *parts: str) -> str:
        """Path without a ``file:`` scheme, for Python-side checks in local mode."""
        p = self.path(*parts)
        return p[5:] if p.startswith("file:") else p


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a stored Parquet table, or ``None`` if it was never written."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table, or an empty frame of ``schema`` when it does not exist yet."""
    df = read_if_exists(spark, path, schema)
    return df if df is not None else literal_frame(spark, [], schema)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A stored table; ``MissingLayer`` if it was never written."""
    df = read_if_exists(spark, path, schema)
    if df is None:
        raise MissingLayer(f"nothing is stored at {path}; run the step that writes it first")
    return df


def append_rows(spark: SparkSession, rows, schema, path: str) -> None:
    """Append a few literal rows as one file, which readers see whole or not at all."""
    literal_frame(spark, rows, schema).coalesce(1).write.mode("append").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    return read_if_exists(spark, path) is not None


def local_exists(path: str) -> bool:
    p = path[5:] if path.startswith("file:") else path
    return os.path.exists(p)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as Parquet and return the number of rows written (counted during the write)."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:12]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    return int(obs.get["n"])


def literal_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A small DataFrame of literal rows, built in the JVM.

    Unlike ``createDataFrame`` on a Python list, no Python worker is needed to
    decode the rows when the frame is used.
    """
    rows = list(rows)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, schema.fields)]) for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
