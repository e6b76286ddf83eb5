"""Publishing marts for BI tools: formatted CSV, fingerprints, refresh metadata."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.plans.gold import MARTS, mart_order
from carelake.sources.storage import literal_frame

NULL_TEXT = "__NA__"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("fingerprint", T.DecimalType(38, 0)),
    ]
)
META_SCHEMA = T.StructType([T.StructField("last_export_utc", T.StringType()), T.StructField("table_count", T.IntegerType())])


def _cell(field: T.StructField) -> Column:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(field.name)
    if isinstance(t, T.DateType):
        return F.date_format(c, "yyyy-MM-dd").alias(field.name)
    if isinstance(t, T.DecimalType):
        return c.cast("string").alias(field.name)
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c).alias(field.name)
    return c.alias(field.name)


def export_cells(df: DataFrame) -> DataFrame:
    """Cells as BI text: timestamps to the second, ISO dates, plain decimals, NaN as NULL."""
    return df.select(*[_cell(f) for f in df.schema.fields])


def row_hash(df: DataFrame) -> Column:
    """60-bit hash of a row's cells as text, NULL written as ``__NA__``, as ``decimal(38,0)``."""
    text = F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in df.columns])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")


def _fingerprint_aggs(df: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.sum(row_hash(df)), F.lit(0)).cast("decimal(38,0)").alias("fingerprint"),
    ]


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: rows and an order-independent fingerprint (sum of row hashes).

    The column a NULL sits in matters; the sum is exact in ``decimal(38,0)``.
    """
    return df.agg(*_fingerprint_aggs(df))


def export_frame(name: str, mart: DataFrame, cap: int | None = None) -> DataFrame:
    """A mart sorted in its presentation order, optionally capped, with formatted cells."""
    order = mart_order(name)
    df = mart.orderBy(*order) if order else mart
    if cap:
        df = df.limit(cap)
    return export_cells(df)


def table_fingerprints(gold: Mapping[str, DataFrame], cap: int | None = None) -> DataFrame:
    """table_name, rows and fingerprint of every mart as it would be exported."""
    out = None
    for name in MARTS:
        fp = fingerprint(export_frame(name, gold[name], cap)).select(F.lit(name).alias("table_name"), "rows", "fingerprint")
        out = fp if out is None else out.unionByName(fp)
    return out


def gold_export(
    spark: SparkSession,
    gold: Mapping[str, DataFrame],
    out_dir: str,
    caps: Mapping[str, int] | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Write each mart as header-first CSV under ``out_dir/<mart>``, then the refresh metadata.

    ``caps`` optionally limits rows per mart (0 or missing means all). Values
    keep their white space; NULL is an empty field. Returns table_name, rows
    written and fingerprint per mart.
    """
    caps = caps or {}

    def write(name: str) -> tuple:
        frame = export_frame(name, gold[name], caps.get(name) or None)
        n, fp = write_csv_fingerprinted(frame, f"{out_dir.rstrip('/')}/{name}")
        return name, n, fp

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(write, MARTS))
    stamp = (run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).strftime("%Y-%m-%dT%H:%M:%S")
    literal_frame(spark, [(stamp, len(MARTS))], META_SCHEMA).coalesce(1).write.mode("overwrite").option(
        "header", True
    ).csv(f"{out_dir.rstrip('/')}/_meta_refresh")
    return literal_frame(spark, results, RESULT_SCHEMA)


def write_csv_fingerprinted(df: DataFrame, path: str) -> tuple[int, object]:
    """Write header-first CSV (white space kept, NULL empty); rows written and fingerprint, in one pass."""
    obs = Observation(f"csv_{uuid.uuid4().hex[:12]}")
    (
        df.observe(obs, *_fingerprint_aggs(df))
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
    got = obs.get
    return int(got["rows"]), got["fingerprint"]
