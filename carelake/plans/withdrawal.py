"""Takes an extract run back out of all layers, as if it had never arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.keysets import KeySet
from carelake.plans.changes import table_changes
from carelake.plans.publish import build_gold
from carelake.plans.silver import build_silver, parent_keys, read_silver
from carelake.schemas import KEYS, TABLES
from carelake.sources.storage import COMPRESSION, Warehouse

Tables = Mapping[str, DataFrame]


def latest_run(raw: Tables) -> Column:
    """The greatest extracted_at in the raw tables, as a literal."""
    latest = [raw[t].agg(F.unix_micros(F.max("extracted_at"))).first()[0] for t in TABLES]
    return F.timestamp_micros(F.lit(max((at for at in latest if at is not None), default=None)).cast("long"))


# Neighbouring keys whose rows are compared together (a power of two).
NEIGHBOURS_BITS = 3


def silver_changes(before: DataFrame, after: DataFrame, key: str, path: str) -> DataFrame:
    """``table_changes`` of tables with one row per whole-number ``key``. Only rows near a difference are moved.

    Groups of neighbouring keys are first compared by their number of rows and
    128-bit digests. The groups that differ are packed into ``path``.
    """
    columns, group = before.columns, F.shiftright(key, NEIGHBOURS_BITS).alias("_group")
    # Hashes skip NULLs, so it is hashed too which columns are NULL.
    content = [*columns, *[F.col(c).isNull() for c in columns]]
    digests = [F.xxhash64(F.lit(seed), *content).alias(f"_digest_{seed}") for seed in (1, 2)]
    sides = [df.select(group, F.lit(step).alias("_rows"), *digests) for df, step in ((before, 1), (after, -1))]
    groups = sides[0].unionByName(sides[1]).groupBy("_group").agg(
        F.sum("_rows").alias("rows"), *[F.bit_xor(f"_digest_{seed}").alias(f"digest_{seed}") for seed in (1, 2)]
    )
    differing = parent_keys(groups.where("rows <> 0 OR digest_1 <> 0 OR digest_2 <> 0").select("_group"), "_group", path)
    if not isinstance(differing, KeySet):
        return table_changes(before, after, (key,))
    near = [differing.mark(df.select("*", group), "_group", "_differs").where("_differs").select(*columns) for df in (before, after)]
    rows = [df.agg(F.count("*")).scalar() for df in (before, after)]
    return table_changes(*near, (key,)).withColumns({"rows_before": rows[0], "rows_after": rows[1]})


def withdraw_run(
    spark: SparkSession, raw: Tables, silver: Tables, wh: Warehouse, run: dt.datetime | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """Store the raw rows of all runs but ``run`` (default: the latest) in ``wh``, with silver, rejects and marts built from them.

    A later version of a withdrawn row is then stored in its place, and children
    whose parent is gone are rejected. ``raw`` and ``silver`` are the tables
    until now; they stay as they are, so ``wh`` must be a new warehouse.
    Returns, per table: raw rows withdrawn, silver rows stored before and after,
    keys lost, and keys whose row has changed.
    """
    at = latest_run(raw) if run is None else F.lit(run)
    for t in TABLES:
        raw[t].where(F.col("extracted_at") != at).write.mode("overwrite").parquet(wh.bronze(t), compression=COMPRESSION)
    build_silver(spark, {t: spark.read.schema(raw[t].schema).parquet(wh.bronze(t)) for t in TABLES}, wh, as_of)
    after = {t: read_silver(spark, wh, t) for t in TABLES}
    build_gold(spark, after, wh, "withdrawal", as_of)
    report = None
    for t in TABLES:
        withdrawn = raw[t].where(F.col("extracted_at") == at).agg(F.count("*").alias("withdrawn"))
        row = silver_changes(silver[t], after[t], KEYS[t], wh.staging("withdrawal", f"{t}-changed-keys")).select(
            F.lit(t).alias("table_name"),
            withdrawn.scalar().alias("withdrawn"),
            F.col("rows_before").alias("stored_before"),
            F.col("rows_after").alias("stored_after"),
            F.col("removed").alias("lost"),
            "changed",
        )
        report = row if report is None else report.unionByName(row)
    return report
