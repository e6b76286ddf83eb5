"""The whole chain, or one stage of it: extract, bronze, silver, gold, export.

Each stage reads what the stage before stored in the same warehouse, and
fails if that is missing. Every stage is idempotent: landed rows replace earlier landed rows, silver
inserts only new keys, the audit replaces its run's partitions, marts are
published as a new complete set and exports overwrite. Rerunning with the
same inputs, ``as_of`` and ``run_id`` leaves every stored table unchanged,
and a run stopped anywhere can simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.plans.export import gold_export
from carelake.plans.gold import MARTS
from carelake.plans.ingest import bronze_load, bronze_table, extract_tabs, finished_loads
from carelake.plans.publish import build_gold, published_run, read_gold
from carelake.plans.silver import build_silver, read_audit, read_silver
from carelake.schemas import TABLES
from carelake.sources.raw import read_raw, read_table
from carelake.sources.storage import Warehouse, exists, literal_frame

STAGES = ("extract", "bronze", "silver", "gold", "export")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def run_refresh(
    spark: SparkSession,
    data_dir: str,
    wh: Warehouse,
    stage: str = "all",
    as_of: dt.date | str | None = None,
    run_id: str = "refresh",
) -> DataFrame:
    """Run ``stage`` (or all stages in order) and report the stored tables afterwards.

    Bronze is the raw tables of ``data_dir`` plus its landed files; returns
    one row per stored table: layer ('bronze', 'silver', 'audit', 'gold'),
    table_name and rows.
    """
    if stage != "all" and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES} or 'all'")
    todo = STAGES if stage == "all" else (stage,)
    raw = read_raw(spark, data_dir)
    landed = read_table(spark, data_dir, "landed_files")
    for s in todo:
        if s == "extract":
            extract_tabs(spark, landed, wh.path("extract"))
        elif s == "bronze":
            bronze_load(spark, landed, wh, refresh=True)
        elif s == "silver":
            bronze = {t: bronze_table(spark, raw[t], wh, t) for t in TABLES}
            build_silver(spark, bronze, wh, as_of, run_id)
        elif s == "gold":
            build_gold(spark, {t: read_silver(spark, wh, t) for t in TABLES}, wh, run_id, as_of)
        elif s == "export":
            gold_export(spark, read_gold(spark, wh), wh.path("export"))
    return stored_tables(spark, data_dir, wh)


def stored_tables(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Row counts of the tables that the warehouse holds so far."""
    raw = read_raw(spark, data_dir)
    rows = []
    if finished_loads(spark, wh):
        rows += [("bronze", t, bronze_table(spark, raw[t], wh, t).count()) for t in TABLES]
    rows += [("silver", t, read_silver(spark, wh, t).count()) for t in TABLES if exists(spark, wh.silver(t))]
    if exists(spark, wh.audit):
        rows.append(("audit", "reject_audit", read_audit(spark, wh).count()))
    if published_run(spark, wh) is not None:
        gold = read_gold(spark, wh)
        for name in MARTS:
            rows.append(("gold", name, gold[name].count()))
    return literal_frame(spark, rows, SUMMARY_SCHEMA).orderBy(
        F.array_position(F.array(*[F.lit(x) for x in ("bronze", "silver", "audit", "gold")]), F.col("layer")),
        "table_name",
    )
