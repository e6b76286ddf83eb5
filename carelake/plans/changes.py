"""What newly landed files change in the published marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.gold import MARTS
from carelake.plans.ingest import bronze_load, bronze_table
from carelake.plans.publish import build_gold, read_gold
from carelake.plans.silver import build_silver, read_silver
from carelake.schemas import TABLES
from carelake.sources.storage import Warehouse

#: What tells the rows of a mart apart; the others have a single row.
MART_KEYS = {
    "revenue_by_department": ("department",),
    "revenue_by_payment_method": ("payment_method",),
    "revenue_monthly": ("month_year",),
    "appointment_utilization_doctor": ("doctor_id",),
    "appointment_utilization_patient": ("patient_id",),
    "doctor_performance": ("doctor_id",),
    "patient_insights": ("age_group", "gender"),
    "medicine_utilization": ("medicine_name",),
    "outstanding_revenue": ("patient_id",),
}


def table_changes(before: DataFrame, after: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: rows_before, rows_after, added, removed and changed, rows being matched by ``key``.

    NULL equals NULL, in keys and elsewhere. Without a key the tables have one row each.
    """
    values = F.struct(*[c for c in before.columns if c not in key], F.lit(0).alias("_"))
    sides = [df.select(*key, values.alias("row"), F.lit(i).alias("side")) for i, df in enumerate((before, after))]
    old, new = F.max(F.when(F.col("side") == 0, F.col("row"))), F.max(F.when(F.col("side") == 1, F.col("row")))
    pairs = sides[0].unionByName(sides[1]).groupBy(*key).agg(old.alias("old"), new.alias("new"))
    has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return pairs.agg(
        F.count_if(has_old).alias("rows_before"),
        F.count_if(has_new).alias("rows_after"),
        F.count_if(has_new & ~has_old).alias("added"),
        F.count_if(has_old & ~has_new).alias("removed"),
        F.count_if(has_old & has_new & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
    )


def mart_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """``table_changes`` of every mart, with its table_name."""
    out = None
    for name in MARTS:
        row = table_changes(before[name], after[name], MART_KEYS.get(name, ())).select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def load_and_compare(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    landed: DataFrame,
    wh: Warehouse,
    as_of: dt.date | str | None = None,
    run_id: str = "update",
) -> DataFrame:
    """Load landed files onto the layers of ``wh``, refresh silver and marts, and report each mart's changes.

    The marts and silver must be there from an earlier run, else ``MissingLayer``
    is raised. All bronze rows are cleaned again, so a row rejected before is
    stored once its parent has arrived; stored rows never change.
    """
    before = read_gold(spark, wh)
    for t in TABLES:
        read_silver(spark, wh, t)
    bronze_load(spark, landed, wh)
    build_silver(spark, {t: bronze_table(spark, raw[t], wh, t) for t in TABLES}, wh, as_of, run_id)
    build_gold(spark, {t: read_silver(spark, wh, t) for t in TABLES}, wh, run_id, as_of)
    return mart_changes(before, read_gold(spark, wh))
