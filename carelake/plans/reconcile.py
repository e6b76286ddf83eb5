"""Reconciliation of stored marts against silver detail.

Every check returns rows of (check, key, silver_value, gold_value, difference,
passed) with values as ``decimal(18,2)``; ``passed`` compares NULL-safely, so a
missing value on one side fails. The marts are read as stored, so a mart that
was altered after it was built is caught.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]
VALUE = "decimal(18,2)"
RESULT_COLUMNS = ("check", "key", "silver_value", "gold_value", "difference", "passed")


def _result(df: DataFrame, check: str, key=None) -> DataFrame:
    s = F.col("silver_value").cast(VALUE)
    g = F.col("gold_value").cast(VALUE)
    return df.select(
        F.lit(check).alias("check"),
        (key if key is not None else F.lit(None).cast("string")).alias("key"),
        s.alias("silver_value"),
        g.alias("gold_value"),
        (g - s).cast(VALUE).alias("difference"),
        s.eqNullSafe(g).alias("passed"),
    )


def _pair(silver_value: DataFrame, gold_value: DataFrame, check: str) -> DataFrame:
    """One row from two one-value aggregates, each evaluated as a scalar subquery."""
    spark = silver_value.sparkSession
    row = spark.range(1).select(
        silver_value.scalar().alias("silver_value"), gold_value.scalar().alias("gold_value")
    )
    return _result(row, check)


def reconcile_patients(silver: Tables, gold: Tables) -> DataFrame:
    """Silver patient count against total_patients."""
    s = silver["patients"].agg(F.count(F.lit(1)).alias("silver_value"))
    g = gold["total_patients"].agg(F.sum("total_patients").alias("gold_value"))
    return _pair(s, g, "patients")


def reconcile_appointments(silver: Tables, gold: Tables) -> DataFrame:
    """Silver appointment count against appointments_summary.total_appointments."""
    s = silver["appointments"].agg(F.count(F.lit(1)).alias("silver_value"))
    g = gold["appointments_summary"].agg(F.sum("total_appointments").alias("gold_value"))
    return _pair(s, g, "appointments")


def reconcile_completed(silver: Tables, gold: Tables) -> DataFrame:
    """Silver Completed count against appointments_summary.completed_appointments (NULL as 0)."""
    s = silver["appointments"].agg(F.count_if(F.col("status") == "Completed").alias("silver_value"))
    g = gold["appointments_summary"].agg(
        F.coalesce(F.sum("completed_appointments"), F.lit(0)).alias("gold_value")
    )
    return _pair(s, g, "completed")


def reconcile_billed(silver: Tables, gold: Tables) -> DataFrame:
    """All silver amounts against stored pending amounts plus stored paid revenue."""
    s = silver["billing"].agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("silver_value"))
    pending = gold["outstanding_revenue"].select(F.coalesce(F.sum("pending_amount"), F.lit(0))).scalar()
    paid = gold["total_revenue"].select(F.coalesce(F.sum("total_revenue"), F.lit(0))).scalar()
    g = s.sparkSession.range(1).select((pending + paid).alias("gold_value"))
    return _pair(s, g, "billed")


def reconcile_paid(silver: Tables, gold: Tables) -> DataFrame:
    """Paid silver amounts (NULL when none) against total_revenue."""
    s = silver["billing"].agg(
        F.sum(F.when(F.col("payment_status") == "Paid", F.col("amount"))).alias("silver_value")
    )
    g = gold["total_revenue"].agg(F.sum("total_revenue").alias("gold_value"))
    return _pair(s, g, "paid")


def reconcile_department(silver: Tables, gold: Tables) -> DataFrame:
    """Paid revenue per specialization against revenue_by_department, in both directions."""
    from carelake.plans.gold import paid_by_doctor

    docs = silver["doctors"].select("doctor_id", F.col("specialization").alias("key"))
    s = paid_by_doctor(silver).join(docs, "doctor_id").groupBy("key").agg(F.sum("amount").alias("silver_value"))
    g = gold["revenue_by_department"].select(F.col("department").alias("key"), F.col("total_revenue").alias("gold_value"))
    both = s.join(g, s["key"].eqNullSafe(g["key"]), "full_outer").select(
        F.coalesce(s["key"], g["key"]).alias("key"), "silver_value", "gold_value"
    )
    return _result(both, "department", F.col("key")).orderBy(F.asc_nulls_last("key"))


CHECKS = {
    "reconcile_patients": reconcile_patients,
    "reconcile_appointments": reconcile_appointments,
    "reconcile_completed": reconcile_completed,
    "reconcile_billed": reconcile_billed,
    "reconcile_paid": reconcile_paid,
    "reconcile_department": reconcile_department,
}


def reconcile_report(silver: Tables, gold: Tables) -> DataFrame:
    """All six checks as one table."""
    out = None
    for fn in CHECKS.values():
        df = fn(silver, gold)
        out = df if out is None else out.unionByName(df)
    return out
