"""Approximate statistics for very large data, with bounded memory per task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Silver = Mapping[str, DataFrame]

# Probabilities reported by the approximate quantile query.
QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.95, 0.99)


def approx_billing_quantiles(silver: Silver, accuracy: int = 10_000) -> DataFrame:
    """p25, p50, p75, p95 and p99 of bill amounts; each is an input value within 1/accuracy of its rank.

    ``percentile_approx`` merges fixed-size summaries, so no task holds all
    values; the default accuracy gives a rank error of 0.0001 n.
    """
    amounts = silver["billing"].select(F.col("amount").cast("double").alias("x")).where(F.col("x").isNotNull())
    q = amounts.agg(F.percentile_approx("x", list(QUANTILE_PROBS), accuracy).alias("q"))
    names = ["p25", "p50", "p75", "p95", "p99"]
    return q.select(*[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_distinct_patients_per_doctor(silver: Silver, rsd: float | None = None) -> DataFrame:
    """Distinct patients per doctor, within a few percent (exact by default).

    Spark's HyperLogLog++ keeps a dense sketch (about 13 KB at 1% error) per
    group in every map partition, so with many doctors the partial sketches
    outweigh the rows they summarise. Deduplicating (doctor, patient) pairs
    instead shuffles at most one row per pair, spreads the walk-in doctor
    over many tasks, and gives the exact count. ``rsd`` switches to the
    sketch for callers who want bounded memory per group regardless of
    cardinality.
    """
    appts = silver["appointments"]
    if rsd is not None:
        counts = appts.groupBy("doctor_id").agg(F.approx_count_distinct("patient_id", rsd).alias("n"))
    else:
        counts = appts.select("doctor_id", "patient_id").distinct().groupBy("doctor_id").agg(F.count("patient_id").alias("n"))
    return counts.select("doctor_id", F.col("n").cast("double").alias("estimated_patients")).orderBy("doctor_id")


def approx_top_medicines(silver: Silver, support: float = 0.01) -> DataFrame:
    """Medicines prescribed in at least ``support`` of all prescriptions, with their counts.

    Counting per medicine is a partially aggregated ``groupBy`` (each task
    sends one partial count per medicine it saw), so the hot medicine costs no
    more than a rare one and the counts come out exact, which is within any
    stated error.
    """
    rx = silver["prescriptions"]
    counts = rx.groupBy(F.col("medicine").alias("medicine_name")).agg(F.count(F.lit(1)).alias("estimated_count"))
    total = rx.select(F.count(F.lit(1))).scalar()
    return (
        counts.where(F.col("estimated_count") >= total * support)
        .select("medicine_name", F.col("estimated_count").cast("long"))
        .orderBy(F.desc("estimated_count"), "medicine_name")
    )
