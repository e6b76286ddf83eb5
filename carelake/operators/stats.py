"""Distribution statistics: exact quantiles, box summaries, histograms, counts.

Exact quantiles avoid Spark's ``percentile`` aggregate, whose final step holds
every distinct value of the column in one task. Instead the distinct values
(with their counts) are split into value ranges of bounded size, range totals
locate the bucket that holds each wanted rank, and only those buckets are
sorted, each in its own task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from carelake.sources.storage import literal_frame

# Distinct values per bucket that one task sorts when locating a rank.
_VALUES_PER_BUCKET = 200_000
_MAX_BUCKETS = 8192


def _value_counts(df: DataFrame, col: str) -> DataFrame:
    return (
        df.select(F.col(col).cast("double").alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def ranked_values(df: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the ascending, non-NULL values of ``col``.

    Ties span their positions. Runs as a few small jobs; the driver only sees
    one total per bucket and the requested values.
    """
    spark = df.sparkSession
    if not ranks:
        return {}
    vc = _value_counts(df, col).persist()
    try:
        return _ranked_values(spark, vc, ranks)
    finally:
        vc.unpersist()


def _ranked_values(spark: SparkSession, vc: DataFrame, ranks: Sequence[int]) -> dict[int, float]:
    distinct = vc.count()
    if distinct == 0:
        return {}
    buckets = min(_MAX_BUCKETS, max(1, math.ceil(distinct / _VALUES_PER_BUCKET)))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(vc.approxQuantile("v", probs, 1.0 / (4 * buckets))))
    else:
        cuts = []
    splits = [-math.inf, *cuts, math.inf] if cuts else [-math.inf, math.inf]
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="b").transform(vc)
    else:
        bucketed = vc.withColumn("b", F.lit(0.0))
    bucketed = bucketed.withColumn("b", F.col("b").cast("int"))
    totals = sorted(
        (r["b"], r["n"]) for r in bucketed.groupBy("b").agg(F.sum("c").alias("n")).collect()
    )
    starts, acc = [], 0
    for b, n in totals:
        starts.append((b, acc, n))
        acc += n
    wanted = []
    for r in sorted(set(ranks)):
        for b, start, n in starts:
            if start <= r < start + n:
                wanted.append((b, r - start, r))
                break
    targets = literal_frame(
        spark,
        wanted,
        T.StructType(
            [
                T.StructField("b", T.IntegerType()),
                T.StructField("local", T.LongType()),
                T.StructField("rank", T.LongType()),
            ]
        ),
    )
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    needed = bucketed.where(F.col("b").isin([t[0] for t in wanted]))
    cum = needed.withColumn("end", F.sum("c").over(w)).withColumn("start", F.col("end") - F.col("c"))
    hits = cum.join(
        F.broadcast(targets),
        (cum["b"] == targets["b"])
        & (targets["local"] >= cum["start"])
        & (targets["local"] < cum["end"]),
    ).select(targets["rank"], cum["v"])
    return {r["rank"]: r["v"] for r in hits.collect()}


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> tuple[int, list]:
    """``(n, [q(p) for p in probs])`` with linear interpolation at ``h = (n-1)p``.

    Quantiles are ``None`` when there are no values.
    """
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return 0, [None for _ in probs]
    ranks = []
    for p in probs:
        h = (n - 1) * p
        ranks += [math.floor(h), math.ceil(h)]
    vals = ranked_values(df, col, ranks)
    out = []
    for p in probs:
        h = (n - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        a, b = vals[lo], vals[hi]
        out.append(a + (h - lo) * (b - a))
    return n, out


BOX_SCHEMA = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower_whisker", T.DoubleType()),
        T.StructField("upper_whisker", T.DoubleType()),
        T.StructField("low_outliers", T.LongType()),
        T.StructField("high_outliers", T.LongType()),
    ]
)


def box_summary(df: DataFrame, col: str) -> DataFrame:
    """One row: n, quartiles, whiskers at the furthest values inside 1.5 IQR, outlier counts."""
    spark: SparkSession = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    n, (q1, med, q3) = exact_quantiles(values, "x", [0.25, 0.5, 0.75])
    if n == 0:
        return literal_frame(spark, [(0, None, None, None, None, None, 0, 0)], BOX_SCHEMA)
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col("x")
    agg = values.agg(
        F.min(F.when(x >= lo_fence, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_fence, x)).alias("upper_whisker"),
        F.count_if(x < lo_fence).alias("low_outliers"),
        F.count_if(x > hi_fence).alias("high_outliers"),
    )
    return agg.select(
        F.lit(n).cast("long").alias("n"),
        F.lit(q1).cast("double").alias("q1"),
        F.lit(med).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        "lower_whisker",
        "upper_whisker",
        F.coalesce("low_outliers", F.lit(0)).cast("long").alias("low_outliers"),
        F.coalesce("high_outliers", F.lit(0)).cast("long").alias("high_outliers"),
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; empty bins kept with 0.

    The maximum falls in the last bin; a constant column spans value - 0.5 to
    value + 0.5; no values give no rows. Columns: bin, lower, upper, n.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    mn = values.select(F.min("x")).scalar()
    mx = values.select(F.max("x")).scalar()
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    w = (hi - lo) / bins
    binned = values.select(F.least(F.floor((F.col("x") - lo) / w) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(mn.isNotNull())
    out = frame.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("lower"),
        (lo + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out.orderBy("bin")


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value of ``col``, largest first (ties by value)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(col))
    )
