"""Numbering of repeated rows without sending a large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_copies(
    df: DataFrame,
    group_cols: Sequence[str],
    index_col: str = "copy_no",
    chunk: int = 100_000,
    partitions: int | None = None,
) -> DataFrame:
    """One output row per input row, numbered 1..n within each group of equal rows.

    Rows equal in ``group_cols`` must be equal in every column. They are first
    counted with a partially aggregated ``groupBy`` (so a group holding a third
    of the input collapses map-side), then split into chunks of at most
    ``chunk`` copies that are spread over tasks before being expanded again.
    """
    others = [c for c in df.columns if c not in group_cols]
    counted = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in others]
    )
    # Groups up to one chunk are expanded where they are; only larger groups
    # are cut into chunks and spread before expanding (the aggregation above
    # is computed once and reused by both branches).
    small = counted.where(F.col("_n") <= chunk).withColumn(index_col, F.explode(F.sequence(F.lit(1), F.col("_n").cast("long"))))
    big = counted.where(F.col("_n") > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("long")))
    )
    spread = big.repartition(partitions, *group_cols, "_chunk") if partitions else big.repartition(*group_cols, "_chunk")
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk)
    big_out = spread.withColumn(index_col, F.explode(F.sequence(lo, hi))).drop("_chunk")
    return small.unionByName(big_out).drop("_n")
