"""Raw (bronze) tables: all-text extracts with lineage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import missing_to_null
from carelake.schemas import LINEAGE, RAW_COLUMNS, TABLES


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer partitions than the cluster has cores.

    A table stored as one large file (one row group) is read by one task, and
    the row-wise cleaning that follows is CPU-bound; it is redistributed
    round-robin. Inputs that already keep more than half of the cores busy, as
    large inputs do, are left as they are: moving all rows would cost more.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def read_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five raw tables of a data folder, by name."""
    return {t: spread(read_table(spark, data_dir, t)) for t in TABLES}


def with_missing_as_null(raw: DataFrame, table: str) -> DataFrame:
    """Source columns with missing-value tokens turned into NULL; lineage unchanged."""
    cols = [missing_to_null(F.col(c)).alias(c) for c in RAW_COLUMNS[table]]
    return raw.select(*cols, *LINEAGE)
