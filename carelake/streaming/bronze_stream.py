"""Landed files as a stream into bronze, each file exactly once.

Landed-file rows (path, tab, landed_at, content) arrive as Parquet files in a
drop folder, in landed order. Each micro-batch drops files already ingested
(path is unique), tidies the rest as the batch load does and writes their
bronze rows and an ingest log under the batch's epoch, replacing that epoch's
output if the batch is replayed after a failure. A file offered again in a
later batch is skipped by the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.plans.ingest import LANDED_COLUMNS, bronze_rows, landed_schema
from carelake.sources.storage import Warehouse, read_if_exists, literal_frame

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("tab", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def _paths(wh: Warehouse) -> tuple[str, str]:
    return wh.path("bronze_stream", "landed"), wh.path("bronze_stream", "log")


def bronze_batch_writer(wh: Warehouse):
    rows_path, log_path = _paths(wh)

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        log = read_if_exists(spark, log_path, LOG_SCHEMA)
        files = batch.dropDuplicates(["path"])
        if log is not None:
            done = log.where(F.col("epoch") != epoch_id).select(F.col("file").alias("path"))
            files = files.join(done, "path", "left_anti")
        rows, _ = bronze_rows(files)
        staged_path = wh.path("bronze_stream", "_batch", str(epoch_id))
        rows.select(*LANDED_COLUMNS, "src_file", "src_line", "extracted_at", "tab").write.mode("overwrite").parquet(staged_path)
        staged = spark.read.schema(landed_schema()).parquet(staged_path)
        (
            staged.withColumn("epoch", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch", "tab")
            .parquet(rows_path)
        )
        counts = staged.groupBy(F.col("src_file").alias("file")).agg(F.count(F.lit(1)).alias("n"))
        entries = files.select(F.col("path").alias("file"), "tab").join(counts, "file", "left").select(
            "file",
            F.concat(F.lit("bronze."), F.col("tab")).alias("table"),
            F.coalesce("n", F.lit(0)).cast("long").alias("rows"),
            F.lit(epoch_id).cast("long").alias("epoch"),
        )
        entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(log_path)

    return write


def start_bronze_stream(spark: SparkSession, source_dir: str, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Start ingesting landed-file rows dropped into ``source_dir``."""
    stream = (
        spark.readStream.schema(LANDED_FILE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(bronze_batch_writer(wh)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per ingested file: file, table, rows."""
    _, log_path = _paths(wh)
    log = read_if_exists(spark, log_path, LOG_SCHEMA)
    if log is None:
        return literal_frame(spark, [], LOG_SCHEMA).drop("epoch")
    return log.select("file", "table", "rows").orderBy("file")
