"""Alerts on visits that still have no outcome two weeks after their date.

Raw appointments arrive as a stream of extract runs. What is known of each visit
is kept as a table beside the stream's checkpoint, as a visit can fall due in a
run that has no row of it. Each micro-batch brings that table forward and appends
its alerts. Two folders hold the table in turn: a batch reads the one its
predecessor wrote and writes the other, so a batch that is delivered again after
a stop ends in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carelake.functions.parsing import capitalize, missing_to_null, parse_date, strict_int, strip_text
from carelake.schemas import raw_schema
from carelake.sources.storage import Warehouse, literal_frame, read_or_empty

#: Days after its date from which a visit without an outcome is overdue.
GRACE = 14
_DAY = 86_400_000_000
_ALERT = T.StructType([T.StructField("alerted_at", T.LongType()), T.StructField("appointment_date", T.DateType())])
KNOWN_SCHEMA = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("alert", _ALERT),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("appointment_date", T.DateType()),
        T.StructField("alerted_at", T.TimestampType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def latest_of_runs(appointments: DataFrame) -> DataFrame:
    """(appointment_id, run, day, status): the last readable date and the last status that each run gives a visit."""
    status = F.nullif(strip_text(missing_to_null("status")), F.lit(""))
    rows = appointments.select(
        strict_int("appointment_id").alias("appointment_id"),
        F.unix_micros("extracted_at").alias("run"),
        F.struct("src_file", "src_line").alias("at"),
        parse_date("appointment_date").alias("day"),
        capitalize(status).alias("status"),
    )
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c)
    return rows.where("appointment_id IS NOT NULL").groupBy("appointment_id", "run").agg(last("day"), last("status"))


def judge_runs(known: DataFrame, news: DataFrame, runs: list[int]) -> DataFrame:
    """``known`` after the extract ``runs`` (microseconds), which bring ``news``.

    Every visit is judged after every run, with or without a row in it. The
    first run after which it is overdue becomes its alert, which stays.
    """
    arrival = Window.partitionBy("appointment_id").orderBy("run")
    so_far = arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = known.withColumn("run", F.lit(None).cast("long"))
    entries = before.unionByName(news.withColumn("alert", F.lit(None).cast(_ALERT))).select(
        "appointment_id",
        "run",
        "alert",
        F.last("day", ignorenulls=True).over(so_far).alias("day"),
        F.last("status", ignorenulls=True).over(so_far).alias("status"),
        F.lead("run").over(arrival).alias("until"),
    )
    due = F.greatest(F.col("run"), (F.unix_date("day").cast("long") + GRACE) * _DAY)
    times = F.filter(F.array(*[F.lit(r).cast("long") for r in runs]), lambda r: (r >= F.col("due")) & (F.col("until").isNull() | (r < F.col("until"))))
    overdue = F.when((F.col("status") == "Scheduled") & F.col("day").isNotNull(), F.array_min(times))
    judged = entries.withColumn("due", due).withColumn("overdue", overdue)
    found = F.when(F.col("overdue").isNotNull(), F.struct(F.col("overdue").alias("alerted_at"), F.col("day").alias("appointment_date")))
    latest = F.max(F.struct("run", "day", "status"))
    return judged.groupBy("appointment_id").agg(
        latest["day"].alias("day"), latest["status"].alias("status"), F.coalesce(F.max("alert"), F.min(found)).alias("alert")
    )


def _known(wh: Warehouse, epoch: int) -> str:
    return wh.path("outcome_alerts", f"known-{epoch % 2}")


def alert_batch_writer(wh: Warehouse):
    """The ``foreachBatch`` function that judges all visits after each extract run of a micro-batch.

    A micro-batch may bring several runs, but runs must come whole and in ascending order.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = spark.read.schema(KNOWN_SCHEMA).parquet(_known(wh, epoch - 1)) if epoch else literal_frame(spark, [], KNOWN_SCHEMA)
        runs = sorted(r[0] for r in batch.select(F.unix_micros("extracted_at")).distinct().collect())
        judge_runs(known, latest_of_runs(batch), runs).write.mode("overwrite").parquet(_known(wh, epoch))
        if runs:
            alerts = spark.read.schema(KNOWN_SCHEMA).parquet(_known(wh, epoch)).where(F.col("alert.alerted_at") >= runs[0])
            alerts = alerts.select("appointment_id", "alert.appointment_date", F.timestamp_micros("alert.alerted_at").alias("alerted_at"), F.lit(epoch).cast("long").alias("epoch"))
            alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(wh.path("outcome_alerts", "alerts"))

    return write


def start_outcome_alerts(spark: SparkSession, source_dir: str, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Start the stream of raw appointments from ``source_dir``; it goes on where the one before it stopped."""
    stream = spark.readStream.schema(raw_schema("appointments")).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(source_dir)
    writer = stream.writeStream.foreachBatch(alert_batch_writer(wh)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def outcome_alerts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(appointment_id, appointment_date, alerted_at) of every alert so far."""
    return read_or_empty(spark, wh.path("outcome_alerts", "alerts"), ALERT_SCHEMA).drop("epoch")
