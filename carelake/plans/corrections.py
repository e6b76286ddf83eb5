"""Silver brought up to date with later versions of its rows, and what then doesn't fit together.

A load stores the first valid version of each row and never changes it. Outcomes
and payments often arrive weeks later, as new versions of a visit or bill.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import capitalize, missing_to_null, parse_date, strict_int, strip_text
from carelake.operators.keysets import KeySet
from carelake.plans.histories import utc_day
from carelake.plans.publish import build_gold
from carelake.plans.silver import parent_keys, read_silver, repeated_keys
from carelake.schemas import KEYS, ROW_ORDER, SILVER_COLUMNS, TABLES
from carelake.sources.storage import COMPRESSION, Warehouse

Tables = Mapping[str, DataFrame]


def last_versions(stored: DataFrame, checked: DataFrame, table: str) -> DataFrame:
    """The stored rows of ``table``, each as its last valid version in ``checked`` has it.

    ``checked`` are the cleaner's rows with their ``reason``. Whole rows are
    replaced, so a newer NULL replaces a value. Rows without a valid version
    there stay as they are; no key is added.
    """
    key, columns = KEYS[table], SILVER_COLUMNS[table]
    version = F.struct(*ROW_ORDER, F.struct(*columns).alias("row"))
    newest = checked.where("reason IS NULL").groupBy(key).agg(F.max(version)["row"].alias("newest"))
    row = F.coalesce("newest", F.struct(*columns)).alias("row")
    return stored.join(newest, key, "left").select(row).select("row.*")


def last_versions_in_place(stored: DataFrame, checked: DataFrame, table: str, path: str) -> DataFrame:
    """``last_versions`` of a table with one row per key. Only versions of rows that have several are moved.

    The keys are packed into folders that start with ``path``.
    """
    key, columns = KEYS[table], SILVER_COLUMNS[table]
    valid = checked.where("reason IS NULL")
    keys = {"stored": stored.select(key), "valid": valid.select(key), "repeated": repeated_keys(valid, key)}
    packed = {name: parent_keys(rows, key, f"{path}-{name}-keys") for name, rows in keys.items()}
    if not all(isinstance(p, KeySet) for p in packed.values()):
        return last_versions(stored, checked, table)
    versions = packed["repeated"].mark(packed["stored"].mark(valid, key, "_stored").where("_stored"), key, "_repeated")
    version = F.struct(*ROW_ORDER, F.struct(*columns).alias("row"))
    newest = versions.where("_repeated").groupBy(key).agg(F.max(version)["row"].alias("newest")).select("newest.*")
    without = packed["valid"].mark(stored, key, "_valid").where("NOT _valid")
    return newest.unionByName(versions.where("NOT _repeated").select(*columns)).unionByName(without.select(*columns))


def correct_silver(
    spark: SparkSession, silver: Tables, checked: Tables, wh: Warehouse, as_of: dt.date | str | None = None, run_id: str = "corrections"
) -> None:
    """Store the last valid versions of all silver tables in ``wh`` and publish every mart over them.

    ``wh`` must be another warehouse than that of ``silver``, whose readers are
    not disturbed. Doing it again writes the same rows.
    """

    def store(t: str) -> None:
        last = last_versions_in_place(silver[t], checked[t], t, wh.staging(run_id, t))
        last.write.mode("overwrite").parquet(wh.silver(t), compression=COMPRESSION)

    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(store, TABLES))
    build_gold(spark, {t: read_silver(spark, wh, t) for t in TABLES}, wh, run_id, as_of)


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """(measure, before, after) for each column of two one-row summaries."""

    def measures(summary: DataFrame, name: str) -> DataFrame:
        numbers = summary.select(*[F.col(c).cast("decimal(18,2)").alias(c) for c in summary.columns])
        return numbers.unpivot([], summary.columns, "measure", name)

    return measures(before, "before").join(measures(after, "after"), "measure")


def visit_billing_audit(silver: Tables, rejects: DataFrame) -> DataFrame:
    """Visits and bills that don't fit together: one row per (appointment_id, issue).

    ``unbilled``: completed without a bill. ``cancelled``: cancelled with bills.
    ``several_bills``: two or more. ``other_patient``: bills to another patient
    than the visit's; only those are counted. ``rejected_rows`` is the number of
    raw bills of the visit that failed a rule, from the audited ``rejects``.
    """
    bills = silver["billing"].select("appointment_id", F.col("patient_id").alias("billed"), "amount")
    visits = silver["appointments"].select("appointment_id", "patient_id", "status")
    elsewhere = F.col("billed") != F.col("patient_id")
    totals = (
        visits.join(bills, "appointment_id", "left")
        .groupBy("appointment_id", "status")
        .agg(
            F.count("billed").alias("n"),
            F.sum("amount").alias("total"),
            F.count_if(elsewhere).alias("n_elsewhere"),
            F.sum(F.when(elsewhere, F.col("amount"))).alias("total_elsewhere"),
        )
    )

    def issue(name: str, found: F.Column, n: str = "n", total: str = "total") -> F.Column:
        amount = F.coalesce(F.col(total), F.lit(0)).cast("decimal(18,2)")
        return F.when(found, F.struct(F.lit(name).alias("issue"), F.col(n).alias("bills"), amount.alias("amount")))

    n, status = F.col("n"), F.col("status")
    issues = F.array(
        issue("unbilled", (status == "Completed") & (n == 0)),
        issue("cancelled", (status == "Cancelled") & (n > 0)),
        issue("several_bills", n > 1),
        issue("other_patient", F.col("n_elsewhere") > 0, "n_elsewhere", "total_elsewhere"),
    )
    found = totals.select("appointment_id", F.inline(F.array_compact(issues)))
    visit = strict_int(missing_to_null(F.get_json_object("row_data", "$.appointment_id")))
    failed = rejects.where("table_name = 'billing'").groupBy(visit.alias("appointment_id")).agg(F.count("*").alias("rejected_rows"))
    return found.join(failed, "appointment_id", "left").fillna(0, ["rejected_rows"])


def reminder_outcomes(appointments: DataFrame, bookings: DataFrame) -> DataFrame:
    """How visits ended, by channel, weeks booked ahead, reminders sent and the last answer to them.

    A visit's status is the last that any raw row gives it, its date the first
    readable one. Visits without a booking, date or status are left out, as are
    those still scheduled. A booking made after the visit has negative weeks.
    """
    text = F.nullif(strip_text(missing_to_null("status")), F.lit(""))
    rows = appointments.select(
        strict_int("appointment_id").alias("appointment_id"), capitalize(text).alias("status"), parse_date("appointment_date").alias("day"), *ROW_ORDER
    )
    last_status = F.max(F.when(F.col("status").isNotNull(), F.struct(*ROW_ORDER, "status")))["status"]
    first_day = F.min(F.when(F.col("day").isNotNull(), F.struct(*ROW_ORDER, "day")))["day"]
    visits = rows.where("appointment_id IS NOT NULL").groupBy("appointment_id").agg(last_status.alias("status"), first_day.alias("day"))
    ended = visits.where("status <> 'Scheduled' AND day IS NOT NULL")
    answers = F.filter(F.transform("reminders", lambda r: r["answer"]), lambda a: a.isNotNull())
    booked = bookings.select(
        "appointment_id",
        "channel",
        utc_day(F.col("booked_at")).alias("booked_on"),
        F.coalesce(F.size(F.array_compact("reminders")), F.lit(0)).alias("reminders"),
        F.try_element_at(answers, F.lit(-1)).alias("last_answer"),
    )
    weeks = F.floor(F.datediff("day", "booked_on") / 7).cast("int")
    outcome = lambda status: F.count_if(F.col("status") == status)
    return (
        ended.join(booked, "appointment_id")
        .groupBy("channel", weeks.alias("weeks_ahead"), "reminders", "last_answer")
        .agg(
            F.count("*").alias("visits"),
            outcome("Completed").alias("completed"),
            outcome("Cancelled").alias("cancelled"),
            outcome("No show").alias("no_show"),
        )
    )
