"""How records change over extract runs, and what patients were given together or in a row."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.parsing import capitalize, lenient_int, missing_to_null, parse_date, strict_int, strip_text
from carelake.operators.validate import first_by_order
from carelake.plans.silver import clean_patients
from carelake.schemas import ROW_ORDER

Tables = Mapping[str, DataFrame]

PATIENT_DETAILS = ("name", "gender", "dob", "city", "contact_no")
LAST_DAY = (dt.date(9999, 12, 31) - dt.date(1970, 1, 1)).days


def utc_day(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """The start of ``day`` in UTC as a timestamp, whatever the session's time zone."""
    return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000_000))


def appointment_status_history(appointments: DataFrame) -> DataFrame:
    """The statuses each raw appointment took, in the order of arrival.

    One row per (appointment_id, seq): status, the extract run that brought it,
    the run that brought the next one and the days between (NULL for the last
    status). Repeats of the current status start no entry; any status text
    counts. Rows without a readable id or a status are left out.
    """
    status = F.nullif(strip_text(missing_to_null("status")), F.lit(""))
    rows = appointments.select(strict_int("appointment_id").alias("appointment_id"), capitalize(status).alias("status"), *ROW_ORDER)
    rows = rows.where("appointment_id IS NOT NULL AND status IS NOT NULL")
    arrival = Window.partitionBy("appointment_id").orderBy(*ROW_ORDER)
    entries = rows.withColumn("before", F.lag("status").over(arrival)).where("before IS NULL OR before <> status")
    next_at = F.lead("extracted_at").over(arrival)
    return entries.select(
        "appointment_id",
        F.row_number().over(arrival).alias("seq"),
        "status",
        "extracted_at",
        next_at.alias("next_at"),
    ).withColumn("days_held", F.datediff(utc_day(F.col("next_at")), utc_day(F.col("extracted_at"))))


def late_arrivals(raw: Tables) -> DataFrame:
    """Appointments, prescriptions and bills first brought a week or more after the appointment's date.

    One row per (table_name, extracted_at, weeks_late): the number of ids that
    arrived so. An id arrives with its first raw row; later versions don't
    count. The date is the first readable one of the appointment in any run.
    """
    appointment = strict_int("appointment_id")
    ids = {
        "appointments": (appointment, appointment),
        "prescriptions": (lenient_int("prescription_id"), lenient_int("appointment_id")),
        "billing": (strict_int("bill_id"), appointment),
    }
    dated = raw["appointments"].select(appointment.alias("visit"), parse_date("appointment_date").alias("day"), *ROW_ORDER)
    days = first_by_order(dated.where("visit IS NOT NULL AND day IS NOT NULL"), "visit", ROW_ORDER, ("visit", "day"))
    arrived = None
    for table, (key, visit) in ids.items():
        rows = raw[table].select(key.alias("id"), visit.alias("visit"), *ROW_ORDER).where("id IS NOT NULL")
        first = first_by_order(rows, "id", ROW_ORDER, ("id", "visit", "extracted_at"))
        first = first.where("visit IS NOT NULL").select(F.lit(table).alias("table_name"), "visit", "extracted_at")
        arrived = first if arrived is None else arrived.unionByName(first)
    weeks = F.floor(F.datediff(utc_day(F.col("extracted_at")), F.col("day")) / 7).cast("int")
    late = arrived.join(days, "visit").withColumn("weeks_late", weeks).where("weeks_late >= 1")
    return late.groupBy("table_name", "extracted_at", "weeks_late").agg(F.count("*").alias("rows"))


def patient_history(patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every version of a patient's cleaned details with the time it held.

    Versions follow each other without gaps: ``valid_to`` is the next one's
    ``valid_from``, NULL for the current one. Of several valid rows in one
    extract run the last counts, and repeated details start no version.
    """
    valid = clean_patients(patients, as_of).where("reason IS NULL")
    last = F.max(F.struct("src_file", "src_line", F.struct(*PATIENT_DETAILS).alias("details"))).alias("last")
    runs = valid.groupBy("patient_id", "extracted_at").agg(last).select("patient_id", "extracted_at", "last.details")
    arrival = Window.partitionBy("patient_id").orderBy("extracted_at")
    changed = runs.withColumn("before", F.lag("details").over(arrival)).where(~F.col("before").eqNullSafe(F.col("details")))
    return changed.select(
        "patient_id", "details.*", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(arrival).alias("valid_to")
    )


def pending_bill_collection(checked_bills: DataFrame) -> DataFrame:
    """Pending bills by the month first sent and the whole weeks until a later extract shows them paid.

    ``checked_bills`` are the cleaner's rows with their ``reason``. The first
    valid row of a bill is the one that silver stores. ``weeks_to_pay`` is NULL
    for bills never paid; ``amount`` sums the stored amounts.
    """
    stored = F.min(F.struct(*ROW_ORDER, "payment_status", "amount")).alias("stored")
    paid_at = F.min(F.when(F.col("payment_status") == "Paid", F.col("extracted_at"))).alias("paid_at")
    bills = checked_bills.where("reason IS NULL").groupBy("bill_id").agg(stored, paid_at).where("stored.payment_status = 'Pending'")
    sent = utc_day(F.col("stored.extracted_at"))
    return (
        bills.groupBy(
            F.trunc(sent, "month").alias("sent_month"),
            F.floor(F.datediff(utc_day(F.col("paid_at")), sent) / 7).cast("int").alias("weeks_to_pay"),
        )
        .agg(F.count("*").alias("bills"), F.sum("stored.amount").cast("decimal(18,2)").alias("amount"))
    )


def treatment_periods(silver: Tables) -> DataFrame:
    """Courses of one medicine that overlap or follow each other without a free day, as one period per patient.

    ``overlap_days`` counts the days that courses cover more than once.
    Prescriptions without a duration of a day or more, and courses that would
    end after the year 9999, are left out.
    """
    visits = silver["appointments"].select("appointment_id", "patient_id", F.unix_date("appointment_date").cast("long").alias("first"))
    courses = silver["prescriptions"].where("duration_days >= 1").select("appointment_id", "medicine", "duration_days").join(visits, "appointment_id")
    courses = courses.where(F.col("duration_days") <= F.lit(LAST_DAY + 1) - F.col("first"))
    # Courses that start on one day belong together, so a period has at most one row per day to order.
    starts = courses.groupBy("patient_id", "medicine", "first").agg(F.count("*").alias("courses"), F.sum("duration_days").alias("days"), F.max("duration_days").alias("longest"))
    starts = starts.withColumn("last", F.col("first") + F.col("longest") - 1)
    by_day = Window.partitionBy("patient_id", "medicine").orderBy("first")
    reach = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    marked = starts.withColumn("opens", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    periods = marked.withColumn("period", F.sum("opens").over(by_day)).groupBy("patient_id", "medicine", "period")
    merged = periods.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("courses").alias("courses"), F.sum("days").alias("days"))
    return merged.select(
        "patient_id",
        "medicine",
        F.date_from_unix_date(F.col("first").cast("int")).alias("period_start"),
        F.date_from_unix_date(F.col("last").cast("int")).alias("period_end"),
        "courses",
        (F.col("days") - (F.col("last") - F.col("first") + 1)).alias("overlap_days"),
    )


def co_prescribed_medicines(silver: Tables) -> DataFrame:
    """Pairs of medicines prescribed at the same visit, and how much more often than by chance (``lift``).

    Visits with the same medicines are counted together before pairs are
    formed, so the work grows with the different combinations.
    """
    combined = (
        silver["prescriptions"]
        .groupBy("appointment_id")
        .agg(F.array_sort(F.collect_set("medicine")).alias("medicines"))
        .groupBy("medicines")
        .agg(F.count("*").alias("visits"))
    )
    total = combined.select(F.sum("visits")).scalar()
    each = combined.select(F.explode("medicines").alias("medicine"), "visits").groupBy("medicine").agg(F.sum("visits").alias("visits"))
    first = combined.select("visits", "medicines", F.posexplode("medicines").alias("at", "medicine_a"))
    later = F.slice("medicines", F.col("at") + 2, F.size("medicines"))
    pairs = first.select("medicine_a", F.explode(later).alias("medicine_b"), "visits").groupBy("medicine_a", "medicine_b").agg(F.sum("visits").alias("visits"))
    of_a = each.select(F.col("medicine").alias("medicine_a"), F.col("visits").alias("with_a"))
    of_b = each.select(F.col("medicine").alias("medicine_b"), F.col("visits").alias("with_b"))
    lift = F.col("visits").cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))
    return pairs.join(of_a, "medicine_a").join(of_b, "medicine_b").select("medicine_a", "medicine_b", "visits", lift.alias("lift"))
