"""Visits to expect in the coming weeks, for staff planning."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.operators.validate import first_by_order
from carelake.plans.histories import utc_day, utc_midnight
from carelake.plans.silver import APPOINTMENT_STATUSES, clean_appointments, clean_doctors, clean_patients, silver_rows
from carelake.schemas import KEYS, ROW_ORDER

Tables = Mapping[str, DataFrame]

#: Weeks forecast, past weeks learned from, and weeks that late rows take to arrive.
WEEKS, HISTORY, SETTLING = 4, 26, 4
#: Visits of the weeks forecast, and those of past weeks by whether they were known as far ahead.
KINDS = ("booked", "early", "later")
_WEEK = dt.timedelta(weeks=1)


def _monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def weekly_visit_forecast(raw: Tables, origin: dt.date | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Visits expected per specialization in the four weeks from ``origin``, a Monday.

    Only rows extracted before ``origin`` are used, as they would be on that
    day. Part of a week's visits are already booked then; the others are
    expected to be as many as were added to past weeks from the same number of
    weeks ahead on, scaled by how bookings have grown since. Without an
    ``origin``, it is the last Monday at least 35 days before the newest
    extract, so that the forecast can be compared with what came. Without
    enough past weeks, only booked visits are expected. Every specialization of
    a valid doctor has its rows.

    Patients and doctors often arrive after their visits, which then become
    valid. So visits whose patient or doctor is unknown count, but not those
    whose patient or doctor was refused; visits of unknown doctors are spread
    over the specializations in proportion.
    """
    first, last = raw["appointments"].select(utc_day(F.min("extracted_at")), utc_day(F.max("extracted_at"))).first()
    if origin is None:
        origin = _monday((last or dt.date.today()) - dt.timedelta(days=35))
    if origin.weekday() != 0:
        raise ValueError(f"{origin} is not a Monday")
    # A week counts as past experience if extracts cover it from four weeks ahead on and late rows are in.
    oldest = max(origin - (HISTORY + SETTLING) * _WEEK, _monday(first or origin) + (WEEKS + 1) * _WEEK)
    newest = origin - SETTLING * _WEEK
    past_weeks = max((newest - oldest).days // 7, 0)

    known = {t: raw[t].where(F.col("extracted_at") < utc_midnight(origin)) for t in ("patients", "doctors", "appointments")}
    checked = {"patients": clean_patients(known["patients"], as_of), "doctors": clean_doctors(known["doctors"])}
    parents = {t: silver_rows(rows, t) for t, rows in checked.items()}
    visits = clean_appointments(known["appointments"], parents["patients"], parents["doctors"])
    visits = visits.where(F.col("reason").isNull() | F.col("reason").contains(" not found in silver."))
    visits = visits.where(F.col("status").isin(*APPOINTMENT_STATUSES))
    for t, rows in checked.items():
        refused = rows.where("reason IS NOT NULL").select(KEYS[t]).join(parents[t], KEYS[t], "left_anti").distinct()
        visits = visits.join(refused, KEYS[t], "left_anti")
    visits = first_by_order(visits, "appointment_id", ROW_ORDER, ("appointment_id", "doctor_id", "appointment_date", "extracted_at"))
    visits = visits.withColumn("week", F.trunc("appointment_date", "week").cast("date"))
    visits = visits.withColumn("days_ahead", F.datediff("week", utc_day(F.col("extracted_at"))))

    past = (F.col("week") >= F.lit(oldest)) & (F.col("week") < F.lit(newest))
    numbers = {}
    for i in range(WEEKS):
        ahead = F.col("days_ahead") > 7 * i
        numbers[f"booked_{i}"] = F.col("week") == F.lit(origin + i * _WEEK)
        numbers[f"early_{i}"] = past & ahead
        numbers[f"later_{i}"] = past & ~ahead
    per_doctor = visits.groupBy("doctor_id").agg(*[F.count_if(which).alias(name) for name, which in numbers.items()])
    totals = (
        per_doctor.join(parents["doctors"].select("doctor_id", "specialization"), "doctor_id", "full")
        .groupBy("specialization")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in numbers])
    )
    # One row per specialization is left here, and one for doctors who are yet to arrive.
    everywhere = Window.partitionBy(F.lit(0))
    sum_of = lambda *names: sum(F.col(f"{name}_{i}") for name in names for i in range(WEEKS))
    booked, early = F.sum(sum_of("booked")).over(everywhere), F.sum(sum_of("early")).over(everywhere)
    visits_of_all, placed = sum_of(*KINDS), F.when(F.col("specialization").isNotNull(), sum_of(*KINDS))
    rates = {
        "growth": F.when(early > 0, booked / early).otherwise(F.lit(1 / max(past_weeks, 1))),
        "unplaced": F.coalesce(F.try_divide(F.sum(visits_of_all).over(everywhere), F.sum(placed).over(everywhere)), F.lit(1.0)),
    }
    expected = lambda i: F.col("unplaced") * (F.col(f"booked_{i}") + F.col("growth") * F.col(f"later_{i}"))
    weeks = [F.struct(F.lit(origin + i * _WEEK).alias("week"), expected(i).alias("expected_visits")) for i in range(WEEKS)]
    return totals.withColumns(rates).where("specialization IS NOT NULL").select("specialization", F.inline(F.array(*weeks)))
