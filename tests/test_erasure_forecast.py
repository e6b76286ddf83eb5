"""Erasing inactive patients, on rows made up for the tests, and forecasts compared with what came."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans.erasure import erase_inactive
from carelake.plans.publish import read_gold
from carelake.plans.silver import read_audit, read_silver
from carelake.schemas import TABLES
from carelake.sources.raw import read_raw
from carelake.sources.storage import Warehouse
from tests.helpers import raw_frame

OLD, NEW = dt.datetime(2023, 1, 2, 2), dt.datetime(2024, 6, 3, 2)


def test_erased_patients_are_in_no_layer(spark, warehouse, tmp_path):
    person = lambda i, at=OLD: {"patient_id": i, "name": "Made Up", "gender": "F", "dob": "1990-01-01", "_at": at}
    visit = lambda i, patient, day: {"appointment_id": i, "patient_id": patient, "doctor_id": "1", "appointment_date": day, "status": "Completed", "_at": OLD}
    bill = lambda i, patient, of: {"bill_id": i, "patient_id": patient, "appointment_id": of, "amount": "5", "payment_status": "Paid", "_at": OLD}
    course = lambda of: {"prescription_id": "1", "appointment_id": of, "medicine": "m", "_at": OLD}
    rows = {
        # 1 is gone; 2 was sent again, 3 has a late visit; rows without a readable id go by their age.
        "patients": [person("1"), person(" 01"), person("2"), person("2", NEW), person("3"), person("x"), person("x", NEW), person(None)],
        "doctors": [{"doctor_id": "1", "name": "Made Up", "specialization": "ENT", "years_experience": "3"}],
        # Visit 12 is also tied to a patient who is kept, visit 13 to one who never arrived.
        "appointments": [visit("10", "1", "2023-01-05"), visit("11", "3", "2023-06-03"), visit("12", "1", "2023-01-05"), visit("12", "2", "2023-01-05"), visit("13", "9", "2023-01-05"), visit("x", "1", None)],
        "prescriptions": [course("10.0"), course("12"), course("13"), course(None)],
        "billing": [bill("1", "2", "10"), bill("2", "1", "12"), bill("3", "2", "12"), bill("4", None, None)],
    }
    raw = {t: raw_frame(spark, t, r) for t, r in rows.items()}
    bookings = spark.createDataFrame([(10, OLD), (12, OLD), (99, OLD)], "appointment_id long, booked_at timestamp")
    counts = {r.table_name: (r.removed, r.kept) for r in erase_inactive(spark, raw, bookings, warehouse, as_of="2024-06-04").collect()}
    assert counts == {"patients": (4, 4), "appointments": (3, 3), "prescriptions": (1, 3), "billing": (2, 2), "bookings": (1, 2)}
    assert {r.patient_id for r in read_silver(spark, warehouse, "patients").collect()} == {2, 3}
    assert {r.appointment_id for r in read_silver(spark, warehouse, "appointments").collect()} == {11, 12}
    assert read_gold(spark, warehouse)["total_patients"].first()[0] == 2
    assert read_audit(spark, warehouse).where("row_data LIKE '%\"patient_id\":\"1\"%'").count() == 0

    left = {t: spark.read.parquet(warehouse.bronze(t)) for t in (*TABLES, "bookings")}
    again = erase_inactive(spark, {t: left[t] for t in TABLES}, left["bookings"], Warehouse(str(tmp_path)), dt.date(2023, 6, 3), "2024-06-04")
    assert {r.removed for r in again.collect()} == {0}
    with pytest.raises(ValueError):
        erase_inactive(spark, raw, bookings, warehouse)


def test_forecast_beats_repeating_the_mean(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    forecast = {(r.specialization, r.week): r.expected_visits for r in jobs.weekly_visit_forecast(spark, path).collect()}
    weeks = sorted({week for _, week in forecast})
    assert len(weeks) == 4 and weeks[0].weekday() == 0 and len(forecast) % 4 == 0
    assert min(forecast.values()) >= 0
    silver = jobs.silver_tables(spark, path)
    week = F.trunc("appointment_date", "week").alias("week")
    came = {(r.specialization, r.week): r["count"] for r in silver["appointments"].join(silver["doctors"], "doctor_id").groupBy("specialization", week).count().collect()}
    mean = lambda of: sum(came.get((of, weeks[0] - dt.timedelta(weeks=i)), 0) for i in range(1, 9)) / 8
    error = sum(abs(v - came.get(k, 0)) for k, v in forecast.items())
    assert error <= 0.9 * sum(abs(mean(k[0]) - came.get(k, 0)) for k in forecast)


def test_forecast_knows_nothing_later(spark, small_dir):
    from carelake.plans.forecast import weekly_visit_forecast

    raw, origin = read_raw(spark, small_dir), dt.date(2024, 9, 2)
    past = {t: df.where(F.col("extracted_at") < F.lit(origin)) for t, df in raw.items()}
    rows = lambda tables: sorted((r.specialization, r.week, round(r.expected_visits, 9)) for r in weekly_visit_forecast(tables, origin).collect())
    assert rows(raw) == rows(past)
    assert weekly_visit_forecast({t: df.limit(0) for t, df in raw.items()}).count() == 0
    with pytest.raises(ValueError):
        weekly_visit_forecast(raw, dt.date(2024, 9, 3))
