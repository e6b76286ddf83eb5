"""Histories over extract runs, treatment periods and visits without identities, on rows made up for the tests."""

import datetime as dt

import pytest

from carelake.plans.histories import appointment_status_history, patient_history, treatment_periods
from carelake.plans.research import deidentified_visits
from tests.helpers import raw_frame

WEEK = [dt.datetime(2024, 1, 1, 2) + dt.timedelta(days=7 * i) for i in range(4)]


def test_a_status_that_returns_is_a_new_entry(spark):
    statuses = ["Scheduled", " scheduled ", "No Show", "SCHEDULED", "  ", None]
    rows = [{"appointment_id": "07", "status": s, "_at": WEEK[min(i, 3)]} for i, s in enumerate(statuses)]
    got = [tuple(r) for r in appointment_status_history(raw_frame(spark, "appointments", rows)).orderBy("seq").collect()]
    assert got == [(7, 1, "Scheduled", WEEK[0], WEEK[2], 14), (7, 2, "No show", WEEK[2], WEEK[3], 7), (7, 3, "Scheduled", WEEK[3], None, None)]


def test_patient_versions_follow_each_other(spark):
    cities = [None, None, "Oslo", "Bergen"]
    rows = [{"patient_id": "1", "name": "Made Up", "dob": "1990-01-01", "city": c, "_at": WEEK[min(i, 2)]} for i, c in enumerate(cities)]
    got = patient_history(raw_frame(spark, "patients", rows), "2024-02-01").orderBy("valid_from").collect()
    assert [(r.city, r.valid_from, r.valid_to) for r in got] == [(None, WEEK[0], WEEK[2]), ("Bergen", WEEK[2], None)]


def test_periods_join_courses_without_a_free_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    visits = spark.createDataFrame([(i, 5, day(d)) for i, d in enumerate([1, 2, 11, 20])], "appointment_id long, patient_id long, appointment_date date")
    rows = [(0, "a", 10), (1, "a", 2), (2, "a", 5), (3, "a", 1), (3, "a", 2**62), (3, "a", None), (3, "a", 0)]
    rx = spark.createDataFrame(rows, "appointment_id long, medicine string, duration_days long")
    got = sorted(tuple(r) for r in treatment_periods({"appointments": visits, "prescriptions": rx}).collect())
    assert got == [(5, "a", day(1), day(15), 3, 2), (5, "a", day(20), day(20), 1, 0)]


def test_patients_who_stand_out_are_left_out(spark):
    born = dt.date(1990, 1, 1)
    patients = spark.createDataFrame([(1, "M", born, " Oslo"), (2, "M", born, "oslo"), (3, "M", born, None), (4, "M", born, None), (5, "F", born, "Oslo"), (6, "F", born, "Oslo")], "patient_id long, gender string, dob date, city string")
    visits = spark.createDataFrame([(p, 1, dt.date(2024, 1, 9), "Completed") for p in (1, 1, 2, 3, 4, 5)], "patient_id long, doctor_id long, appointment_date date, status string")
    doctors = spark.createDataFrame([(1, "ENT")], "doctor_id long, specialization string")
    silver = {"patients": patients, "appointments": visits, "doctors": doctors}
    got = deidentified_visits(silver, "made up", "2024-02-01", k=2).collect()
    assert sorted((r.gender, r.city or "") for r in got) == [("M", ""), ("M", ""), ("M", "oslo"), ("M", "oslo"), ("M", "oslo")]
    keys = {r.patient_key for r in got}
    assert len(keys) == 4
    assert keys == {r.patient_key for r in deidentified_visits(silver, "made up", "2024-02-01", k=2).collect()}
    assert keys.isdisjoint(r.patient_key for r in deidentified_visits(silver, "other", "2024-02-01", k=2).collect())
    with pytest.raises(ValueError):
        deidentified_visits(silver, "")
