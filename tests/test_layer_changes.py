"""Merged patients and withdrawn extract runs, on rows made up for the tests."""

import datetime as dt

import pytest

from carelake import jobs
from carelake.plans.persons import merge_duplicates
from carelake.plans.publish import read_gold
from carelake.plans.silver import build_silver, read_audit, read_silver
from carelake.plans.withdrawal import withdraw_run
from carelake.schemas import TABLES
from carelake.sources.storage import Warehouse
from tests.helpers import empty_raw, raw_frame

WEEK = [dt.datetime(2024, 1, 1, 2) + dt.timedelta(days=7 * i) for i in range(3)]
AS_OF = "2024-06-01"


def person(i, name, dob="1990-01-01", at=0, city="Oslo"):
    return {"patient_id": str(i), "name": name, "gender": "F", "dob": dob, "city": city, "contact_no": "0123456789", "_at": WEEK[at]}


def visit(i, patient, at=0):
    return {"appointment_id": str(i), "patient_id": str(patient), "doctor_id": "1", "appointment_date": "2024-01-03", "status": "Completed", "_at": WEEK[at]}


def bill(i, patient, of, at=0):
    return {"bill_id": str(i), "patient_id": str(patient), "appointment_id": str(of), "amount": "5", "payment_status": "Paid", "payment_method": "Cash", "_at": WEEK[at]}


def tables(spark, **rows):
    doctor = {"doctor_id": "1", "name": "Made Up", "specialization": "ENT", "years_experience": "3", "department": "ENT", "availability_status": "Available"}
    rows = {"doctors": [doctor], **rows}
    return {t: raw_frame(spark, t, rows[t]) if rows.get(t) else empty_raw(spark, t) for t in TABLES}


@pytest.fixture
def new_store(tmp_path_factory):
    return lambda: Warehouse(str(tmp_path_factory.mktemp("layers")))


def test_persons_are_merged_and_stay_merged(spark, new_store):
    patients = [person(3, "Ann  Strauß"), person(5, " ann STRAUSS "), person(4, "Ann Strauss", "1991-01-01"), person(6, "  "), person(7, " ")]
    raw = tables(spark, patients=patients, appointments=[visit(1, 3), visit(2, 5), visit(3, 5), visit(4, 6)], billing=[bill(1, 5, 2), bill(2, 3, 1)])
    first, second, third = new_store(), new_store(), new_store()
    build_silver(spark, raw, first, AS_OF)
    assert [tuple(r) for r in merge_duplicates(spark, first, second, AS_OF).collect()] == [(5, 3, 2, 1)]
    owners = lambda wh, t, key: {r[key]: r.patient_id for r in read_silver(spark, wh, t).collect()}
    assert owners(second, "appointments", "appointment_id") == {1: 3, 2: 3, 3: 3, 4: 6}
    assert owners(second, "billing", "bill_id") == {1: 3, 2: 3}
    assert read_gold(spark, second)["total_patients"].first()[0] == 4

    # Later loads read the removed id as the kept one, also after that is merged in turn.
    later = tables(spark, patients=[person(5, "Ann Strauss", at=1), person(2, "Ann Strauss", at=1)], appointments=[visit(9, "05", 1)])
    build_silver(spark, later, second, AS_OF, "later")
    assert set(owners(second, "patients", "patient_id")) == {2, 3, 4, 6, 7}
    assert owners(second, "appointments", "appointment_id")[9] == 3
    assert [tuple(r)[:2] for r in merge_duplicates(spark, second, third, AS_OF).collect()] == [(3, 2)]
    assert {tuple(r) for r in spark.read.parquet(third.merged_patients).collect()} == {(5, 2), (3, 2)}
    assert merge_duplicates(spark, third, new_store(), AS_OF).count() == 0


def test_withdrawn_run_leaves_what_the_others_make(spark, new_store):
    raw = tables(
        spark,
        patients=[person(1, "Ann"), person(2, "Bo", at=1), person(3, "Cy", at=1, city="Bergen"), person(3, "Cy", at=2)],
        appointments=[visit(1, 1), visit(2, 2, 2), visit(3, 3, 2), visit(4, 1, 1), visit(4, 1, 1)],
    )
    first, second = new_store(), new_store()
    build_silver(spark, raw, first, AS_OF)
    silver = {t: read_silver(spark, first, t) for t in TABLES}
    got = {r.table_name: tuple(r)[1:] for r in withdraw_run(spark, raw, silver, second, WEEK[1], AS_OF).collect()}
    assert got["patients"] == (2, 3, 2, 1, 1)
    assert got["appointments"] == (2, 4, 2, 2, 0)
    assert got["doctors"] == (0, 1, 1, 0, 0) and got["billing"] == (0, 0, 0, 0, 0)
    assert "Patient 2 not found in silver.patients" in {r.error_reason for r in read_audit(spark, second).collect()}

    left = {t: spark.read.parquet(second.bronze(t)) for t in TABLES}
    again = withdraw_run(spark, left, {t: read_silver(spark, second, t) for t in TABLES}, new_store(), WEEK[1], AS_OF)
    assert all(r.withdrawn == r.lost == r.changed == 0 and r.stored_before == r.stored_after for r in again.collect())


def test_whole_tables(spark, small_dir):
    removed = jobs.merge_duplicate_patients(spark, small_dir).collect()
    assert all(r.merged_into < r.patient_id for r in removed)
    report = jobs.withdraw_extract(spark, small_dir).collect()
    assert sum(r.withdrawn for r in report) > 0
    assert all(r.stored_after == r.stored_before - r.lost for r in report)
