"""Later versions of visits and bills, on rows made up for the tests and against plain loops."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from carelake import jobs
from carelake.plans.corrections import compare_summaries, correct_silver, last_versions, reminder_outcomes, visit_billing_audit
from carelake.plans.gold import dashboard_summary
from carelake.plans.publish import read_gold
from carelake.plans.silver import build_silver, read_audit, read_silver
from carelake.schemas import TABLES
from carelake.sources.storage import Warehouse
from tests.helpers import empty_raw, raw_frame

WEEK = [dt.datetime(2024, 1, 1, 2) + dt.timedelta(days=7 * i) for i in range(4)]
DAY = "2024-01-03"


def visit(i, status, at=0, patient="1", **more):
    return {"appointment_id": str(i), "patient_id": patient, "doctor_id": "1", "appointment_date": DAY, "status": status, "_at": WEEK[at], **more}


def bill(i, of, amount, status="Pending", at=0, patient="1"):
    return {"bill_id": str(i), "patient_id": patient, "appointment_id": str(of), "amount": amount, "payment_status": status, "payment_method": "Cash", "_at": WEEK[at]}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    person = lambda i, city, at=0: {"patient_id": str(i), "name": "Made Up", "gender": "F", "dob": "1990-01-01", "city": city, "contact_no": "1", "_at": WEEK[at]}
    rows = {
        "patients": [person(1, "Oslo"), person(2, "Oslo"), person(1, None, 1)],
        "doctors": [{"doctor_id": "1", "name": "Made Up", "specialization": "ENT", "years_experience": "3", "department": "ENT", "availability_status": "Available"}],
        "appointments": [
            *[visit(i, "Scheduled") for i in range(1, 7)],
            visit(1, "Completed", 1), visit(1, "Completed", 1, _line=7), visit(1, "No Show", 2),
            visit(2, "Completed", 2), visit(2, "Cancelled", 1), visit(3, "Cancelled", 1),
            visit(4, "Completed", 1), visit(5, "Completed", 1, patient="2"), visit(6, "Completed", 1, patient="9"),
        ],
        "billing": [
            bill(1, 2, "10.50"), bill(1, 2, "10.50", "Paid", 2), bill(2, 3, "5"), bill(3, 3, "6"), bill(4, 5, "7"), bill(5, 5, "8", patient="2"),
            bill(6, "04", "x"), bill(6, "04", "x", at=1), bill(7, 4, "-1"),
        ],
    }
    raw = {t: raw_frame(spark, t, rows[t]) if t in rows else empty_raw(spark, t) for t in TABLES}
    first, second = (Warehouse(str(tmp_path_factory.mktemp(name))) for name in ("first", "second"))
    build_silver(spark, raw, first, "2024-06-01", "load")
    checked = {t: spark.read.parquet(first.staging("load", t)) for t in TABLES}
    before = {t: read_silver(spark, first, t) for t in TABLES}
    correct_silver(spark, before, checked, second, "2024-06-01")
    return first, second, before, checked


def test_last_valid_versions_replace_whole_rows(spark, loaded):
    _, second, before, checked = loaded
    after = {t: read_silver(spark, second, t) for t in TABLES}
    got = {r.appointment_id: (r.status, r.patient_id) for r in after["appointments"].collect()}
    assert got == {1: ("Completed", 1), 2: ("Completed", 1), 3: ("Cancelled", 1), 4: ("Completed", 1), 5: ("Completed", 2), 6: ("Scheduled", 1)}
    assert {r.patient_id: r.city for r in after["patients"].collect()} == {1: None, 2: "Oslo"}
    for t in TABLES:
        again = last_versions(after[t], checked[t], t)
        assert again.schema == after[t].schema
        assert again.exceptAll(after[t]).count() == after[t].exceptAll(again).count() == 0
        assert after[t].count() == before[t].count()


def test_summary_before_and_after(spark, loaded):
    _, second, before, _ = loaded
    got = {r.measure: (r.before, r.after) for r in compare_summaries(dashboard_summary(before), read_gold(spark, second)["dashboard_summary"]).collect()}
    assert len(got) == 7
    assert got["total_appointments"] == (6, 6) and got["completed_appointments"] == (0, 4)
    assert got["total_revenue"] == (0, Decimal("10.50")) and got["pending_revenue"] == (Decimal("36.50"), 26)


def test_visits_and_bills_that_do_not_fit(spark, loaded):
    first, second, _, _ = loaded
    got = visit_billing_audit({t: read_silver(spark, second, t) for t in TABLES}, read_audit(spark, first)).collect()
    assert {tuple(r) for r in got} == {
        (1, "unbilled", 0, 0, 0), (3, "cancelled", 2, 11, 0), (3, "several_bills", 2, 11, 0),
        (4, "unbilled", 0, 0, 3), (5, "several_bills", 2, 15, 0), (5, "other_patient", 1, 7, 0),
    }


def test_reminders_and_how_visits_end(spark):
    visits = raw_frame(spark, "appointments", [visit(1, "Scheduled"), visit(1, " no SHOW", 1), visit(2, "Completed"), visit(3, "Lost"), visit(4, "Scheduled"), visit(5, None), visit(6, "Cancelled")])
    day = lambda n, h=12: dt.datetime(2024, 1, n, h)
    sent = lambda *answers: [(day(1), a) for a in answers]
    rows = [(1, day(1), None, [None, *sent("yes", None)]), (2, day(4, 1), "app", None), (3, day(1), None, sent("no", "yes")), (4, day(1), "app", []), (5, day(1), "app", []), (9, day(1), "app", [])]
    bookings = spark.createDataFrame(rows, "appointment_id long, booked_at timestamp, channel string, reminders array<struct<sent_at: timestamp, answer: string>>")
    got = {tuple(r) for r in reminder_outcomes(visits, bookings).collect()}
    assert got == {(None, 0, 2, "yes", 2, 0, 0, 1), ("app", -1, 0, None, 1, 1, 0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_issues_and_outcomes_of_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    summary = {r.measure: (r.before, r.after) for r in jobs.apply_corrections(spark, path).collect()}
    assert all(summary[m][0] == summary[m][1] for m in ("total_patients", "total_doctors", "total_appointments"))
    issues = Counter(r.issue for r in jobs.visit_billing_audit(spark, path).collect())
    assert set(issues) <= {"unbilled", "cancelled", "several_bills", "other_patient"}
    last = {}
    for r in jobs.appointment_status_history(spark, path).orderBy("seq").collect():
        last[r.appointment_id] = r.status
    ended = Counter()
    for r in jobs.reminder_outcomes(spark, path).collect():
        ended.update(visits=r.visits, completed=r.completed)
    assert 0 < ended["completed"] <= ended["visits"] <= sum(s != "Scheduled" for s in last.values())
