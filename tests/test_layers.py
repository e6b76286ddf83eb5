"""Stored layers: found again, extended by later runs, never half read, and missed when they are not there."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake import workspace
from carelake.plans import ingest
from carelake.plans.changes import load_and_compare, table_changes
from carelake.plans.ingest import bronze_load, bronze_table
from carelake.plans.publish import build_gold
from carelake.plans.quality import silver_constraint_report
from carelake.plans.refresh import run_refresh
from carelake.plans.silver import build_silver, build_silver_strictly, read_audit, read_silver
from carelake.schemas import SILVER_SCHEMAS, TABLES
from carelake.sources.storage import MissingLayer
from tests.helpers import empty_raw, raw_frame

AS_OF = dt.date(2025, 1, 1)
R1, R2, R3 = (dt.datetime(2024, 1, day, 2) for day in (1, 8, 15))
HEADER = "patient_id,name,gender,dob,city,contact_no\n"


def raw_tables(spark, **rows):
    return {t: raw_frame(spark, t, rows[t]) if rows.get(t) else empty_raw(spark, t) for t in TABLES}


def patient(key, **more):
    return {"patient_id": key, "name": "A", "gender": "F", "dob": "1990-01-01"} | more


def doctor(key="7", **more):
    return {"doctor_id": key, "name": "D", "specialization": "S", "years_experience": "1"} | more


def appointment(key, patient_id, **more):
    return {"appointment_id": key, "patient_id": patient_id, "doctor_id": "7", "appointment_date": "2024-01-01", "status": "Completed"} | more


def landed(spark, *files):
    """Made-up landed files: (folder, tab, text)."""
    rows = [(f"landing/{folder}/{tab}.csv", tab, R3, text) for folder, tab, text in files]
    return spark.createDataFrame(rows, "path string, tab string, landed_at timestamp, content string")


def ids(df, column):
    return sorted(r[column] for r in df.collect())


def test_silver_is_found_again_until_its_input_changes(spark, tmp_path):
    raw = raw_tables(spark, patients=[patient("1")], doctors=[doctor()])
    for t in TABLES:
        raw[t].write.parquet(str(tmp_path / f"{t}.parquet"))
    first = workspace.silver_warehouse(spark, str(tmp_path), AS_OF).root
    assert workspace.silver_warehouse(spark, str(tmp_path), AS_OF).root == first
    raw_frame(spark, "patients", [patient("2")]).write.mode("append").parquet(str(tmp_path / "patients.parquet"))
    assert ids(workspace.silver_tables(spark, str(tmp_path), AS_OF)["patients"], "patient_id") == [1, 2]
    counts = {r["table_name"]: r["stored"] for r in workspace.silver_load_counts(spark, workspace.silver_warehouse(spark, str(tmp_path), AS_OF)).collect()}
    assert counts["patients"] == 2


def test_a_stage_without_the_one_before_it_fails(spark, small_dir, warehouse):
    for stage in ("silver", "gold", "export"):
        with pytest.raises(MissingLayer):
            run_refresh(spark, small_dir, warehouse, stage, AS_OF)


def test_bronze_is_extended_and_refreshed_as_a_whole(spark, warehouse, monkeypatch):
    a, b = ("a", "patients", HEADER + "1,A,F,1990-01-01,,\n"), ("b", "patients", HEADER + "2,B,F,1990-01-01,,\n3,C,F,1990-01-01,,\n")
    bronze_load(spark, landed(spark, a), warehouse)
    # A load that stops after its rows are written.
    monkeypatch.setattr(ingest, "append_rows", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        bronze_load(spark, landed(spark, a, b), warehouse)
    monkeypatch.undo()
    assert ids(bronze_table(spark, None, warehouse, "patients"), "patient_id") == ["1"]
    for _ in range(2):
        manifest = {r["file"]: (r["rows"], r["status"]) for r in bronze_load(spark, landed(spark, a, b), warehouse).where("checksum is not null").collect()}
        assert manifest == {"landing/a/patients.csv": (1, "loaded"), "landing/b/patients.csv": (2, "loaded")}
        assert ids(bronze_table(spark, None, warehouse, "patients"), "patient_id") == ["1", "2", "3"]
    before = bronze_table(spark, None, warehouse, "patients")
    bronze_load(spark, landed(spark, b), warehouse, refresh=True)
    assert ids(before, "patient_id") == ["1", "2", "3"]
    assert ids(bronze_table(spark, None, warehouse, "patients"), "patient_id") == ["2", "3"]


def test_clean_rerun_leaves_no_old_rejects(spark, warehouse):
    build_silver(spark, raw_tables(spark, patients=[patient("x"), patient("1")], doctors=[doctor("y")]), warehouse, AS_OF, "r")
    build_silver(spark, raw_tables(spark, patients=[patient("z")]), warehouse, AS_OF, "other")
    assert sorted((r["run_id"], r["table_name"]) for r in read_audit(spark, warehouse).collect()) == [("other", "patients"), ("r", "doctors"), ("r", "patients")]
    build_silver(spark, raw_tables(spark, patients=[patient("1")], doctors=[doctor("y")]), warehouse, AS_OF, "r")
    assert sorted((r["run_id"], r["table_name"]) for r in read_audit(spark, warehouse).collect()) == [("other", "patients"), ("r", "doctors")]


def test_strict_load_stops_at_the_first_table_at_fault(spark, warehouse):
    long = " " + "x" * 51
    visit = {"prescription_id": "1", "appointment_id": "10", "medicine": "M"}
    good = {"patients": [patient("1"), patient("x")], "doctors": [doctor()], "appointments": [appointment("10", "1")]}
    bad = good | {"prescriptions": [visit, visit | {"dosage": long}, visit | {"dosage": long, "_line": 2}, visit | {"duration_days": "-1.0", "_line": 3}, visit | {"medicine": "n/a", "_line": 4}]}
    found = build_silver_strictly(spark, raw_tables(spark, **bad), warehouse, AS_OF)
    src = "site0/prescriptions/2024-01-01.csv"
    assert sorted(map(tuple, found.collect())) == [("prescriptions", src, 2, "dosage", long), ("prescriptions", src, 3, "duration_days", "-1.0")]
    assert ids(read_silver(spark, warehouse, "appointments"), "appointment_id") == [10]
    for t in ("prescriptions", "billing"):
        with pytest.raises(MissingLayer):
            read_silver(spark, warehouse, t)
    assert build_silver_strictly(spark, raw_tables(spark, **good, prescriptions=[visit]), warehouse, AS_OF, "again").count() == 0
    assert ids(read_silver(spark, warehouse, "prescriptions"), "prescription_id") == [1]


def test_changes_of_the_marts(spark, warehouse):
    bill = {"bill_id": "1", "patient_id": "1", "appointment_id": "10", "amount": "5", "payment_status": "Paid"}
    raw = raw_tables(spark, patients=[patient("1")], doctors=[doctor()], appointments=[appointment("10", "1"), appointment("11", "2")], billing=[bill])
    files = landed(spark, ("a", "patients", HEADER + "2,B,M,1990-01-01,,\n"), ("a", "billing", "bill_id,patient_id,appointment_id,amount,payment_status,payment_method\n2,2,11,7,Paid,Cash\n"))
    with pytest.raises(MissingLayer):
        load_and_compare(spark, raw, files, warehouse, AS_OF)
    build_silver(spark, raw, warehouse, AS_OF, "first")
    build_gold(spark, {t: read_silver(spark, warehouse, t) for t in TABLES}, warehouse, "first", AS_OF)
    got = {r["table_name"]: tuple(r)[1:] for r in load_and_compare(spark, raw, files, warehouse, AS_OF).collect()}
    assert len(got) == 13
    one_changed = (1, 1, 0, 0, 1)
    assert {name for name, n in got.items() if n == one_changed} == {
        "revenue_by_department", "total_revenue", "revenue_monthly", "appointment_utilization_doctor", "doctor_performance", "appointments_summary", "total_patients", "dashboard_summary",
    }
    for name in ("revenue_by_payment_method", "appointment_utilization_patient", "patient_insights"):
        assert got[name] == (1, 2, 1, 0, 0)
    again = {tuple(r)[3:] for r in load_and_compare(spark, raw, files, warehouse, AS_OF).collect()}
    assert again == {(0, 0, 0)}


def test_table_changes_with_nulls(spark):
    before = spark.createDataFrame([(None, 1), ("a", None), ("b", 2), ("c", 3)], "k string, v int")
    after = spark.createDataFrame([(None, 1), ("a", None), ("b", None), ("d", 3)], "k string, v int")
    assert tuple(table_changes(before, after, ("k",)).first()) == (4, 4, 1, 1, 1)
    assert tuple(table_changes(before.limit(1).select("v"), after.limit(0).select("v"), ()).first()) == (1, 0, 0, 1, 0)


GOOD = {
    "patients": (1, "A", "F", dt.date(1990, 1, 1), "C", "1"),
    "doctors": (1, "D", "S", 1, "E", "Available"),
    "appointments": (1, 1, 1, dt.date(2024, 1, 1), "Completed"),
    "prescriptions": (1, 1, "M", "d", 1),
    "billing": (1, 1, 1, 5, "Paid", "Cash"),
}
BREAKS = {"allowed": "?", "not_future": dt.date(2025, 1, 2), "not_negative": -1, "length": "x" * 101, "parent": 99, "required": None, "unique": None}


def test_each_constraint_is_reported(spark):
    """Every table has one good row, and one row for each rule that breaks this rule alone."""
    rules = ids(silver_constraint_report({t: spark.createDataFrame([], SILVER_SCHEMAS[t]) for t in TABLES}, AS_OF), "rule")
    assert len(rules) == 41
    silver = {}
    for t in TABLES:
        names = SILVER_SCHEMAS[t].names
        rows = [GOOD[t]]
        for i, rule in enumerate((r.split(".")[1] for r in rules if r.startswith(f"{t}.")), 2):
            row = dict(zip(names, (i, *GOOD[t][1:])))
            column, check = next((c, rule[len(c) + 1 :]) for c in names if rule.startswith(f"{c}_") and rule[len(c) + 1 :] in BREAKS)
            row[column] = BREAKS[check]
            rows.append(tuple(row[c] for c in names))
        schema = ", ".join(f"{f.name} {'int' if f.name == 'amount' else f.dataType.simpleString()}" for f in SILVER_SCHEMAS[t].fields)
        silver[t] = spark.createDataFrame(rows, schema)
    assert {r["rule"]: r["violations"] for r in silver_constraint_report(silver, AS_OF).collect()} == dict.fromkeys(rules, 1)
    twice = silver | {"doctors": silver["doctors"].unionByName(silver["doctors"].where(F.col("doctor_id") == 1))}
    assert silver_constraint_report(twice, AS_OF).where("rule = 'doctors.doctor_id_unique'").first()["violations"] == 3
