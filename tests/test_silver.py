import datetime as dt
import json
from decimal import Decimal


from carelake.plans.silver import (
    build_silver,
    clean_all,
    clean_appointments,
    clean_billing,
    clean_doctors,
    clean_patients,
    clean_prescriptions,
    read_audit,
    read_silver,
    silver_rows,
)
from carelake.schemas import SILVER_SCHEMAS
from tests.helpers import raw_frame

AS_OF = dt.date(2025, 1, 1)


def reasons(df):
    return [r["reason"] for r in df.orderBy("src_line").collect()]


def keys(spark, table, ids):
    schema = SILVER_SCHEMAS[table]
    key = schema.fields[0].name
    return spark.createDataFrame([(i,) for i in ids], f"{key} long")


def test_patient_rules_in_order(spark):
    raw = raw_frame(
        spark,
        "patients",
        [
            ("1", "Ann", "f", "2000-01-01", "X", "123"),
            ("1.0", "Bob", "m", "2000-01-01", None, None),
            ("3", "Cy", "x", "2025-01-01", None, None),
            ("4", "Di", None, "2025-01-02", None, None),
            ("5", None, "M", "not-a-date", None, None),
            ("6", None, "M", "1990-05-05", None, None),
            ("7", "E" * 101, "M", "1990-05-05", None, None),
            ("8", "Fay", "M", "1990-05-05", "C" * 101, None),
            ("9", "Gus", "M", "1990-05-05", None, "1234567890123456"),
            ("NULL", "Hal", "M", "1990-05-05", None, None),
        ],
    )
    got = reasons(clean_patients(raw, AS_OF))
    assert got == [
        None,
        "Invalid patient_id",
        None,
        "Invalid DOB",
        "Invalid DOB",
        "Constraint violated: name",
        "Constraint violated: name",
        "Constraint violated: city",
        "Constraint violated: contact_no",
        "Invalid patient_id",
    ]
    valid = clean_patients(raw, AS_OF).where("reason is null").orderBy("src_line").collect()
    assert [r["gender"] for r in valid] == ["F", "Other"]


def test_doctor_rules(spark):
    raw = raw_frame(
        spark,
        "doctors",
        [
            ("1", "Dr A", "Cardiology ", "0", "D" * 101, "On Leave"),
            ("2", "Dr B", "X", "-1", None, None),
            ("3", "Dr C", "X", None, None, None),
            ("4", "Dr D", "X", "12.0", None, None),
            ("5", "Dr E", None, "3", None, None),
            ("x", "Dr F", "X", "3", None, "Available"),
        ],
    )
    ann = clean_doctors(raw)
    assert reasons(ann) == [
        None,
        "Negative experience not allowed",
        "Invalid years_experience",
        "Invalid years_experience",
        "Constraint violated: specialization",
        "Invalid doctor_id",
    ]
    row = ann.where("reason is null").first()
    assert row["specialization"] == "Cardiology " and row["department"] is None and row["availability_status"] is None


def test_appointment_rules_and_parent_order(spark):
    patients = keys(spark, "patients", [10])
    doctors = keys(spark, "doctors", [20])
    raw = raw_frame(
        spark,
        "appointments",
        [
            ("1", "10", "20", "2024-01-05", "COMPLETED"),
            ("2", "10", "20", "2024-01-05", " Completed"),
            ("3", "10", "20", "2024-01-05", None),
            ("4", "99", "20", "bad", "Completed"),
            ("5", "99", "20", "2024-01-05", "Completed"),
            ("6", "10", "98", "2024-01-05", "Completed"),
            ("7", "10", "20", "2030-01-05", "No Show"),
            ("8", "x", "20", "2024-01-05", "Completed"),
        ],
    )
    assert reasons(clean_appointments(raw, patients, doctors)) == [
        None,
        "Invalid status",
        "Invalid status",
        "Invalid appointment_date",
        "Patient 99 not found in silver.patients",
        "Doctor 98 not found in silver.doctors",
        "Invalid status",
        "Invalid patient_id",
    ]


def test_prescription_rules(spark):
    appts = keys(spark, "appointments", [5])
    raw = raw_frame(
        spark,
        "prescriptions",
        [
            ("1", "5.0", " Amox ", "1 tab", "abc"),
            ("RX-1", "5", "Amox", None, None),
            (None, "5", "Amox", None, None),
            ("3", "6", "Amox", None, None),
            ("4", "x", "Amox", None, None),
            ("5", "5", "   ", None, None),
            ("6", "5", "Amox", "d" * 51, None),
            ("7", "5", "Amox", None, "-3"),
            ("8.9", "5", "M" * 101, None, "7.0"),
        ],
    )
    ann = clean_prescriptions(raw, appts)
    assert reasons(ann) == [
        None,
        "Invalid prescription_id: RX-1",
        "Invalid prescription_id: None",
        "Invalid or missing appointment_id: 6",
        "Invalid or missing appointment_id: x",
        "Medicine cannot be NULL or empty",
        "Constraint violated: dosage",
        "Constraint violated: duration_days",
        "Constraint violated: medicine",
    ]
    ok = ann.where("reason is null").first()
    assert ok["medicine"] == "Amox" and ok["duration_days"] is None and ok["appointment_id"] == 5


def test_billing_rules(spark):
    patients = keys(spark, "patients", [10])
    appts = keys(spark, "appointments", [5])
    raw = raw_frame(
        spark,
        "billing",
        [
            ("1", "10", "5", "2.675", "paid", "Cash"),
            ("2", "10", "5", "$5", "Paid", "Cash"),
            ("3", "10", "5", "-0.001", "Paid", "Cash"),
            ("4", "11", "5", "10", "Paid", "Cash"),
            ("5", "10", "6", "10", "Paid", "Cash"),
            ("6", "10", "5", "10", "Refunded", "Cash"),
            ("7", "10", "5", "1e12", "Paid", "Cash"),
            ("8", "10", "5", "10", "Paid", "cash"),
            ("9", "10", "5", "0", "PENDING", None),
            ("10", "10", "5", None, "Paid", None),
        ],
    )
    ann = clean_billing(raw, patients, appts)
    assert reasons(ann) == [
        None,
        "Invalid amount",
        "Negative billing amount",
        "Patient 11 not found in silver.patients",
        "Appointment 6 not found in silver.appointments",
        "Invalid payment_status",
        "Constraint violated: amount",
        "Constraint violated: payment_method",
        None,
        "Invalid amount",
    ]
    ok = {r["bill_id"]: r for r in ann.where("reason is null").collect()}
    assert ok[1]["amount"] == Decimal("2.68") and ok[1]["payment_status"] == "Paid"
    assert ok[9]["amount"] == Decimal("0.00") and ok[9]["payment_status"] == "Pending"


def test_first_valid_row_wins(spark):
    later = dt.datetime(2024, 2, 1)
    raw = raw_frame(
        spark,
        "patients",
        [
            {"patient_id": "1", "name": "bad", "dob": "TBD", "_line": 1},
            {"patient_id": "1", "name": "A", "dob": "2000-01-01", "_line": 2},
            {"patient_id": "1", "name": "B", "dob": "2000-01-01", "_line": 3},
            {"patient_id": "1", "name": "C", "dob": "2000-01-01", "_line": 1, "_at": later, "_file": "a.csv"},
        ],
    )
    rows = silver_rows(clean_patients(raw, AS_OF), "patients").collect()
    assert [(r["patient_id"], r["name"]) for r in rows] == [(1, "A")]


def _raw_set(spark):
    return {
        "patients": raw_frame(
            spark,
            "patients",
            [("1", "Ann", "F", "1990-01-01", None, None), ("2", "Bob", "M", "TBD", None, None)],
        ),
        "doctors": raw_frame(spark, "doctors", [("7", "Dr", "Cardio", "3", None, None)]),
        "appointments": raw_frame(
            spark,
            "appointments",
            [("100", "1", "7", "2024-01-01", "Completed"), ("101", "2", "7", "2024-01-01", "Completed")],
        ),
        "prescriptions": raw_frame(
            spark, "prescriptions", [("1000", "100", "Amox", None, "5"), ("1001", "101", "Amox", None, "5")]
        ),
        "billing": raw_frame(
            spark,
            "billing",
            [("5000", "1", "100", "10.00", "Paid", "Cash"), ("5001", "2", "101", "10.00", "Paid", "Cash")],
        ),
    }


def test_cascade_and_rerun(spark, warehouse):
    raw = _raw_set(spark)
    counts = {r["table_name"]: r for r in build_silver(spark, raw, warehouse, AS_OF, "r1").collect()}
    assert counts["patients"]["rejected"] == 1
    assert counts["appointments"]["rejected"] == 1
    assert counts["prescriptions"]["rejected"] == 1
    assert counts["billing"]["rejected"] == 1
    audit = read_audit(spark, warehouse)
    assert audit.count() == 4
    reasons_ = sorted(r["error_reason"] for r in audit.collect())
    assert "Patient 2 not found in silver.patients" in reasons_
    assert "Invalid or missing appointment_id: 101" in reasons_
    again = {r["table_name"]: r for r in build_silver(spark, raw, warehouse, AS_OF, "r1").collect()}
    assert again == counts
    assert read_audit(spark, warehouse).count() == 4
    for t in ("patients", "appointments", "prescriptions", "billing"):
        assert read_silver(spark, warehouse, t).count() == 1


def test_audit_lists_every_copy_with_unique_ids(spark, warehouse):
    row = ("x", "Ann", "F", "1990-01-01", None, None)
    raw = _raw_set(spark)
    raw["patients"] = raw_frame(spark, "patients", [{**dict(zip(("patient_id", "name", "gender", "dob"), row)), "_line": 1}] * 3)
    build_silver(spark, raw, warehouse, AS_OF, "r2", tables=("patients",))
    audit = read_audit(spark, warehouse).collect()
    assert len(audit) == 3
    assert len({r["id"] for r in audit}) == 3
    payload = json.loads(audit[0]["row_data"])
    assert list(payload) == ["patient_id", "name", "gender", "dob", "city", "contact_no"]
    assert payload["city"] is None and payload["patient_id"] == "x"


def test_clean_all_matches_stored_build(spark, warehouse):
    raw = _raw_set(spark)
    plans = clean_all(raw, AS_OF)
    build_silver(spark, raw, warehouse, AS_OF, "r3")
    for t in plans:
        a = sorted(silver_rows(plans[t], t).collect())
        b = sorted(read_silver(spark, warehouse, t).collect())
        assert a == b


def test_superseded_versions(spark, warehouse):
    from carelake.plans.quality import superseded_versions
    from carelake.schemas import TABLES

    later = dt.datetime(2024, 3, 1)
    raw = _raw_set(spark)
    raw["appointments"] = raw_frame(
        spark,
        "appointments",
        [
            {"appointment_id": "100", "patient_id": "1", "doctor_id": "7", "appointment_date": "2024-01-01", "status": "Scheduled"},
            {"appointment_id": "100", "patient_id": "1", "doctor_id": "7", "appointment_date": "2024-01-01", "status": "Completed", "_at": later},
            {"appointment_id": "102", "patient_id": "1", "doctor_id": "7", "appointment_date": "2024-01-01", "status": "Completed"},
        ],
    )
    raw["billing"] = raw_frame(
        spark,
        "billing",
        [
            {"bill_id": "5000", "patient_id": "1", "appointment_id": "100", "amount": "1", "payment_status": "Pending"},
            {"bill_id": "5000", "patient_id": "1", "appointment_id": "100", "amount": "1", "payment_status": "PAID", "_at": later},
        ],
    )
    build_silver(spark, raw, warehouse, AS_OF, "sv")
    staged = {t: spark.read.parquet(warehouse.staging("sv", t)) for t in ("appointments", "billing")}
    silver = {t: read_silver(spark, warehouse, t) for t in TABLES}
    got = sorted(tuple(r) for r in superseded_versions(staged, silver).collect())
    assert got == [("appointments", "status", "Scheduled", "Completed", 1), ("billing", "payment_status", "Pending", "Paid", 1)]
