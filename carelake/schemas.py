"""Table contracts: raw source columns, lineage, silver columns, keys and parents."""

from __future__ import annotations

from pyspark.sql import types as T

# Lineage columns that end every raw table: extract file, 1-based data line in
# that file, and the time of the extract run.
LINEAGE = ("src_file", "src_line", "extracted_at")

# Order in which raw rows are taken: the first valid row of a key wins.
ROW_ORDER = ("extracted_at", "src_file", "src_line")

# Source columns of each raw table, in file order.
RAW_COLUMNS = {
    "patients": ("patient_id", "name", "gender", "dob", "city", "contact_no"),
    "doctors": (
        "doctor_id",
        "name",
        "specialization",
        "years_experience",
        "department",
        "availability_status",
    ),
    "appointments": ("appointment_id", "patient_id", "doctor_id", "appointment_date", "status"),
    "prescriptions": ("prescription_id", "appointment_id", "medicine", "dosage", "duration_days"),
    "billing": (
        "bill_id",
        "patient_id",
        "appointment_id",
        "amount",
        "payment_status",
        "payment_method",
    ),
}

# Cleaning order: parents before children.
TABLES = ("patients", "doctors", "appointments", "prescriptions", "billing")

KEYS = {
    "patients": "patient_id",
    "doctors": "doctor_id",
    "appointments": "appointment_id",
    "prescriptions": "prescription_id",
    "billing": "bill_id",
}

# (child table, child column, parent table) for every foreign key.
LINKS = (
    ("appointments", "patient_id", "patients"),
    ("appointments", "doctor_id", "doctors"),
    ("prescriptions", "appointment_id", "appointments"),
    ("billing", "patient_id", "patients"),
    ("billing", "appointment_id", "appointments"),
)

SILVER_SCHEMAS = {
    "patients": T.StructType(
        [
            T.StructField("patient_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("dob", T.DateType()),
            T.StructField("city", T.StringType()),
            T.StructField("contact_no", T.StringType()),
        ]
    ),
    "doctors": T.StructType(
        [
            T.StructField("doctor_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("specialization", T.StringType()),
            T.StructField("years_experience", T.LongType()),
            T.StructField("department", T.StringType()),
            T.StructField("availability_status", T.StringType()),
        ]
    ),
    "appointments": T.StructType(
        [
            T.StructField("appointment_id", T.LongType()),
            T.StructField("patient_id", T.LongType()),
            T.StructField("doctor_id", T.LongType()),
            T.StructField("appointment_date", T.DateType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "prescriptions": T.StructType(
        [
            T.StructField("prescription_id", T.LongType()),
            T.StructField("appointment_id", T.LongType()),
            T.StructField("medicine", T.StringType()),
            T.StructField("dosage", T.StringType()),
            T.StructField("duration_days", T.LongType()),
        ]
    ),
    "billing": T.StructType(
        [
            T.StructField("bill_id", T.LongType()),
            T.StructField("patient_id", T.LongType()),
            T.StructField("appointment_id", T.LongType()),
            T.StructField("amount", T.DecimalType(10, 2)),
            T.StructField("payment_status", T.StringType()),
            T.StructField("payment_method", T.StringType()),
        ]
    ),
}

SILVER_COLUMNS = {t: tuple(f.name for f in s.fields) for t, s in SILVER_SCHEMAS.items()}


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw table, lineage included."""
    fields = [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table]]
    fields += [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
    return T.StructType(fields)
