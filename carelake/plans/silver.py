"""Cleaning raw extracts into typed silver tables, with a reason for every reject.

Each cleaner turns a raw table into an *annotated* frame: lineage columns, the
raw source values as a struct (missing tokens as NULL), the typed silver
columns and ``reason``, the first failing rule (NULL for a valid row). Rules
run in a fixed order, which decides the reason. Children check their parents
against the stored (or given) silver tables, so a rejected patient also
rejects that patient's appointments, and their prescriptions and bills.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.parsing import (
    MAX_AMOUNT,
    capitalize,
    lenient_int,
    normalize_gender,
    parse_amount,
    parse_date,
    raw_repr,
    strict_int,
    strip_text,
)
from carelake.operators.expand import number_copies
from carelake.operators.keysets import MAX_WORDS, KeySet, pack_keys, words
from carelake.operators.validate import STORED_RUN, first_by_order, first_failure, insert_if_absent, mark_parent
from carelake.schemas import KEYS, LINEAGE, RAW_COLUMNS, ROW_ORDER, SILVER_COLUMNS, SILVER_SCHEMAS, TABLES
from carelake.sources.raw import with_missing_as_null
from carelake.sources.storage import COMPRESSION, Warehouse, append_rows, literal_frame, read_if_exists, read_layer, write_counted

APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled")
PAYMENT_STATUSES = ("Paid", "Pending")
PAYMENT_METHODS = ("Cash", "Card", "UPI", "Insurance")
AVAILABILITY = ("Available", "Unavailable")

# Text length limits of the silver columns.
LIMITS = {
    ("patients", "name"): 100,
    ("patients", "city"): 100,
    ("patients", "contact_no"): 15,
    ("doctors", "name"): 100,
    ("doctors", "specialization"): 100,
    ("doctors", "department"): 100,
    ("prescriptions", "medicine"): 100,
    ("prescriptions", "dosage"): 50,
}

PARENTS = {
    "patients": (),
    "doctors": (),
    "appointments": ("patients", "doctors"),
    "prescriptions": ("appointments",),
    "billing": ("patients", "appointments"),
}


def as_of_date(as_of: dt.date | str | None) -> dt.date:
    """The reference date for birth-date checks and ages; today (UTC) by default."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def _prepare(raw: DataFrame, table: str, trim: tuple[str, ...] = ()) -> DataFrame:
    """Missing tokens as NULL, and ``_t_<c>``: column ``c`` trimmed once."""
    src = with_missing_as_null(raw, table)
    return src.select(
        *LINEAGE,
        *RAW_COLUMNS[table],
        *[strip_text(c).alias(f"_t_{c}") for c in trim],
    )


def _without_plain_text(s: DataFrame, parsed: Mapping[str, str]) -> DataFrame:
    """Raw values as NULL where they are just the text of their parsed value, so that joins move less.

    ``parsed`` names the parsed column of each raw one; ``_with_plain_text`` restores all values.
    """
    return s.withColumns({c: F.when(~F.col(c).eqNullSafe(F.col(p).cast("string")), F.col(c)) for c, p in parsed.items()})


def _with_plain_text(s: DataFrame, parsed: Mapping[str, str]) -> DataFrame:
    return s.withColumns({c: F.coalesce(c, F.col(p).cast("string")) for c, p in parsed.items()})


def _t(c: str) -> Column:
    return F.col(f"_t_{c}")


def _too_long(c: str, table: str) -> Column:
    return F.length(c) > LIMITS[(table, c)]


def _finish(s: DataFrame, table: str, typed: list[Column], reason: Column) -> DataFrame:
    """The annotated frame. Raw values are packed here, after the parent joins, which would move them twice."""
    return s.select(*LINEAGE, F.struct(*RAW_COLUMNS[table]).alias("raw"), *typed, reason.alias("reason"))


def clean_patients(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Annotate raw patients: strict id, parsed birth date not after ``as_of``, lengths."""
    day = F.lit(as_of_date(as_of))
    s = _prepare(raw, "patients", ("patient_id", "dob", "gender"))
    s = s.withColumn("_id", strict_int(_t("patient_id"), trimmed=True))
    s = s.withColumn("_dob", parse_date(_t("dob"), trimmed=True))
    reason = first_failure(
        [
            (F.col("_id").isNull(), "Invalid patient_id"),
            (F.col("_dob").isNull() | (F.col("_dob") > day), "Invalid DOB"),
            (F.col("name").isNull() | _too_long("name", "patients"), "Constraint violated: name"),
            (_too_long("city", "patients"), "Constraint violated: city"),
            (_too_long("contact_no", "patients"), "Constraint violated: contact_no"),
        ]
    )
    typed = [
        F.col("_id").alias("patient_id"),
        F.col("name"),
        normalize_gender(_t("gender"), trimmed=True).alias("gender"),
        F.col("_dob").alias("dob"),
        F.col("city"),
        F.col("contact_no"),
    ]
    return _finish(s, "patients", typed, reason)


def clean_doctors(raw: DataFrame) -> DataFrame:
    """Annotate raw doctors: strict id and experience, required name and specialization."""
    s = _prepare(raw, "doctors", ("doctor_id", "years_experience"))
    s = s.withColumn("_id", strict_int(_t("doctor_id"), trimmed=True))
    s = s.withColumn("_exp", strict_int(_t("years_experience"), trimmed=True))
    reason = first_failure(
        [
            (F.col("_id").isNull(), "Invalid doctor_id"),
            (F.col("_exp").isNull(), "Invalid years_experience"),
            (F.col("_exp") < 0, "Negative experience not allowed"),
            (F.col("name").isNull() | _too_long("name", "doctors"), "Constraint violated: name"),
            (
                F.col("specialization").isNull() | _too_long("specialization", "doctors"),
                "Constraint violated: specialization",
            ),
        ]
    )
    typed = [
        F.col("_id").alias("doctor_id"),
        F.col("name"),
        F.col("specialization"),
        F.col("_exp").alias("years_experience"),
        F.when(~_too_long("department", "doctors"), F.col("department")).alias("department"),
        F.when(F.col("availability_status").isin(*AVAILABILITY), F.col("availability_status")).alias(
            "availability_status"
        ),
    ]
    return _finish(s, "doctors", typed, reason)


def clean_appointments(raw: DataFrame, patients: DataFrame | KeySet, doctors: DataFrame | KeySet) -> DataFrame:
    """Annotate raw appointments against silver ``patients`` and ``doctors``."""
    s = _prepare(raw, "appointments", ("appointment_id", "patient_id", "doctor_id", "appointment_date"))
    s = s.withColumn("_id", strict_int(_t("appointment_id"), trimmed=True))
    s = s.withColumn("_pid", strict_int(_t("patient_id"), trimmed=True))
    s = s.withColumn("_did", strict_int(_t("doctor_id"), trimmed=True))
    s = s.withColumn("_date", parse_date(_t("appointment_date"), trimmed=True))
    parsed = {"appointment_id": "_id", "patient_id": "_pid", "doctor_id": "_did", "appointment_date": "_date"}
    s = _without_plain_text(s, parsed)
    s = mark_parent(s, "_pid", patients, "patient_id", "_p_ok")
    s = mark_parent(s, "_did", doctors, "doctor_id", "_d_ok")
    s = _with_plain_text(s, parsed)
    s = s.withColumn("_status", capitalize("status"))
    reason = first_failure(
        [
            (F.col("_id").isNull(), "Invalid appointment_id"),
            (F.col("_pid").isNull(), "Invalid patient_id"),
            (F.col("_did").isNull(), "Invalid doctor_id"),
            (F.col("_date").isNull(), "Invalid appointment_date"),
            (
                ~F.col("_p_ok"),
                F.concat(F.lit("Patient "), F.col("_pid").cast("string"), F.lit(" not found in silver.patients")),
            ),
            (
                ~F.col("_d_ok"),
                F.concat(F.lit("Doctor "), F.col("_did").cast("string"), F.lit(" not found in silver.doctors")),
            ),
            (
                F.col("_status").isNull() | ~F.col("_status").isin(*APPOINTMENT_STATUSES),
                "Invalid status",
            ),
        ]
    )
    typed = [
        F.col("_id").alias("appointment_id"),
        F.col("_pid").alias("patient_id"),
        F.col("_did").alias("doctor_id"),
        F.col("_date").alias("appointment_date"),
        F.col("_status").alias("status"),
    ]
    return _finish(s, "appointments", typed, reason)


def clean_prescriptions(raw: DataFrame, appointments: DataFrame | KeySet) -> DataFrame:
    """Annotate raw prescriptions against silver ``appointments`` (lenient numeric ids)."""
    s = _prepare(raw, "prescriptions", ("prescription_id", "appointment_id", "duration_days"))
    s = s.withColumn("_id", lenient_int(_t("prescription_id"), trimmed=True))
    s = s.withColumn("_aid", lenient_int(_t("appointment_id"), trimmed=True))
    s = s.withColumn("_dur", lenient_int(_t("duration_days"), trimmed=True))
    parsed = {"prescription_id": "_id", "appointment_id": "_aid", "duration_days": "_dur"}
    s = _without_plain_text(s, parsed)
    s = _with_plain_text(mark_parent(s, "_aid", appointments, "appointment_id", "_a_ok"), parsed)
    s = s.withColumn("_med", F.nullif(strip_text("medicine"), F.lit("")))
    reason = first_failure(
        [
            (
                F.col("_id").isNull(),
                F.concat(F.lit("Invalid prescription_id: "), raw_repr("prescription_id")),
            ),
            (
                F.col("_aid").isNull() | ~F.col("_a_ok"),
                F.concat(F.lit("Invalid or missing appointment_id: "), raw_repr("appointment_id")),
            ),
            (F.col("_med").isNull(), "Medicine cannot be NULL or empty"),
            (F.length("_med") > LIMITS[("prescriptions", "medicine")], "Constraint violated: medicine"),
            (_too_long("dosage", "prescriptions"), "Constraint violated: dosage"),
            (F.col("_dur") < 0, "Constraint violated: duration_days"),
        ]
    )
    typed = [
        F.col("_id").alias("prescription_id"),
        F.col("_aid").alias("appointment_id"),
        F.col("_med").alias("medicine"),
        F.col("dosage"),
        F.col("_dur").alias("duration_days"),
    ]
    return _finish(s, "prescriptions", typed, reason)


def clean_billing(raw: DataFrame, patients: DataFrame | KeySet, appointments: DataFrame | KeySet) -> DataFrame:
    """Annotate raw bills: exact money amounts, parents, status and method."""
    s = _prepare(raw, "billing", ("bill_id", "patient_id", "appointment_id", "amount"))
    s = s.withColumn("_id", strict_int(_t("bill_id"), trimmed=True))
    s = s.withColumn("_pid", strict_int(_t("patient_id"), trimmed=True))
    s = s.withColumn("_aid", strict_int(_t("appointment_id"), trimmed=True))
    is_number, is_negative, amount = parse_amount(_t("amount"), trimmed=True)
    s = s.withColumn("_num", is_number).withColumn("_neg", is_negative).withColumn("_amt", amount)
    parsed = {"bill_id": "_id", "patient_id": "_pid", "appointment_id": "_aid", "amount": "_amt"}
    s = _without_plain_text(s, parsed)
    s = mark_parent(s, "_pid", patients, "patient_id", "_p_ok")
    s = mark_parent(s, "_aid", appointments, "appointment_id", "_a_ok")
    s = _with_plain_text(s, parsed)
    s = s.withColumn("_status", capitalize("payment_status"))
    reason = first_failure(
        [
            (F.col("_id").isNull(), "Invalid bill_id"),
            (F.col("_pid").isNull(), "Invalid patient_id"),
            (F.col("_aid").isNull(), "Invalid appointment_id"),
            (~F.col("_num"), "Invalid amount"),
            (F.col("_neg"), "Negative billing amount"),
            (
                ~F.col("_p_ok"),
                F.concat(F.lit("Patient "), F.col("_pid").cast("string"), F.lit(" not found in silver.patients")),
            ),
            (
                ~F.col("_a_ok"),
                F.concat(
                    F.lit("Appointment "), F.col("_aid").cast("string"), F.lit(" not found in silver.appointments")
                ),
            ),
            (
                F.col("_status").isNull() | ~F.col("_status").isin(*PAYMENT_STATUSES),
                "Invalid payment_status",
            ),
            (
                F.col("_amt").isNull() | (F.col("_amt") > F.lit(MAX_AMOUNT).cast("decimal(38,2)")),
                "Constraint violated: amount",
            ),
            (
                F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*PAYMENT_METHODS),
                "Constraint violated: payment_method",
            ),
        ]
    )
    typed = [
        F.col("_id").alias("bill_id"),
        F.col("_pid").alias("patient_id"),
        F.col("_aid").alias("appointment_id"),
        F.col("_amt").try_cast("decimal(10,2)").alias("amount"),
        F.col("_status").alias("payment_status"),
        F.col("payment_method"),
    ]
    return _finish(s, "billing", typed, reason)


def annotate(
    table: str, raw: DataFrame, parents: Mapping[str, DataFrame | KeySet], as_of: dt.date | str | None = None
) -> DataFrame:
    """Run the cleaner of ``table`` with its silver parents."""
    if table == "patients":
        return clean_patients(raw, as_of)
    if table == "doctors":
        return clean_doctors(raw)
    if table == "appointments":
        return clean_appointments(raw, parents["patients"], parents["doctors"])
    if table == "prescriptions":
        return clean_prescriptions(raw, parents["appointments"])
    if table == "billing":
        return clean_billing(raw, parents["patients"], parents["appointments"])
    raise ValueError(f"unknown table {table!r}")


def silver_rows(annotated: DataFrame, table: str) -> DataFrame:
    """The first valid row per key, in (extracted_at, src_file, src_line) order."""
    valid = annotated.where(F.col("reason").isNull())
    return first_by_order(valid, KEYS[table], ROW_ORDER, SILVER_COLUMNS[table])


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("row_data", T.StringType()),
        T.StructField("error_reason", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("rejected_at", T.TimestampType()),
    ]
)
AUDIT_COLUMNS = tuple(f.name for f in AUDIT_SCHEMA.fields)


def audit_rows(
    annotated: DataFrame, table: str, run_id: str | Column, run_time: dt.datetime
) -> DataFrame:
    """Reject-audit rows of one table: raw values as JSON, reason, and a stable id.

    Copies of one raw row (same file and line) are each listed; the id hashes
    the run, table, source position and copy number, so a rerun of the same run
    gives the same ids. ``run_id`` may be a column (one run per extract).
    """
    run = F.lit(run_id) if isinstance(run_id, str) else run_id
    rejected = annotated.where(F.col("reason").isNotNull()).select(
        run.alias("run_id"),
        F.lit(table).alias("table_name"),
        "src_file",
        "src_line",
        "raw",
        F.col("reason").alias("error_reason"),
    )
    numbered = number_copies(rejected, ["run_id", "table_name", "src_file", "src_line"])
    ident = F.sha2(
        F.concat_ws(
            "\u001f",
            F.col("run_id"),
            F.col("table_name"),
            F.col("src_file"),
            F.col("src_line").cast("string"),
            F.col("copy_no").cast("string"),
        ),
        256,
    )
    return numbered.select(
        ident.alias("id"),
        "table_name",
        "src_file",
        "src_line",
        F.to_json("raw", {"ignoreNullFields": "false"}).alias("row_data"),
        "error_reason",
        "run_id",
        F.lit(run_time).cast("timestamp").alias("rejected_at"),
    )


def clean_all(raw: Mapping[str, DataFrame], as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """Annotated frames of all five tables as one plan, children checked against parent plans.

    Nothing is stored; useful for small inputs and tests. ``build_silver``
    is the stored, restartable form.
    """
    out: dict[str, DataFrame] = {}
    silver: dict[str, DataFrame] = {}
    for t in TABLES:
        ann = annotate(t, raw[t], {p: silver[p] for p in PARENTS[t]}, as_of)
        out[t] = ann
        silver[t] = silver_rows(ann, t)
    return out


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("checked", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("stored", T.LongType()),
    ]
)


def read_silver(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """A stored silver table; ``MissingLayer`` if silver was never built."""
    return read_layer(spark, wh.silver(table), SILVER_SCHEMAS[table])


ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("table_name", T.StringType()),
    ]
)


def write_audit(audit: DataFrame, wh: Warehouse, table: str, run_ids: Sequence[str]) -> None:
    """Write the rejects of ``table`` in ``run_ids`` as their newest attempt.

    The attempt is listed once its rows are written. It takes the place of
    earlier ones, also where it has no rows.
    """
    attempt = time.time_ns() // 1000
    (
        audit.withColumn("attempt", F.lit(attempt))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", "run_id", "attempt")
        .parquet(wh.audit, compression=COMPRESSION)
    )
    listed = T.StructType(ATTEMPTS_SCHEMA.fields[:2])
    append_rows(audit.sparkSession, [(run, attempt) for run in run_ids], listed, wh.attempts(table))


def read_audit(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The rejects of the newest attempt of every run."""
    stored = read_layer(spark, wh.audit, T.StructType([*AUDIT_SCHEMA.fields, T.StructField("attempt", T.LongType())]))
    attempts = read_if_exists(spark, wh.attempts(), ATTEMPTS_SCHEMA)
    if attempts is not None:
        newest = attempts.groupBy("table_name", "run_id").agg(F.max("attempt").alias("attempt"))
        stored = stored.join(newest, ["table_name", "run_id", "attempt"], "left_semi")
    return stored.select(*AUDIT_COLUMNS)


CONSTRAINT = "Constraint violated: "


def rows_at_fault(staged: DataFrame, table: str) -> DataFrame:
    """Raw rows that break a declared constraint, each once: table_name, src_file, src_line, column_name, value.

    ``staged`` holds checked rows; ``value`` is the column's raw text.
    """
    column = F.substring_index("reason", CONSTRAINT, -1)
    value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"raw.{c}")) for c in RAW_COLUMNS[table]])
    return (
        staged.where(F.col("reason").startswith(CONSTRAINT))
        .withColumn("column_name", column)
        .select(F.lit(table).alias("table_name"), "src_file", "src_line", "column_name", value.alias("value"))
        .dropDuplicates(["src_file", "src_line"])
    )


FAULTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def build_silver_strictly(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    wh: Warehouse,
    as_of: dt.date | str | None = None,
    run_id: str = "load",
) -> DataFrame:
    """Clean and store table after table until one has a row that breaks a declared constraint.

    Nothing of that table is stored and later ones are not cleaned; tables before
    it stay. Other rejects are audited as usual and stop nothing. Returns the
    rows at fault (``rows_at_fault``); none if all tables are stored.
    """
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for table in TABLES:
        staged, counts = _stage_table(spark, raw[table], table, wh, as_of, run_id)
        if counts["at_fault"]:
            return rows_at_fault(staged, table)
        _store_table(spark, staged, table, wh, run_id, run_time)
    return literal_frame(spark, [], FAULTS_SCHEMA)


MERGED_SCHEMA = T.StructType([T.StructField("patient_id", T.LongType()), T.StructField("merged_into", T.LongType())])


def with_kept_ids(raw: DataFrame, merged: DataFrame) -> DataFrame:
    """Raw rows that name a patient merged into another, with the id of the one that was kept."""
    columns = raw.columns
    ids = merged.select(F.col("patient_id").alias("_removed"), "merged_into")
    found = raw.withColumn("_id", strict_int("patient_id")).join(ids, F.col("_id") == F.col("_removed"), "left")
    kept = F.coalesce(F.col("merged_into").cast("string"), "patient_id").alias("patient_id")
    return found.select(*[kept if c == "patient_id" else c for c in columns])


def parent_keys(stored: DataFrame, key: str, path: str) -> DataFrame | KeySet:
    """The keys of a stored parent for ``mark_parent``: packed into ``path`` if every task can hold them, else as they are.

    Keys far apart from each other pack badly; children then move to their parents.
    """
    since, times = None, []
    if STORED_RUN in stored.columns:
        # As many as the calendar of extracts has.
        since, times = STORED_RUN, sorted(r[0] for r in stored.select(F.unix_micros(STORED_RUN)).distinct().collect() if r[0] is not None)
        if not times:
            return stored
    blocks = write_counted(pack_keys(stored, key, since, times), path)
    return KeySet(stored.sparkSession.read.parquet(path), times) if words(blocks, times) <= MAX_WORDS else stored


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that several of ``rows`` have."""
    return rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)


def first_rows(staged: DataFrame, table: str, values: Sequence[str], path: str) -> DataFrame:
    """``values`` of the first valid row per key, in row order. Only rows whose key repeats are moved.

    The repeated keys are packed into ``path``.
    """
    key, valid = KEYS[table], staged.where(F.col("reason").isNull())
    repeated = parent_keys(repeated_keys(valid, key), key, path)
    if not isinstance(repeated, KeySet):
        return first_by_order(valid, key, ROW_ORDER, values)
    marked = repeated.mark(valid, key, "_repeated")
    return marked.where("NOT _repeated").select(*values).unionByName(first_by_order(marked.where("_repeated"), key, ROW_ORDER, values))


def absent_rows(rows: DataFrame, existing: DataFrame | None, key: str, path: str) -> DataFrame:
    """``insert_if_absent`` that leaves rows where they are; the keys of ``existing`` are packed into ``path``."""
    stored = parent_keys(existing.select(key), key, path) if existing is not None else None
    if not isinstance(stored, KeySet):
        return insert_if_absent(rows, existing, key)
    return stored.mark(rows, key, "_stored").where("NOT _stored").drop("_stored")


def _stage_table(spark: SparkSession, raw: DataFrame, table: str, wh: Warehouse, as_of, run_id: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the checked rows of a table to staging and count them on the way."""
    parents = {p: parent_keys(read_silver(spark, wh, p), KEYS[p], wh.staging(run_id, f"{table}-{p}-keys")) for p in PARENTS[table]}
    merged = read_if_exists(spark, wh.merged_patients, MERGED_SCHEMA) if "patient_id" in RAW_COLUMNS[table] else None
    raw = raw if merged is None else with_kept_ids(raw, merged)
    checked = Observation(f"checked_{table}_{uuid.uuid4().hex[:8]}")
    annotate(table, raw, parents, as_of).observe(
        checked,
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").startswith(CONSTRAINT)).alias("at_fault"),
    ).write.mode("overwrite").parquet(wh.staging(run_id, table), compression=COMPRESSION)
    return spark.read.parquet(wh.staging(run_id, table)), {name: int(n or 0) for name, n in checked.get.items()}


def _store_table(spark: SparkSession, staged: DataFrame, table: str, wh: Warehouse, run_id: str, run_time: dt.datetime) -> int:
    """Append the new keys of a staged table to silver and write its rejects; the rows stored in all."""
    existing = read_if_exists(spark, wh.silver(table), SILVER_SCHEMAS[table])

    def insert() -> int:
        before = existing.count() if existing is not None else 0
        first = first_rows(staged, table, SILVER_COLUMNS[table], wh.staging(run_id, f"{table}-repeated-keys"))
        new = absent_rows(first, existing, KEYS[table], wh.staging(run_id, f"{table}-stored-keys"))
        return before + write_counted(new, wh.silver(table), mode="append")

    def audit() -> None:
        write_audit(audit_rows(staged, table, run_id, run_time), wh, table, [run_id])

    with ThreadPoolExecutor(max_workers=2) as pool:
        stored_f = pool.submit(insert)
        audit_f = pool.submit(audit)
        stored = stored_f.result()
        audit_f.result()
    return stored


def _load_table(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    wh: Warehouse,
    as_of,
    run_id: str,
    run_time: dt.datetime,
) -> tuple:
    staged, n = _stage_table(spark, raw, table, wh, as_of, run_id)
    stored = _store_table(spark, staged, table, wh, run_id, run_time)
    return (table, n["checked"], n["valid"], n["checked"] - n["valid"], stored)


# Tables whose parents are all loaded by earlier waves; tables of one wave
# are independent and load concurrently.
LOAD_WAVES = (("patients", "doctors"), ("appointments",), ("prescriptions", "billing"))


def build_silver(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    wh: Warehouse,
    as_of: dt.date | str | None = None,
    run_id: str = "load",
    run_time: dt.datetime | None = None,
    tables: tuple[str, ...] = TABLES,
) -> DataFrame:
    """Clean raw tables into the stored silver layer, parents first.

    For each table: the annotated rows are written once to staging (cutting the
    lineage of the parent joins), new keys are appended to silver (stored rows
    never change), rejects replace this run's audit partition, and the counts
    are taken while writing. Independent tables (patients and doctors;
    prescriptions and billing) load concurrently. A rerun adds no silver rows
    and returns the same counts. Returns one row per table: table_name,
    checked, valid, rejected, stored.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    results: dict[str, tuple] = {}
    for wave in LOAD_WAVES:
        todo = [t for t in wave if t in tables]
        with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
            futures = {t: pool.submit(_load_table, spark, raw[t], t, wh, as_of, run_id, run_time) for t in todo}
            for t, f in futures.items():
                results[t] = f.result()
    return literal_frame(spark, [results[t] for t in TABLES if t in results], COUNTS_SCHEMA)
