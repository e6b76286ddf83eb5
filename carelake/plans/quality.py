"""Data-quality reports over raw, audit and silver tables.

These explain where rows are lost: which rules reject the most, which
references point nowhere, which keys arrive more than once, and whether the
stored silver tables still keep every declared constraint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import lenient_int, strict_int
from carelake.plans.silver import (
    APPOINTMENT_STATUSES,
    AVAILABILITY,
    LIMITS,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    as_of_date,
)
from carelake.schemas import KEYS, LINKS, RAW_COLUMNS, TABLES
from carelake.sources.landed import missing

Tables = Mapping[str, DataFrame]


def parse_key(table: str, c: Column) -> Column:
    """A raw id parsed as its cleaner does: lenient numbers for prescriptions, strict integers elsewhere."""
    return lenient_int(c) if table == "prescriptions" else strict_int(c)


def _reference(child: str, c: Column) -> Column:
    return lenient_int(c) if child == "prescriptions" else strict_int(c)


def reject_reason_summary(audit: DataFrame, raw: Tables) -> DataFrame:
    """Rejected raw rows per table and rule (ids and raw values replaced by placeholders).

    share = rows / raw rows of that table.
    """
    reason = F.col("error_reason")
    rule = (
        F.when(reason.rlike(r"^Patient -?[0-9]+ not found"), F.regexp_replace(reason, r"^Patient -?[0-9]+ ", "Patient {id} "))
        .when(reason.rlike(r"^Doctor -?[0-9]+ not found"), F.regexp_replace(reason, r"^Doctor -?[0-9]+ ", "Doctor {id} "))
        .when(
            reason.rlike(r"^Appointment -?[0-9]+ not found"),
            F.regexp_replace(reason, r"^Appointment -?[0-9]+ ", "Appointment {id} "),
        )
        .when(reason.startswith("Invalid prescription_id: "), F.lit("Invalid prescription_id: {raw}"))
        .when(
            reason.startswith("Invalid or missing appointment_id: "), F.lit("Invalid or missing appointment_id: {raw}")
        )
        .otherwise(reason)
    )
    counts = audit.groupBy("table_name", rule.alias("rule")).agg(F.count(F.lit(1)).alias("rows"))
    totals = None
    for t in TABLES:
        n = raw[t].agg(F.count(F.lit(1)).alias("total")).select(F.lit(t).alias("table_name"), "total")
        totals = n if totals is None else totals.unionByName(n)
    return (
        counts.join(F.broadcast(totals), "table_name")
        .select("table_name", "rule", F.col("rows").cast("long"), (F.col("rows") / F.col("total")).alias("share"))
        .orderBy("table_name", F.desc("rows"), "rule")
    )


def orphan_report(raw: Tables, silver: Tables) -> DataFrame:
    """For each parent-child link: child rows with a parseable reference, orphan rows and orphan ids."""
    out = None
    for child, col, parent in LINKS:
        ref = raw[child].select(_reference(child, F.col(col)).alias("ref")).where(F.col("ref").isNotNull())
        keys = silver[parent].select(F.col(KEYS[parent]).alias("ref")).distinct().withColumn("_found", F.lit(True))
        marked = ref.join(keys, "ref", "left")
        orphan = F.col("_found").isNull()
        agg = marked.agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(orphan).alias("orphan_rows"),
            F.count_distinct(F.when(orphan, F.col("ref"))).alias("orphan_ids"),
        ).select(
            F.lit(f"{child}.{col}").alias("link"),
            F.col("child_rows").cast("long"),
            F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
            F.col("orphan_ids").cast("long"),
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def duplicate_key_report(raw: Tables) -> DataFrame:
    """Keys seen in two or more raw rows: rows, distinct versions, first and last extract time."""
    out = None
    for t in TABLES:
        df = raw[t]
        key = parse_key(t, F.col(KEYS[t]))
        versions = F.count_distinct(F.struct(*[F.col(c) for c in RAW_COLUMNS[t]]))
        agg = (
            df.select(key.alias("key_value"), *RAW_COLUMNS[t], "extracted_at")
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(
                F.count(F.lit(1)).alias("raw_rows"),
                versions.alias("versions"),
                F.min("extracted_at").alias("first_seen"),
                F.max("extracted_at").alias("last_seen"),
            )
            .where(F.col("raw_rows") >= 2)
            .select(
                F.lit(t).alias("table_name"),
                "key_value",
                F.col("raw_rows").cast("long"),
                F.col("versions").cast("long"),
                "first_seen",
                "last_seen",
            )
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def cascade_rejections(audit: DataFrame, raw: Tables) -> DataFrame:
    """Children rejected for a missing parent, split by whether that parent was rejected or never arrived."""
    reason = F.col("error_reason")
    parent = (
        F.when(reason.rlike(r"^Patient -?[0-9]+ not found"), F.lit("patients"))
        .when(reason.rlike(r"^Doctor -?[0-9]+ not found"), F.lit("doctors"))
        .when(reason.rlike(r"^Appointment -?[0-9]+ not found"), F.lit("appointments"))
        .when(reason.startswith("Invalid or missing appointment_id: "), F.lit("appointments"))
    )
    pid = (
        F.when(
            reason.startswith("Invalid or missing appointment_id: "),
            lenient_int(F.regexp_extract(reason, r"^Invalid or missing appointment_id: ((?s).*)$", 1)),
        ).otherwise(F.regexp_extract(reason, r"^[A-Za-z]+ (-?[0-9]+) not found", 1).try_cast("long"))
    )
    children = (
        audit.select("table_name", parent.alias("parent_table"), pid.alias("parent_id"))
        .where(F.col("parent_table").isNotNull() & F.col("parent_id").isNotNull())
    )
    arrived = None
    for t in ("patients", "doctors", "appointments"):
        k = raw[t].select(F.lit(t).alias("parent_table"), parse_key(t, F.col(KEYS[t])).alias("parent_id"))
        arrived = k if arrived is None else arrived.unionByName(k)
    arrived = arrived.where(F.col("parent_id").isNotNull()).distinct().withColumn("_arrived", F.lit(True))
    marked = children.join(arrived, ["parent_table", "parent_id"], "left")
    cause = F.when(F.col("_arrived"), F.lit("rejected")).otherwise(F.lit("absent"))
    return (
        marked.groupBy("table_name", "parent_table", cause.alias("cause"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .orderBy("table_name", "parent_table", "cause")
    )


def column_profile(raw: Tables) -> DataFrame:
    """Per raw source column: rows, missing, distinct non-missing texts, text lengths and padded values."""
    out = None
    for t in TABLES:
        cols = RAW_COLUMNS[t]
        stacked = raw[t].select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("cell")
        ).select("cell.column_name", "cell.value")
        present = ~missing(F.col("value"))
        v = F.when(present, F.col("value"))
        agg = stacked.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~present).alias("missing"),
            F.count_distinct(v).alias("distinct_values"),
            F.min(F.length(v)).alias("min_length"),
            F.max(F.length(v)).alias("max_length"),
            F.count_if(present & F.col("value").rlike(r"(?U)^\s|\s$")).alias("padded"),
        )
        agg = agg.select(
            F.lit(t).alias("table_name"),
            "column_name",
            F.col("rows").cast("long"),
            F.col("missing").cast("long"),
            F.col("distinct_values").cast("long"),
            F.col("min_length").cast("int"),
            F.col("max_length").cast("int"),
            F.col("padded").cast("long"),
        )
        out = agg if out is None else out.unionByName(agg)
    return out


REQUIRED = {
    "patients": ("name", "gender", "dob"),
    "doctors": ("name", "specialization"),
    "appointments": ("patient_id", "doctor_id", "appointment_date"),
    "prescriptions": ("appointment_id", "medicine"),
    "billing": ("patient_id", "appointment_id", "amount", "payment_status"),
}


def _value_rules(table: str, as_of: dt.date) -> list[tuple[str, Column]]:
    c = F.col
    rules = {
        "patients": [
            ("gender_allowed", ~c("gender").isin("M", "F", "Other")),
            ("dob_not_future", c("dob") > F.lit(as_of)),
        ],
        "doctors": [
            ("years_experience_not_negative", c("years_experience") < 0),
            ("availability_status_allowed", ~c("availability_status").isin(*AVAILABILITY)),
        ],
        "appointments": [("status_allowed", ~c("status").isin(*APPOINTMENT_STATUSES))],
        "prescriptions": [("duration_days_not_negative", c("duration_days") < 0)],
        "billing": [
            ("amount_not_negative", c("amount") < 0),
            ("payment_status_allowed", ~c("payment_status").isin(*PAYMENT_STATUSES)),
            ("payment_method_allowed", ~c("payment_method").isin(*PAYMENT_METHODS)),
        ],
    }[table]
    rules += [(f"{col}_required", c(col).isNull()) for col in REQUIRED[table]]
    rules += [(f"{col}_length", F.length(col) > n) for (t, col), n in LIMITS.items() if t == table]
    return rules


def silver_constraint_report(silver: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """(rule, violations): rows of the stored silver tables that break each of the 41 declared constraints.

    A rule is named ``<table>.<column>_<check>``. A key is broken by each row
    where it is NULL or repeated; a NULL passes all other rules but ``required``.
    Untouched silver gives zeros.
    """
    day = as_of_date(as_of)
    parts = []
    for t in TABLES:
        df = silver[t]
        key = KEYS[t]
        rules = _value_rules(t, day)
        row = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
        named = [F.struct(F.lit(f"{t}.{n}").alias("rule"), F.col(n).cast("long").alias("violations")) for n, _ in rules]
        parts.append(row.select(F.explode(F.array(*named))).select("col.*"))
        rows = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias("violations"))
        parts.append(dup.select(F.lit(f"{t}.{key}_unique").alias("rule"), "violations"))
    for child, col, parent in LINKS:
        keys = silver[parent].select(F.col(KEYS[parent]).alias("_ref")).distinct()
        orphans = silver[child].where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_ref"), "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(f"{child}.{col}_parent").alias("rule"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("rule")


# Fields whose later versions silver ignores, by table.
TRACKED_FIELDS = {"appointments": "status", "billing": "payment_status"}


def superseded_versions(staged: Tables, silver: Tables) -> DataFrame:
    """Silver rows whose latest valid raw version carries a different value.

    Silver keeps the first valid row per key, so an appointment stored as
    Scheduled stays Scheduled after a later extract brings its outcome, and a
    bill stored as Pending stays Pending after it is re-sent as Paid. Reads
    the checked rows of a load (``staged``: cleaner output with ``reason``)
    and the stored silver tables. One row per (table_name, field,
    stored_value, latest_value) that differ: rows = silver keys affected.
    """
    out = None
    for t, field in TRACKED_FIELDS.items():
        key = KEYS[t]
        latest = (
            staged[t]
            .where(F.col("reason").isNull())
            .groupBy(key)
            .agg(F.max(F.struct("extracted_at", "src_file", "src_line", F.col(field).alias("v"))).alias("_last"))
            .select(key, F.col("_last.v").alias("latest_value"))
        )
        stored = silver[t].select(key, F.col(field).alias("stored_value"))
        diff = stored.join(latest, key).where(~F.col("stored_value").eqNullSafe(F.col("latest_value")))
        agg = diff.groupBy("stored_value", "latest_value").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit(field).alias("field"), "stored_value", "latest_value", "rows"
        )
        out = agg if out is None else out.unionByName(agg)
    return out.orderBy("table_name", F.desc("rows"))
