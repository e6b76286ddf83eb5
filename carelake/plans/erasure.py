"""Erases patients who haven't been seen for long from all layers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.parsing import lenient_int, parse_date, strict_int
from carelake.operators.keysets import MAX_WORDS, KeySet, pack_keys, words
from carelake.operators.validate import mark_parent
from carelake.plans.histories import utc_day, utc_midnight
from carelake.plans.publish import build_gold, published_run
from carelake.plans.silver import build_silver, read_silver
from carelake.schemas import TABLES
from carelake.sources.storage import Warehouse, literal_frame, write_counted

Tables = Mapping[str, DataFrame]

REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("removed", T.LongType()), T.StructField("kept", T.LongType())]
)

#: How patient and visit ids are read from the text of each raw table.
_PATIENT = {"patients": strict_int, "appointments": strict_int, "billing": strict_int}
_VISIT = {"appointments": strict_int, "prescriptions": lenient_int, "billing": strict_int}


def default_cutoff(patients: DataFrame) -> dt.date | None:
    """One year before the newest extract of ``patients``."""
    return patients.select(F.add_months(utc_day(F.max("extracted_at")), -12)).first()[0]


def judged_patients(patients: DataFrame, appointments: DataFrame, before: dt.date) -> DataFrame:
    """(patient_id, erased) of every patient: not extracted and without a visit on or after the day ``before``."""
    listed = patients.select(strict_int("patient_id").alias("patient_id"), (F.col("extracted_at") >= utc_midnight(before)).alias("seen"), F.lit(True).alias("listed"))
    visits = appointments.select(strict_int("patient_id").alias("patient_id"), (parse_date("appointment_date") >= F.lit(before)).alias("seen"), F.lit(False).alias("listed"))
    signs = listed.unionByName(visits.where("seen")).where("patient_id IS NOT NULL")
    return signs.groupBy("patient_id").agg(F.bool_or("seen").alias("seen"), F.bool_or("listed").alias("listed")).where("listed").select("patient_id", (~F.col("seen")).alias("erased"))


def erased_visits(appointments: DataFrame, judged: DataFrame) -> DataFrame:
    """(appointment_id) of visits that rows tie to an erased patient and to none who is kept."""
    ties = appointments.select(strict_int("appointment_id").alias("appointment_id"), strict_int("patient_id").alias("patient_id"))
    ties = ties.where("appointment_id IS NOT NULL").distinct().join(judged, "patient_id")
    return ties.groupBy("appointment_id").agg(F.bool_and("erased").alias("erased")).where("erased").select("appointment_id")


def _left(rows: DataFrame, table: str, patients: DataFrame | KeySet, visits: DataFrame | KeySet, before: dt.date) -> DataFrame:
    """The rows of ``table`` that name no erased patient or visit."""
    if table == "bookings":
        if isinstance(visits, KeySet):
            return visits.mark(rows, "appointment_id", "_gone").where("NOT _gone").select(*rows.columns)
        return rows.join(visits, "appointment_id", "left_anti")
    marked, gone = rows, F.lit(False)
    for name, ids, keys, key in (("_patient", _PATIENT, patients, "patient_id"), ("_visit", _VISIT, visits, "appointment_id")):
        if table in ids:
            marked = mark_parent(marked.withColumn(name, ids[table](key)), name, keys, key, f"{name}_gone")
            gone = gone | F.col(f"{name}_gone")
    if table == "patients":
        gone = gone | (F.col("_patient").isNull() & (F.col("extracted_at") < utc_midnight(before)))
    return marked.where(~gone).select(*rows.columns)


def erase_inactive(
    spark: SparkSession, raw: Tables, bookings: DataFrame, wh: Warehouse, cutoff: dt.date | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """Store what is left of the raw tables and ``bookings`` in ``wh``, and build silver, rejects and marts from it.

    A patient is erased if no row of theirs was extracted on or after
    ``cutoff`` (default: a year before the newest extract) and no visit is dated
    so; their visits go too, unless a kept patient shares them, and every row
    that names one of these. Rows of patients without a readable id go by the
    time of extraction. ``wh`` must be new: older marts and exports in it would
    still name the erased. The warehouse used until now stays as it is, and is to be
    deleted by its owner once readers have moved. No list of the erased is
    stored. Returns table_name, removed and kept.
    """
    if published_run(spark, wh) is not None:
        raise ValueError(f"{wh.root} holds marts that would still name erased patients; name a new folder")
    before = cutoff or default_cutoff(raw["patients"]) or dt.date.min
    judged = judged_patients(raw["patients"], raw["appointments"], before).persist()
    visits = erased_visits(raw["appointments"], judged).persist()
    gone = {"patient_id": judged.where("erased").select("patient_id"), "appointment_id": visits}
    packed = {key: pack_keys(ids, key).persist() for key, ids in gone.items()}
    counts = []
    try:
        patient_ids, visit_ids = (KeySet(packed[key]) if words(packed[key].count()) <= MAX_WORDS else ids for key, ids in gone.items())
        for table, rows in {**raw, "bookings": bookings}.items():
            kept = write_counted(_left(rows, table, patient_ids, visit_ids, before), wh.bronze(table))
            counts.append((table, rows.count() - kept, kept))
    finally:
        for keys in packed.values():
            keys.unpersist()
        visits.unpersist()
        judged.unpersist()
    left = {t: spark.read.schema(raw[t].schema).parquet(wh.bronze(t)) for t in TABLES}
    build_silver(spark, left, wh, as_of)
    build_gold(spark, {t: read_silver(spark, wh, t) for t in TABLES}, wh, "erasure", as_of)
    return literal_frame(spark, [c for c in counts if c[0] != "doctors"], REPORT_SCHEMA)
