"""One record for each person: patients registered more than once are merged."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.linkage import normalized_name
from carelake.plans.publish import build_gold
from carelake.plans.silver import MERGED_SCHEMA, read_silver
from carelake.schemas import SILVER_COLUMNS, TABLES
from carelake.sources.storage import Warehouse, read_or_empty

Silver = Mapping[str, DataFrame]


def duplicate_patients(patients: DataFrame) -> DataFrame:
    """(patient_id, merged_into) of every patient who has the name and birth date of one with a smaller id.

    Case and white space in names don't matter. Patients without a name or
    birth date match nobody, and neither does a shared phone: families share them.
    """
    person = ["person", "dob"]
    named = patients.select("patient_id", normalized_name(F.col("name")).alias("person"), "dob").where("person <> '' AND dob IS NOT NULL")
    first = named.groupBy(*person).agg(F.min("patient_id").alias("merged_into"), F.count("*").alias("records")).where("records > 1")
    return named.join(first, person).where("patient_id <> merged_into").select("patient_id", "merged_into")


def move_to_kept(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Rows of a removed patient under the id of the kept one."""
    moved = rows.join(merges, "patient_id", "left")
    kept = F.coalesce("merged_into", "patient_id").alias("patient_id")
    return moved.select(*[kept if c == "patient_id" else c for c in rows.columns])


def merge_duplicates(spark: SparkSession, source: Warehouse, target: Warehouse, as_of: dt.date | str | None = None) -> DataFrame:
    """Store the silver of ``source`` in ``target`` with one record for each person, and publish the marts over it.

    The record with the smallest id stays as it is; visits and bills of the
    others move to it. ``target`` also keeps which id became which, and later
    loads into it (``build_silver``) follow that. Returns one row per removed
    patient: patient_id, merged_into, and the appointments and bills moved.
    """
    silver = {t: read_silver(spark, source, t) for t in TABLES}
    new_path = target.path("merges", "latest")
    duplicate_patients(silver["patients"]).write.mode("overwrite").parquet(new_path)
    new = spark.read.parquet(new_path)
    # An id merged earlier follows its record, should that be merged in turn.
    earlier = read_or_empty(spark, source.merged_patients, MERGED_SCHEMA).select(F.col("patient_id").alias("old_id"), F.col("merged_into").alias("patient_id"))
    followed = move_to_kept(earlier, new).select(F.col("old_id").alias("patient_id"), F.col("patient_id").alias("merged_into"))
    followed.unionByName(new).write.mode("overwrite").parquet(target.merged_patients)

    merged = {
        **silver,
        "patients": silver["patients"].join(new, "patient_id", "left_anti"),
        "appointments": move_to_kept(silver["appointments"], new),
        "billing": move_to_kept(silver["billing"], new),
    }
    for table, rows in merged.items():
        rows.select(*SILVER_COLUMNS[table]).write.mode("overwrite").parquet(target.silver(table))
    build_gold(spark, {t: read_silver(spark, target, t) for t in TABLES}, target, "merged", as_of)

    moved = lambda table, name: silver[table].join(new, "patient_id", "left_semi").groupBy("patient_id").agg(F.count("*").alias(name))
    counted = new.join(moved("appointments", "appointments"), "patient_id", "left").join(moved("billing", "bills"), "patient_id", "left")
    return counted.fillna(0, ["appointments", "bills"])
