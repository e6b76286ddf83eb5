"""Patient record linkage: records that likely describe the same person.

Two silver patients are linked when they share (normalised name, birth date)
or a phone number (last 10 of at least 10 digits). Clusters are the connected
components of these links. A shared value links its records through the
value itself (record -> value -> record), never by listing record pairs, so
a phone shared by a third of all patients costs one row per patient.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.graph import components_by_shared_keys


def normalized_name(c: F.Column) -> F.Column:
    """Name trimmed, inner white-space runs made one space, Unicode case-folded."""

    # Defined here so that it is shipped to the Python workers by value; Spark
    # has no full Unicode case folding (lower() keeps 'ß', casefold gives 'ss').
    @F.pandas_udf("string")
    def casefold(s: pd.Series) -> pd.Series:
        return s.str.casefold()

    squeezed = F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return casefold(squeezed)


def phone_key(c: F.Column) -> F.Column:
    """The last 10 digits of a contact number with at least 10 digits, else NULL."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def patient_record_linkage(patients: DataFrame) -> DataFrame:
    """One row per patient: patient_id, cluster_id (smallest id in its cluster), cluster_size."""
    keyed = patients.select(
        "patient_id",
        normalized_name(F.col("name")).alias("norm_name"),
        F.col("dob"),
        phone_key(F.col("contact_no")).alias("phone"),
    )
    by_name = keyed.where(F.col("norm_name").isNotNull() & F.col("dob").isNotNull()).select(
        "patient_id", F.concat(F.lit("n|"), F.col("norm_name"), F.lit("|"), F.col("dob").cast("string")).alias("grp")
    )
    by_phone = keyed.where(F.col("phone").isNotNull()).select("patient_id", F.concat(F.lit("p|"), F.col("phone")).alias("grp"))
    members = by_name.unionByName(by_phone)
    # Only values shared by two or more records can link anything.
    shared = members.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("grp")
    links = members.join(shared, "grp", "left_semi")
    labels = components_by_shared_keys(links, node="patient_id", group="grp")
    out = patients.select("patient_id").join(labels.withColumnRenamed("node", "patient_id"), "patient_id", "left")
    out = out.select("patient_id", F.coalesce(F.col("label"), F.col("patient_id")).alias("cluster_id"))
    sizes = out.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, "cluster_id").select(
        F.col("patient_id").cast("long"), F.col("cluster_id").cast("long"), F.col("cluster_size").cast("long")
    )
