"""Silver visits for research, without identities."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.calc import age_group, completed_years, month_start
from carelake.functions.parsing import strip_text
from carelake.plans.silver import as_of_date


def deidentified_visits(silver: Mapping[str, DataFrame], secret: str, as_of: dt.date | str | None = None, k: int = 10) -> DataFrame:
    """One row per silver appointment of patients who share age group, gender and city with ``k`` - 1 others or more.

    Only patients with an appointment count. ``patient_key`` is a keyed hash:
    equal for all visits of a patient, and in all runs with the same
    ``secret``, without which it can't be computed.
    """
    if not secret:
        raise ValueError("a secret is needed to hide patient ids")
    traits = ("age_group", "gender", "city")
    visits = silver["appointments"].select("patient_id", "doctor_id", month_start(F.col("appointment_date")).alias("visit_month"), "status")
    patients = silver["patients"].join(visits.select("patient_id").distinct(), "patient_id", "left_semi").select(
        "patient_id",
        age_group(completed_years(F.col("dob"), F.lit(as_of_date(as_of)))).alias("age_group"),
        "gender",
        F.lower(strip_text("city")).alias("city"),
    )
    common = patients.groupBy(*traits).agg(F.count("*").alias("n")).where(F.col("n") >= k)
    alike = [patients[c].eqNullSafe(common[c]) for c in traits]
    inner = F.sha2(F.concat_ws(":", F.lit(secret), F.col("patient_id").cast("string")), 256)
    kept = patients.join(common, alike, "left_semi").withColumn("patient_key", F.sha2(F.concat_ws(":", F.lit(secret), inner), 256))
    doctors = silver["doctors"].select("doctor_id", "specialization")
    return visits.join(kept, "patient_id").join(doctors, "doctor_id").select("patient_key", *traits, "visit_month", "specialization", "status")
