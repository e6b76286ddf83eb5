"""Further marts over silver: per-patient accounts, workload trends, prescribing patterns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.calc import month_start
from carelake.plans.gold import paid_by_doctor_month

Silver = Mapping[str, DataFrame]
MONEY = "decimal(18,2)"


def patient_account_summary(silver: Silver) -> DataFrame:
    """One row per silver patient: visits, completions, last visit, paid and pending amounts (0 when none)."""
    visits = silver["appointments"].groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.max("appointment_date").alias("last_appointment_date"),
    )
    bills = silver["billing"].groupBy("patient_id").agg(
        F.sum(F.when(F.col("payment_status") == "Paid", F.col("amount"))).alias("paid"),
        F.sum(F.when(F.col("payment_status") == "Pending", F.col("amount"))).alias("pending"),
    )
    p = silver["patients"].select("patient_id", "name")
    return p.join(visits, "patient_id", "left").join(bills, "patient_id", "left").select(
        "patient_id",
        "name",
        F.coalesce("appointments", F.lit(0)).cast("long").alias("appointments"),
        F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
        "last_appointment_date",
        F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid_amount"),
        F.coalesce("pending", F.lit(0)).cast(MONEY).alias("pending_amount"),
    )


def doctor_monthly_appointments(silver: Silver) -> DataFrame:
    """Appointments per doctor and month, split by status."""
    s = F.col("status")
    return (
        silver["appointments"]
        .groupBy("doctor_id", month_start(F.col("appointment_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(s == "Completed").alias("completed"),
            F.count_if(s == "Cancelled").alias("cancelled"),
            F.count_if(s == "Scheduled").alias("scheduled"),
        )
        .select("doctor_id", "month", *[F.col(c).cast("long") for c in ("total", "completed", "cancelled", "scheduled")])
        .orderBy("doctor_id", "month")
    )


def specialization_revenue_monthly(silver: Silver) -> DataFrame:
    """Paid revenue per specialization and appointment month.

    Bills are summed per (doctor, month) before the doctor dimension is
    joined, so the fact side is reduced map-side first.
    """
    per_doctor = paid_by_doctor_month(silver)
    docs = silver["doctors"].select("doctor_id", F.col("specialization").alias("department"))
    return (
        per_doctor.join(docs, "doctor_id")
        .groupBy("department", "month_year")
        .agg(F.sum("amount").cast(MONEY).alias("total_revenue"))
        .orderBy("department", "month_year")
    )


def prescription_duration_by_medicine(silver: Silver) -> DataFrame:
    """Per medicine: prescriptions, those stating a duration, mean and longest duration."""
    d = F.col("duration_days")
    return (
        silver["prescriptions"]
        .groupBy(F.col("medicine").alias("medicine_name"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("prescriptions"),
            F.count(d).cast("long").alias("with_duration"),
            F.avg(d).cast("double").alias("avg_duration"),
            F.max(d).cast("long").alias("max_duration"),
        )
        .orderBy(F.desc("prescriptions"), "medicine_name")
    )


def top_medicines_by_specialization(silver: Silver, top: int = 3) -> DataFrame:
    """The ``top`` most prescribed medicines within each doctor specialization.

    Prescriptions are counted per (doctor, medicine) before the doctor
    dimension is joined; ties go to the alphabetically first medicine.
    Columns: department, rank, medicine_name, prescription_count.
    """
    rx = silver["prescriptions"].select("appointment_id", "medicine")
    appts = silver["appointments"].select("appointment_id", "doctor_id")
    per_doctor = rx.join(appts, "appointment_id").groupBy("doctor_id", "medicine").agg(F.count(F.lit(1)).alias("n"))
    docs = silver["doctors"].select("doctor_id", F.col("specialization").alias("department"))
    per_spec = per_doctor.join(docs, "doctor_id").groupBy("department", "medicine").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("department").orderBy(F.desc("n"), F.asc("medicine"))
    return (
        per_spec.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "department",
            F.col("rank").cast("int"),
            F.col("medicine").alias("medicine_name"),
            F.col("n").cast("long").alias("prescription_count"),
        )
        .orderBy("department", "rank")
    )
