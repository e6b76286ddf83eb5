"""Gold marts: revenue, utilisation, demographics and KPIs computed from silver.

Each mart is a function of the silver tables (a mapping from table name to
DataFrame) returning a DataFrame with the mart's columns; ``MART_ORDER``
holds the order in which a mart is presented and exported, so stored marts
are written without a global sort. Money is
``decimal(18,2)``; rates are ``decimal(5,2)`` rounded half-up exactly. Large
facts are aggregated to one row per key before they meet a dimension, so a
hot doctor or medicine is reduced map-side rather than joined row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.calc import age_group, completed_years, completion_rate, month_start
from carelake.plans.silver import as_of_date

Silver = Mapping[str, DataFrame]
MONEY = "decimal(18,2)"


def _money(c) -> F.Column:
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def _bills(silver: Silver, status: str) -> DataFrame:
    return silver["billing"].where(F.col("payment_status") == status)


# Optional entry of the silver mapping: paid amounts per (doctor_id,
# month_year), precomputed once when several marts are built together.
PAID_BY_DOCTOR_MONTH = "paid_by_doctor_month"


def paid_by_doctor_month(silver: Silver) -> DataFrame:
    """Paid amounts per doctor and month of the billed appointment: (doctor_id, month_year, amount).

    The only join of the large billing and appointment tables that the
    revenue marts need; its result has one row per doctor and month.
    """
    if PAID_BY_DOCTOR_MONTH in silver:
        return silver[PAID_BY_DOCTOR_MONTH]
    paid = _bills(silver, "Paid").select("appointment_id", "amount")
    appts = silver["appointments"].select("appointment_id", "doctor_id", month_start(F.col("appointment_date")).alias("month_year"))
    return paid.join(appts, "appointment_id").groupBy("doctor_id", "month_year").agg(F.sum("amount").alias("amount"))


def paid_by_doctor(silver: Silver) -> DataFrame:
    """Paid amounts per doctor of the billed appointment: (doctor_id, amount)."""
    paid = _bills(silver, "Paid").select("appointment_id", "amount")
    appts = silver["appointments"].select("appointment_id", "doctor_id")
    return paid.join(appts, "appointment_id").groupBy("doctor_id").agg(F.sum("amount").alias("amount"))


def revenue_by_department(silver: Silver) -> DataFrame:
    """Paid revenue per doctor specialization (named ``department``)."""
    docs = silver["doctors"].select("doctor_id", F.col("specialization").alias("department"))
    if PAID_BY_DOCTOR_MONTH in silver:
        per_doctor = silver[PAID_BY_DOCTOR_MONTH].groupBy("doctor_id").agg(F.sum("amount").alias("amount"))
    else:
        per_doctor = paid_by_doctor(silver)
    return (
        per_doctor
        .join(docs, "doctor_id")
        .groupBy("department")
        .agg(_money(F.sum("amount")).alias("total_revenue"))
    )


def revenue_by_payment_method(silver: Silver) -> DataFrame:
    """Paid revenue per payment method, largest first; NULL method is its own group."""
    return (
        _bills(silver, "Paid")
        .groupBy("payment_method")
        .agg(_money(F.sum("amount")).alias("total_revenue"))
    )


def total_revenue(silver: Silver) -> DataFrame:
    """One row: sum of paid amounts, NULL when there are none."""
    return _bills(silver, "Paid").agg(_money(F.sum("amount")).alias("total_revenue"))


def revenue_monthly(silver: Silver) -> DataFrame:
    """Paid revenue per month of the billed appointment, oldest first."""
    if PAID_BY_DOCTOR_MONTH in silver:
        monthly = silver[PAID_BY_DOCTOR_MONTH]
    else:
        paid = _bills(silver, "Paid").select("appointment_id", "amount")
        appts = silver["appointments"].select("appointment_id", month_start(F.col("appointment_date")).alias("month_year"))
        monthly = paid.join(appts, "appointment_id")
    return monthly.groupBy("month_year").agg(_money(F.sum("amount")).alias("total_revenue"))


def _utilization(silver: Silver, key: str, dim: str, name_col: str) -> DataFrame:
    counts = silver["appointments"].groupBy(key).agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if(F.col("status") == "Completed").alias("completed_appointments"),
    )
    names = silver[dim].select(key, F.col("name").alias(name_col))
    out = counts.join(names, key).select(
        key,
        name_col,
        F.col("total_appointments").cast("long"),
        F.col("completed_appointments").cast("long"),
        completion_rate(F.col("completed_appointments"), F.col("total_appointments")).alias(
            "completion_rate"
        ),
    )
    return out


def appointment_utilization_doctor(silver: Silver) -> DataFrame:
    """Per doctor with appointments: totals, completed and completion rate, best first."""
    return _utilization(silver, "doctor_id", "doctors", "doctor_name")


def appointment_utilization_patient(silver: Silver) -> DataFrame:
    """Per patient with appointments: totals, completed and completion rate, best first."""
    return _utilization(silver, "patient_id", "patients", "patient_name")


def distinct_patients_per_doctor(silver: Silver) -> DataFrame:
    """(doctor_id, patient_count): distinct patients over all appointments.

    Deduplicating (doctor, patient) pairs first shuffles on both columns, so
    the walk-in doctor's rows spread over many tasks.
    """
    pairs = silver["appointments"].select("doctor_id", "patient_id").distinct()
    return pairs.groupBy("doctor_id").agg(F.count("patient_id").alias("patient_count"))


def doctor_performance(silver: Silver, top: int = 2) -> DataFrame:
    """Top ``top`` doctors per specialization by distinct patients; doctors without visits count 0.

    Ties go to the lower doctor id. The row-number filter lets Spark keep only
    the top rows of each group before the shuffle.
    """
    docs = silver["doctors"].select("doctor_id", F.col("specialization").alias("department"), F.col("name").alias("doctor_name"))
    counted = docs.join(distinct_patients_per_doctor(silver), "doctor_id", "left").withColumn(
        "patient_count", F.coalesce(F.col("patient_count"), F.lit(0)).cast("long")
    )
    w = Window.partitionBy("department").orderBy(F.desc("patient_count"), F.asc("doctor_id"))
    ranked = counted.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top)
    return ranked.select("doctor_id", "department", "doctor_name", "patient_count")


def patient_insights(silver: Silver, as_of: dt.date | str | None = None) -> DataFrame:
    """Patients by age band (completed years at ``as_of``) and gender."""
    day = F.lit(as_of_date(as_of))
    p = silver["patients"].select(age_group(completed_years(F.col("dob"), day)).alias("age_group"), "gender")
    return (
        p.groupBy("age_group", "gender")
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )


def medicine_utilization(silver: Silver) -> DataFrame:
    """Prescriptions per medicine text (case-sensitive), largest first."""
    return (
        silver["prescriptions"]
        .groupBy(F.col("medicine").alias("medicine_name"))
        .agg(F.count(F.lit(1)).alias("prescription_count"))
    )


def outstanding_revenue(silver: Silver) -> DataFrame:
    """Pending amounts per billed patient, largest first."""
    pending = _bills(silver, "Pending").groupBy("patient_id").agg(F.sum("amount").alias("amt"))
    names = silver["patients"].select("patient_id", F.col("name").alias("patient_name"))
    return (
        pending.join(names, "patient_id")
        .select("patient_id", "patient_name", _money("amt").alias("pending_amount"))
    )


def appointments_summary(silver: Silver) -> DataFrame:
    """One row: total, completed (NULL on no appointments) and completion rate."""
    a = silver["appointments"].agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.sum(F.when(F.col("status") == "Completed", 1).otherwise(0)).alias("completed_appointments"),
    )
    return a.select(
        F.col("total_appointments").cast("long"),
        F.col("completed_appointments").cast("long"),
        completion_rate(F.col("completed_appointments"), F.col("total_appointments")).alias("completion_rate"),
    )


def total_patients(silver: Silver) -> DataFrame:
    """One row: number of silver patients."""
    return silver["patients"].agg(F.count(F.lit(1)).cast("long").alias("total_patients"))


def dashboard_summary(silver: Silver) -> DataFrame:
    """One KPI row; counts and revenues are 0 on empty input, only the rate can be NULL."""
    # Each value is a scalar subquery; Spark merges those over the same table
    # into one scan (appointments once, billing once).
    def one(table: str, agg: F.Column) -> F.Column:
        return silver[table].select(agg).scalar()

    appts_total = one("appointments", F.count(F.lit(1)))
    completed = F.coalesce(one("appointments", F.count_if(F.col("status") == "Completed")), F.lit(0)).cast("long")
    paid = one("billing", F.sum(F.when(F.col("payment_status") == "Paid", F.col("amount"))))
    pending = one("billing", F.sum(F.when(F.col("payment_status") == "Pending", F.col("amount"))))
    return silver["patients"].sparkSession.range(1).select(
        one("patients", F.count(F.lit(1))).cast("long").alias("total_patients"),
        one("doctors", F.count(F.lit(1))).cast("long").alias("total_doctors"),
        appts_total.cast("long").alias("total_appointments"),
        completed.alias("completed_appointments"),
        completion_rate(completed, appts_total).alias("completion_rate"),
        _money(F.coalesce(paid, F.lit(0))).alias("total_revenue"),
        _money(F.coalesce(pending, F.lit(0))).alias("pending_revenue"),
    )


# The thirteen published marts, in build order.
MARTS: dict[str, Callable[..., DataFrame]] = {
    "revenue_by_department": revenue_by_department,
    "revenue_by_payment_method": revenue_by_payment_method,
    "total_revenue": total_revenue,
    "revenue_monthly": revenue_monthly,
    "appointment_utilization_doctor": appointment_utilization_doctor,
    "appointment_utilization_patient": appointment_utilization_patient,
    "doctor_performance": doctor_performance,
    "patient_insights": patient_insights,
    "medicine_utilization": medicine_utilization,
    "outstanding_revenue": outstanding_revenue,
    "appointments_summary": appointments_summary,
    "total_patients": total_patients,
    "dashboard_summary": dashboard_summary,
}

# Sort order of each mart, applied when it is exported: (column, direction)
# with PostgreSQL's NULL placement (first when descending, last when ascending).
MART_ORDER: dict[str, tuple[tuple[str, str], ...]] = {
    "revenue_by_department": (("total_revenue", "desc"), ("department", "asc")),
    "revenue_by_payment_method": (("total_revenue", "desc"), ("payment_method", "asc")),
    "total_revenue": (),
    "revenue_monthly": (("month_year", "asc"),),
    "appointment_utilization_doctor": (("completion_rate", "desc"), ("doctor_id", "asc")),
    "appointment_utilization_patient": (("completion_rate", "desc"), ("patient_id", "asc")),
    "doctor_performance": (("department", "asc"), ("patient_count", "desc"), ("doctor_id", "asc")),
    "patient_insights": (("age_group", "asc"), ("gender", "asc")),
    "medicine_utilization": (("prescription_count", "desc"), ("medicine_name", "asc")),
    "outstanding_revenue": (("pending_amount", "desc"), ("patient_id", "asc")),
    "appointments_summary": (),
    "total_patients": (),
    "dashboard_summary": (),
}


def mart_order(name: str) -> list[F.Column]:
    """Sort columns of a mart."""
    return [
        F.desc_nulls_first(c) if d == "desc" else F.asc_nulls_last(c) for c, d in MART_ORDER[name]
    ]


def build_mart(name: str, silver: Silver, as_of: dt.date | str | None = None) -> DataFrame:
    """A mart as stored (unsorted; ``mart_order`` gives its presentation order)."""
    fn = MARTS[name]
    return fn(silver, as_of) if name == "patient_insights" else fn(silver)


def ordered_mart(name: str, silver: Silver, as_of: dt.date | str | None = None) -> DataFrame:
    """A mart in its presentation order."""
    df = build_mart(name, silver, as_of)
    order = mart_order(name)
    return df.orderBy(*order) if order else df
