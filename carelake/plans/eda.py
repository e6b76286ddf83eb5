"""Exploratory profiles of silver: spreads, outliers, histograms, distributions.

Each analysis returns the table behind a chart. Quantiles are exact with
linear interpolation (see ``carelake.operators.stats``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.calc import WEEKDAYS, trailing_months_start, weekday_name
from carelake.operators.stats import box_summary, exact_quantiles, histogram, value_counts
from carelake.sources.storage import literal_frame

Silver = Mapping[str, DataFrame]

# Candidate column names an analysis accepts, first present wins.
AMOUNT_COLUMNS = ("amount", "billing_amount", "total_amount")
DATE_COLUMNS = ("appointment_date", "date", "scheduled_date")


def resolve_column(df: DataFrame, candidates: tuple[str, ...]) -> str | None:
    """The first of ``candidates`` that ``df`` has, or ``None``."""
    return next((c for c in candidates if c in df.columns), None)


def _amounts(silver: Silver) -> DataFrame:
    bills = silver["billing"]
    col = resolve_column(bills, AMOUNT_COLUMNS)
    if col is None:
        raise ValueError("billing has no amount column")
    return bills.select(F.col(col).cast("double").alias("amount")).where(F.col("amount").isNotNull())


def eda_appointments_per_doctor(silver: Silver) -> DataFrame:
    """Box summary of appointment counts over doctors that have any."""
    per_doctor = silver["appointments"].groupBy("doctor_id").agg(F.count(F.lit(1)).alias("appointments"))
    return box_summary(per_doctor, "appointments")


IQR_SCHEMA = T.StructType(
    [
        T.StructField("Q1", T.DoubleType()),
        T.StructField("Q3", T.DoubleType()),
        T.StructField("IQR", T.DoubleType()),
        T.StructField("Upper_Threshold", T.DoubleType()),
        T.StructField("Total_Obs", T.LongType()),
        T.StructField("Outlier_Count", T.LongType()),
    ]
)


def eda_billing_iqr(silver: Silver) -> DataFrame:
    """Quartiles of all bill amounts and the count strictly above Q3 + 1.5 IQR."""
    amounts = _amounts(silver)
    spark = amounts.sparkSession
    n, (q1, q3) = exact_quantiles(amounts, "amount", [0.25, 0.75])
    if n == 0:
        return literal_frame(spark, [(None, None, None, None, 0, 0)], IQR_SCHEMA)
    iqr = q3 - q1
    upper = q3 + 1.5 * iqr
    out = amounts.agg(F.count_if(F.col("amount") > upper).alias("Outlier_Count"))
    return out.select(
        F.lit(q1).cast("double").alias("Q1"),
        F.lit(q3).cast("double").alias("Q3"),
        F.lit(iqr).cast("double").alias("IQR"),
        F.lit(upper).cast("double").alias("Upper_Threshold"),
        F.lit(n).cast("long").alias("Total_Obs"),
        F.coalesce(F.col("Outlier_Count"), F.lit(0)).cast("long").alias("Outlier_Count"),
    )


def eda_billing_histogram(silver: Silver, bins: int = 40) -> DataFrame:
    """All bill amounts in ``bins`` equal-width bins."""
    return histogram(_amounts(silver), "amount", bins)


def eda_daily_appointments(silver: Silver, months: int = 6) -> DataFrame:
    """Appointments per day over the last ``months`` months of the data."""
    appts = silver["appointments"]
    col = resolve_column(appts, DATE_COLUMNS)
    days = appts.select(F.col(col).cast("date").alias("day")).where(F.col("day").isNotNull())
    latest = days.select(F.max("day")).scalar()
    inside = days.where(F.col("day").between(trailing_months_start(latest, months), latest))
    return inside.groupBy("day").agg(F.count(F.lit(1)).alias("appointments")).orderBy("day")


def eda_status_distribution(silver: Silver) -> DataFrame:
    """Appointments per status, most frequent first."""
    return value_counts(silver["appointments"], "status")


def eda_medicines_per_prescription(silver: Silver, bins: int = 10) -> DataFrame:
    """Histogram of non-NULL medicines per prescription id."""
    per_id = silver["prescriptions"].groupBy("prescription_id").agg(F.count("medicine").alias("medicines"))
    return histogram(per_id, "medicines", bins)


def eda_billing_boxplot(silver: Silver) -> DataFrame:
    """Box summary of all bill amounts with two-sided outlier counts."""
    return box_summary(_amounts(silver), "amount")


def eda_gender_distribution(silver: Silver) -> DataFrame:
    """Patients per normalised gender, most frequent first."""
    return value_counts(silver["patients"], "gender")


WEEKDAY_SCHEMA = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("weekday", T.StringType())])


def eda_appointments_by_weekday(silver: Silver) -> DataFrame:
    """Appointments per weekday, Monday to Sunday; a weekday without any has NULL."""
    spark = silver["appointments"].sparkSession
    counts = (
        silver["appointments"]
        .where(F.col("appointment_date").isNotNull())
        .groupBy(weekday_name(F.col("appointment_date")).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frame = literal_frame(spark, [(i + 1, d) for i, d in enumerate(WEEKDAYS)], WEEKDAY_SCHEMA)
    return frame.join(F.broadcast(counts), "weekday", "left").select("position", "weekday", "n").orderBy("position")


def eda_billing_by_method(silver: Silver) -> DataFrame:
    """Billed amounts (Paid and Pending) per non-NULL payment method, smallest first."""
    bills = silver["billing"].where(
        F.col("payment_status").isin("Paid", "Pending") & F.col("payment_method").isNotNull()
    )
    return (
        bills.groupBy("payment_method")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("total_amount"))
        .orderBy(F.asc_nulls_last("total_amount"), "payment_method")
    )


ANALYSES: dict[str, Callable[[Silver], DataFrame]] = {
    "eda_appointments_per_doctor": eda_appointments_per_doctor,
    "eda_billing_iqr": eda_billing_iqr,
    "eda_billing_histogram": eda_billing_histogram,
    "eda_daily_appointments": eda_daily_appointments,
    "eda_status_distribution": eda_status_distribution,
    "eda_medicines_per_prescription": eda_medicines_per_prescription,
    "eda_billing_boxplot": eda_billing_boxplot,
    "eda_gender_distribution": eda_gender_distribution,
    "eda_appointments_by_weekday": eda_appointments_by_weekday,
    "eda_billing_by_method": eda_billing_by_method,
}

# Analyses of a column that goes by several names: its table and candidates.
CHOSEN_COLUMNS = {
    "eda_billing_iqr": ("billing", AMOUNT_COLUMNS),
    "eda_billing_histogram": ("billing", AMOUNT_COLUMNS),
    "eda_billing_boxplot": ("billing", AMOUNT_COLUMNS),
    "eda_daily_appointments": ("appointments", DATE_COLUMNS),
}


def possible_analyses(silver: Silver) -> dict[str, Callable[[Silver], DataFrame]]:
    """``ANALYSES`` without those that find none of their candidate columns."""
    lacking = {name for name, (table, names) in CHOSEN_COLUMNS.items() if resolve_column(silver[table], names) is None}
    return {name: analysis for name, analysis in ANALYSES.items() if name not in lacking}
