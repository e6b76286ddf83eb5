import datetime as dt

from carelake import jobs
from carelake.plans import eda
from carelake.schemas import SILVER_SCHEMAS, TABLES


def test_medicines_per_prescription_all_in_bin_six(spark, small_dir):
    rows = jobs.eda_medicines_per_prescription(spark, small_dir).collect()
    total = jobs.silver_prescriptions(spark, small_dir).count()
    assert [r["n"] for r in rows] == [0, 0, 0, 0, 0, total, 0, 0, 0, 0]
    assert rows[0]["lower"] == 0.5 and abs(rows[-1]["upper"] - 1.5) < 1e-12


def test_weekday_without_visits_is_null(spark):
    monday = dt.date(2024, 1, 1)
    appts = [(i, 1, 1, monday + dt.timedelta(days=i % 6), "Completed") for i in range(12)]
    silver = {t: spark.createDataFrame(appts if t == "appointments" else [], SILVER_SCHEMAS[t]) for t in TABLES}
    rows = eda.eda_appointments_by_weekday(silver).collect()
    assert [r["weekday"] for r in rows] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert [r["n"] for r in rows] == [2, 2, 2, 2, 2, 2, None]


def test_daily_window_ends_at_latest_date(spark):
    days = [dt.date(2024, 1, 15), dt.date(2024, 2, 1), dt.date(2024, 7, 15), dt.date(2030, 1, 1)]
    appts = [(i, 1, 1, d, "Scheduled") for i, d in enumerate(days)]
    silver = {t: spark.createDataFrame(appts if t == "appointments" else [], SILVER_SCHEMAS[t]) for t in TABLES}
    got = [r["day"] for r in eda.eda_daily_appointments(silver).collect()]
    assert got == [dt.date(2030, 1, 1)]
    appts = appts[:3]
    silver["appointments"] = spark.createDataFrame(appts, SILVER_SCHEMAS["appointments"])
    got = [r["day"] for r in eda.eda_daily_appointments(silver).collect()]
    assert got == [dt.date(2024, 2, 1), dt.date(2024, 7, 15)]


def test_analyses_without_their_column_are_skipped(spark):
    silver = {t: spark.createDataFrame([], SILVER_SCHEMAS[t]) for t in TABLES}
    assert eda.possible_analyses(silver) == eda.ANALYSES
    silver["billing"] = silver["billing"].withColumnRenamed("amount", "total_amount")
    assert "eda_billing_iqr" in eda.possible_analyses(silver)
    silver["billing"] = silver["billing"].drop("total_amount")
    assert set(eda.ANALYSES) - set(eda.possible_analyses(silver)) == {"eda_billing_iqr", "eda_billing_histogram", "eda_billing_boxplot"}
