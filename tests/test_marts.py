import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.plans import gold, reconcile
from carelake.plans.approx import approx_billing_quantiles, approx_distinct_patients_per_doctor, approx_top_medicines
from carelake.plans.export import export_cells, fingerprint, gold_export, table_fingerprints
from carelake.plans.publish import build_gold, read_gold
from carelake.schemas import SILVER_SCHEMAS, TABLES


def silver_of(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), SILVER_SCHEMAS[t]) for t in TABLES}


def test_empty_silver(spark):
    s = silver_of(spark)
    assert gold.total_revenue(s).first()["total_revenue"] is None
    assert tuple(gold.appointments_summary(s).first()) == (0, None, None)
    assert tuple(gold.dashboard_summary(s).first()) == (0, 0, 0, 0, None, Decimal("0.00"), Decimal("0.00"))
    assert gold.revenue_by_department(s).count() == 0


def test_doctor_performance_ties_and_lonely_doctor(spark):
    d = [(1, "A", "Cardio", 1, None, None), (2, "B", "Cardio", 1, None, None), (3, "C", "Cardio", 1, None, None), (4, "D", "Derm", 1, None, None)]
    p = [(i, f"P{i}", "M", dt.date(1990, 1, 1), None, None) for i in range(1, 4)]
    a = [(10 + i, 1, doc, dt.date(2024, 1, 1), "Completed") for i, doc in enumerate([1, 2, 3])]
    s = silver_of(spark, doctors=d, patients=p, appointments=a)
    rows = sorted((r["department"], r["doctor_id"], r["patient_count"]) for r in gold.doctor_performance(s).collect())
    assert rows == [("Cardio", 1, 1), ("Cardio", 2, 1), ("Derm", 4, 0)]


def test_patient_insights_bands(spark):
    as_of = dt.date(2025, 1, 1)
    ages = [17, 18, 35, 36, 50, 51, 65, 66]
    p = [(i, "x", "M", dt.date(2025 - a, 1, 1), None, None) for i, a in enumerate(ages)]
    rows = {r["age_group"]: r["patient_count"] for r in gold.patient_insights(silver_of(spark, patients=p), as_of).collect()}
    assert rows == {"0-17": 1, "18-35": 2, "36-50": 2, "51-65": 2, "65+": 1}


def _demo(spark):
    d = [(1, "A", "Cardio", 1, None, None), (2, "B", "Derm", 1, None, None)]
    p = [(1, "P1", "M", dt.date(1990, 1, 1), None, None), (2, "P2", "F", dt.date(1980, 1, 1), None, None)]
    a = [(10, 1, 1, dt.date(2024, 1, 5), "Completed"), (11, 2, 2, dt.date(2024, 2, 5), "Scheduled")]
    b = [(100, 1, 10, Decimal("10.50"), "Paid", "Cash"), (101, 2, 11, Decimal("5.25"), "Pending", None), (102, 2, 10, Decimal("1.00"), "Paid", None)]
    return silver_of(spark, doctors=d, patients=p, appointments=a, billing=b)


def test_reconcile_passes_and_catches_tampering(spark, warehouse):
    s = _demo(spark)
    build_gold(spark, s, warehouse, "g1")
    g = read_gold(spark, warehouse)
    assert all(r["passed"] for r in reconcile.reconcile_report(s, g).collect())
    tampered = dict(g)
    tampered["revenue_by_department"] = g["revenue_by_department"].withColumn(
        "total_revenue", F.when(F.col("department") == "Cardio", F.lit(Decimal("1.00"))).otherwise(F.col("total_revenue"))
    )
    tampered["total_patients"] = g["total_patients"].withColumn("total_patients", F.lit(99).cast("long"))
    res = {(r["check"], r["key"]): r for r in reconcile.reconcile_report(s, tampered).collect()}
    assert not res[("department", "Cardio")]["passed"]
    assert not res[("patients", None)]["passed"] and res[("patients", None)]["difference"] == Decimal("97.00")
    dropped = dict(g)
    dropped["revenue_by_department"] = g["revenue_by_department"].where(F.col("department") != "Cardio")
    res = {(r["check"], r["key"]): r for r in reconcile.reconcile_department(s, dropped).collect()}
    assert res[("department", "Cardio")]["gold_value"] is None and not res[("department", "Cardio")]["passed"]


def test_gold_publication_is_atomic(spark, warehouse):
    s = _demo(spark)
    build_gold(spark, s, warehouse, "g1")
    first = read_gold(spark, warehouse)["total_revenue"].first()["total_revenue"]
    assert first == Decimal("11.50")
    broken = dict(s)
    broken["billing"] = None
    try:
        build_gold(spark, broken, warehouse, "g2")
    except Exception:
        pass
    assert read_gold(spark, warehouse)["total_revenue"].first()["total_revenue"] == first


def test_export_round_trip(spark, warehouse, tmp_path):
    s = _demo(spark)
    build_gold(spark, s, warehouse, "g1")
    g = read_gold(spark, warehouse)
    out = str(tmp_path / "export")
    res = {r["table_name"]: r for r in gold_export(spark, g, out).collect()}
    fps = {r["table_name"]: r for r in table_fingerprints(g).collect()}
    assert {k: (v["rows"], v["fingerprint"]) for k, v in res.items()} == {k: (v["rows"], v["fingerprint"]) for k, v in fps.items()}
    back = spark.read.option("header", True).csv(f"{out}/revenue_monthly")
    assert [tuple(r) for r in back.collect()] == [("2024-01-01", "11.50")]
    meta = spark.read.option("header", True).csv(f"{out}/_meta_refresh").first()
    assert meta["table_count"] == "13" and len(meta["last_export_utc"]) == 19
    shuffled = g["revenue_by_payment_method"].orderBy(F.rand(7))
    assert fingerprint(export_cells(shuffled)).first() == fingerprint(export_cells(g["revenue_by_payment_method"])).first()


def test_approximations_within_bounds(spark):
    import random

    rng = random.Random(11)
    meds = ["Hot"] * 300 + [f"M{i % 40}" for i in range(700)] + ["Rare"] * 5
    rx = [(i, 1, m, None, None) for i, m in enumerate(meds)]
    b = [(i, 1, 1, Decimal(str(round(rng.uniform(0, 1000), 2))), "Paid", None) for i in range(2000)]
    a = [(i, i % 50, 1 if i % 3 else 2, dt.date(2024, 1, 1), "Completed") for i in range(3000)]
    s = silver_of(spark, prescriptions=rx, billing=b, appointments=a)
    top = {r["medicine_name"]: r["estimated_count"] for r in approx_top_medicines(s).collect()}
    n = len(meds)
    for m in set(meds):
        true = meds.count(m)
        if true >= 0.01 * n:
            assert abs(top[m] - true) <= 0.001 * n
        if true < 0.009 * n:
            assert m not in top
    amounts = sorted(float(x[3]) for x in b)
    q = approx_billing_quantiles(s).first()
    for p, v in zip((0.25, 0.5, 0.75, 0.95, 0.99), q):
        lo = amounts.index(v) + 1
        hi = len(amounts) - amounts[::-1].index(v)
        assert lo - 0.01 * len(amounts) <= p * len(amounts) <= hi + 0.01 * len(amounts)
    est = {r["doctor_id"]: r["estimated_patients"] for r in approx_distinct_patients_per_doctor(s).collect()}
    exact = {}
    for _, pid, doc, _, _ in a:
        exact.setdefault(doc, set()).add(pid)
    for doc, pids in exact.items():
        assert abs(est[doc] - len(pids)) <= 0.05 * len(pids)
