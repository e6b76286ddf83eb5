import datetime as dt

from carelake.plans.refresh import run_refresh
from carelake.plans.silver import read_audit, read_silver
from carelake.schemas import TABLES


def test_full_refresh_rerun_changes_nothing(spark, small_dir, warehouse):
    as_of = dt.date(2025, 1, 1)
    first = sorted(tuple(r) for r in run_refresh(spark, small_dir, warehouse, "all", as_of, "r1").collect())
    layers = {r[0] for r in first}
    assert layers == {"bronze", "silver", "audit", "gold"}
    assert len([r for r in first if r[0] == "gold"]) == 13
    silver_before = {t: sorted(read_silver(spark, warehouse, t).collect()) for t in TABLES}
    audit_before = sorted(r["id"] for r in read_audit(spark, warehouse).collect())
    again = sorted(tuple(r) for r in run_refresh(spark, small_dir, warehouse, "all", as_of, "r1").collect())
    assert again == first
    assert {t: sorted(read_silver(spark, warehouse, t).collect()) for t in TABLES} == silver_before
    assert sorted(r["id"] for r in read_audit(spark, warehouse).collect()) == audit_before
    gold_only = sorted(tuple(r) for r in run_refresh(spark, small_dir, warehouse, "gold", as_of, "r1").collect())
    assert gold_only == first
    bronze = {r[1]: r[2] for r in first if r[0] == "bronze"}
    raw_patients = spark.read.parquet(f"{small_dir}/patients.parquet").count()
    assert bronze["patients"] > raw_patients
