"""Physical plans keep the shape that scales: no Python in the hot path, pruned scans, partial limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators.validate import mark_parent
from carelake.plans import gold
from carelake.plans.silver import annotate, build_silver, clean_all, read_silver
from carelake.schemas import KEYS, RAW_COLUMNS, TABLES
from carelake.sources.raw import read_raw
from tests.helpers import empty_raw, raw_frame

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    from carelake.sources.storage import Warehouse

    wh = Warehouse(str(tmp_path_factory.mktemp("plans-wh")))
    build_silver(spark, read_raw(spark, small_dir), wh, dt.date(2025, 1, 1), "p")
    return {t: read_silver(spark, wh, t) for t in TABLES}


def test_cleaners_stay_in_the_jvm(spark, small_dir):
    annotated = clean_all(read_raw(spark, small_dir), dt.date(2025, 1, 1))
    for t, df in annotated.items():
        df.collect()
        text = plan(df)
        assert "isFinalPlan=true" in text or "AdaptiveSparkPlan" not in text, t
        assert not any(n in text for n in PYTHON_NODES), t
        assert "WholeStageCodegen" in text or "*(" in text, t


def test_marts_have_no_python_and_no_global_window(stored):
    for name in gold.MARTS:
        text = plan(gold.build_mart(name, stored, dt.date(2025, 1, 1)))
        assert not any(n in text for n in PYTHON_NODES), name
        for line in text.splitlines():
            if "Window [" in line:
                assert "partitionBy" not in line or "department" in line


def test_paid_filter_and_columns_reach_the_scan(stored):
    text = plan(gold.total_revenue(stored))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "payment_status" in scan and "EqualTo(payment_status,Paid)" in scan
    assert "ReadSchema: struct<amount:decimal(10,2),payment_status:string>" in scan


def test_top_n_is_limited_before_the_shuffle(stored):
    text = plan(gold.doctor_performance(stored))
    assert "WindowGroupLimit" in text


def test_rows_without_parent_key_spread_in_shuffled_joins(spark):
    from carelake.operators.validate import mark_parent

    child = spark.createDataFrame([(i if i % 3 else None, "f", i) for i in range(300)], "k long, src_file string, src_line long")
    parent = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "k long")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = mark_parent(child, "k", parent, "k", "ok")
        text = plan(out)
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    exchanges = [line for line in text.splitlines() if "hashpartitioning(k#" in line]
    assert exchanges and all("_salt_ok" in line for line in exchanges)
    assert sum(r["ok"] for r in rows) == 100


def test_shuffled_parent_joins_move_raw_values_once(spark):
    parents = {p: spark.range(9).select(F.col("id").alias(KEYS[p])) for p in ("patients", "doctors", "appointments")}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for t in ("appointments", "prescriptions", "billing"):
            text = plan(annotate(t, empty_raw(spark, t).repartition(2), parents))
            assert 0 < text.index(" AS raw#") < text.index("SortMergeJoin"), t
            assert text.count(" AS raw#") == 1, t
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_raw_values_keep_their_text_through_parent_joins(spark):
    odd = ["1", "01", "+1", " 1", "1.0", "x", None, "-0"]
    ids = spark.range(2).select(F.col("id").alias("appointment_id"), F.col("id").alias("patient_id"), F.col("id").alias("doctor_id"))
    parents = {p: ids for p in ("patients", "doctors", "appointments")}
    last = {"appointments": ["2024-01-05", "2024-1-5", "1/5/2024", "x", None, "20240105", " 2024-01-05", "2024-02-30"],
            "prescriptions": ["3", "3.0", "3.7", "x", None, "1e1", "-1", " 3"],
            "billing": ["5.00", "5", "5.001", "x", None, "1e1", "-1", "99999999999.00"]}
    column = {"appointments": "appointment_date", "prescriptions": "duration_days", "billing": "amount"}
    for t, values in last.items():
        rows = [{c: v for c in RAW_COLUMNS[t] if c.endswith("_id")} | {column[t]: w} for v, w in zip(odd, values)]
        got = annotate(t, raw_frame(spark, t, rows), parents).orderBy("src_line").select("raw.*").collect()
        assert [r.asDict() for r in got] == [{c: row.get(c) for c in RAW_COLUMNS[t]} for row in rows], t


def test_parent_keys_are_shuffled_once(spark, tmp_path):
    """Finding the distinct parent keys and joining them needs one shuffle of each side."""
    spark.range(50).withColumn("_run", F.current_timestamp()).write.parquet(str(tmp_path / "parents"))
    parents = spark.read.parquet(str(tmp_path / "parents"))
    children = spark.range(90).select(F.when(F.col("id") > 5, F.col("id") + 20).alias("parent"), F.col("id").alias("src_line"), F.current_timestamp().alias("extracted_at"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for keys in (parents.select("id"), parents):
            marked = mark_parent(children, "parent", keys, "id", "ok")
            assert plan(marked).count("Exchange hashpartitioning") == 2
            assert marked.count() == 90 and marked.where("ok").count() == 24
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
