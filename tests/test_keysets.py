"""Packed key sets answer like the keys themselves, and children are not moved to be checked."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators.keysets import KeySet
from carelake.operators.validate import STORED_RUN, mark_parent
from carelake.plans import corrections, silver, withdrawal
from carelake.plans.changes import table_changes

KEYS = [0, 1, 63, 64, 65, 127, -1, -64, -65, 2**40, 2**63 - 1, -(2**63), None]
RUNS = [dt.datetime(2024, 1, day) for day in range(1, 12)]


def test_marks_equal_those_of_plain_keys(spark, tmp_path):
    stored = spark.createDataFrame([(k, RUNS[(i * 7 + j * 3) % 9]) for i, k in enumerate(KEYS) for j in range(2)], f"k long, {STORED_RUN} timestamp")
    asked = [*KEYS, 2, 62, 66, 128, -2, 2**40 + 1, 2**40 + 64]
    children = spark.createDataFrame([(k, "f", i, run) for i, k in enumerate(asked) for run in RUNS], "parent long, src_file string, src_line long, extracted_at timestamp")
    for name, keys in (("keys", stored.select("k")), ("runs", stored)):
        packed = silver.parent_keys(keys, "k", str(tmp_path / name))
        assert isinstance(packed, KeySet)
        got, want = (mark_parent(children, "parent", p, "k", "ok") for p in (packed, keys))
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        assert 0 < got.where("ok").count() < got.count()


def test_children_stay_where_they_are(spark, tmp_path):
    children = spark.range(90).select(F.col("id").alias("parent"), F.col("id").alias("src_line"), F.current_timestamp().alias("extracted_at"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = mark_parent(children, "parent", silver.parent_keys(spark.range(50), "id", str(tmp_path / "keys")), "id", "ok")
        assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
        assert marked.where("ok").count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_keys_that_pack_badly_are_joined_as_they_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(silver, "MAX_WORDS", 10)
    stored = spark.range(0, 10_000, 1000)
    assert silver.parent_keys(stored, "id", str(tmp_path / "keys")) is stored


def test_only_rows_with_repeated_keys_are_moved(spark, tmp_path):
    rows = [(k, "m", run, f"f{n}", n, "late" if n == 1 else None) for k in range(200) for n, run in enumerate(RUNS[: 3 if k % 50 == 0 else 1])]
    rows += [(k, "first", RUNS[0], "e", 0, None) for k in range(0, 200, 100)]
    staged = spark.createDataFrame(rows, "doctor_id long, name string, extracted_at timestamp, src_file string, src_line long, reason string")
    got = silver.first_rows(staged, "doctors", ("doctor_id", "name"), str(tmp_path / "keys"))
    assert {tuple(r) for r in got.collect()} == {(k, "first" if k % 100 == 0 else "m") for k in range(200)} and got.count() == 200
    moved = spark.read.parquet(str(tmp_path / "keys")).select(F.sum(F.bit_count("_bits"))).first()[0]
    assert moved == 4


@pytest.fixture
def joins_shuffled(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_rows_stay_where_they_are(spark, tmp_path, joins_shuffled):
    rows, stored = spark.range(90), spark.range(0, 200, 2)
    new = silver.absent_rows(rows, stored, "id", str(tmp_path / "keys"))
    assert "Exchange hashpartitioning" not in plan_of(new)
    assert sorted(r.id for r in new.collect()) == list(range(1, 90, 2))
    assert silver.absent_rows(rows, stored.limit(0), "id", str(tmp_path / "none")).count() == 90


def test_last_versions_are_found_where_they_are(spark, tmp_path, joins_shuffled):
    columns = "doctor_id long, name string, specialization string, years_experience long, department string, availability_status string"
    stored = spark.createDataFrame([(k, "first", "ENT", 1, None, None) for k in range(60)], columns)
    # Keys from 50 on have no valid version, those from 60 on are not stored.
    versions = [
        (k, f"v{n}", None if n == 2 else "ENT", n, None, None, RUNS[n], "f", n, "bad" if n == 3 or 50 <= k < 60 else None)
        for k in range(70) for n in range(1 + k % 4)
    ]
    checked = spark.createDataFrame(versions, f"{columns}, extracted_at timestamp, src_file string, src_line long, reason string")
    got = corrections.last_versions_in_place(stored, checked, "doctors", str(tmp_path / "doctors"))
    assert "SortMergeJoin" not in plan_of(got)
    want = corrections.last_versions(stored, checked, "doctors")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_only_rows_near_a_difference_are_compared(spark, tmp_path):
    # Row 100 has its value in the other column, row 200 is gone, row 900 is new.
    row = lambda k: (k, None, "x") if k % 2 else (k, "x", None)
    before = spark.createDataFrame([row(k) for k in range(800)], "k long, a string, b string")
    after = spark.createDataFrame([(100, None, "x") if k == 100 else row(k) for k in [*range(800), 900] if k != 200], before.schema)
    got = withdrawal.silver_changes(before, after, "k", str(tmp_path / "keys"))
    assert tuple(got.first()) == tuple(table_changes(before, after, ("k",)).first()) == (800, 800, 1, 1, 1)
    assert spark.read.parquet(str(tmp_path / "keys")).select(F.sum(F.bit_count("_bits"))).first()[0] == 3
    same = withdrawal.silver_changes(before, before, "k", str(tmp_path / "same"))
    assert tuple(same.first()) == (800, 800, 0, 0, 0)
