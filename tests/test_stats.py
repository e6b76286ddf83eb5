import math
import random

import numpy as np
import pytest

from carelake.operators import stats
from carelake.operators.expand import number_copies
from carelake.operators.stats import box_summary, exact_quantiles, histogram, ranked_values


def _values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x double")


@pytest.mark.parametrize("buckets_forced", [False, True])
def test_exact_quantiles_match_numpy(spark, monkeypatch, buckets_forced):
    if buckets_forced:
        monkeypatch.setattr(stats, "_VALUES_PER_BUCKET", 7)
    rng = random.Random(3)
    xs = [round(rng.lognormvariate(5, 1.5), 2) for _ in range(500)] + [42.0] * 120 + [0.0] * 3
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    n, got = exact_quantiles(_values(spark, xs), "x", probs)
    assert n == len(xs)
    assert got == pytest.approx(list(np.quantile(np.array(xs), probs)), rel=1e-12)


def test_ranked_values_ties(spark, monkeypatch):
    monkeypatch.setattr(stats, "_VALUES_PER_BUCKET", 2)
    xs = [5.0, 1.0, 5.0, 3.0, 5.0, 2.0, 9.0]
    got = ranked_values(_values(spark, xs), "x", list(range(len(xs))))
    assert [got[i] for i in range(len(xs))] == sorted(xs)


def test_iqr_fixture_and_box(spark):
    n, (q1, q3) = exact_quantiles(_values(spark, [1.0, 2.0, 3.0, 100.0]), "x", [0.25, 0.75])
    assert (n, q1, q3) == (4, 1.75, 27.25)
    box = box_summary(_values(spark, [1.0, 2.0, 3.0, 100.0]), "x").first()
    assert box["upper_whisker"] == 3.0 and box["high_outliers"] == 1 and box["low_outliers"] == 0


def test_box_summary_empty(spark):
    row = box_summary(spark.createDataFrame([], "x double"), "x").first()
    assert row["n"] == 0 and row["q1"] is None and row["low_outliers"] == 0 and row["high_outliers"] == 0


def test_histogram_matches_brute_force(spark):
    rng = random.Random(5)
    xs = [rng.uniform(-50, 950) for _ in range(400)] + [950.0]
    rows = histogram(_values(spark, xs), "x", 40).collect()
    lo, hi = min(xs), max(xs)
    w = (hi - lo) / 40
    expected = [0] * 40
    for x in xs:
        expected[min(int(math.floor((x - lo) / w)) + 1, 40) - 1] += 1
    assert [r["bin"] for r in rows] == list(range(1, 41))
    assert [r["n"] for r in rows] == expected
    assert rows[0]["lower"] == lo and rows[-1]["upper"] == pytest.approx(hi)


def test_histogram_constant_and_empty(spark):
    rows = histogram(_values(spark, [1.0, 1.0, 1.0]), "x", 10).collect()
    assert [r["n"] for r in rows] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]
    assert rows[0]["lower"] == 0.5 and rows[-1]["upper"] == pytest.approx(1.5)
    assert histogram(spark.createDataFrame([], "x double"), "x", 10).count() == 0


def test_number_copies_spreads_large_groups(spark):
    df = spark.createDataFrame([("a", 1)] * 25 + [("b", 2)] * 3, "k string, v int")
    out = number_copies(df, ["k"], chunk=4).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["k"], []).append(r["copy_no"])
    assert sorted(by_key["a"]) == list(range(1, 26))
    assert sorted(by_key["b"]) == [1, 2, 3]
    assert all(r["v"] == (1 if r["k"] == "a" else 2) for r in out)


def test_value_counts(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), (None,)], "s string")
    assert [tuple(r) for r in stats.value_counts(df, "s").collect()] == [("x", 2), ("y", 1)]
