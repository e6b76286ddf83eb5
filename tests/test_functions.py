import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.functions import (
    capitalize,
    completed_years,
    completion_rate,
    lenient_int,
    missing_to_null,
    normalize_gender,
    parse_amount,
    parse_date,
    strict_int,
    strip_text,
    trailing_months_start,
    age_group,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_int(spark):
    assert one_col(spark, ["007", " 7 ", "7.0", None, "-12", "+3", "1_000", "12345678901234567890"], strict_int) == [
        7, 7, None, None, -12, 3, None, None,
    ]


def test_lenient_int(spark):
    vals = ["000123", "46601.9", "1e3", "-0.5", "inf", "1d", "12345.0", "RX-1", " 42 ", ".5", None, "NaN"]
    assert one_col(spark, vals, lenient_int) == [123, 46601, 1000, 0, None, None, 12345, None, 42, 0, None, None]


def test_missing_tokens_case_sensitive(spark):
    vals = ["", "NULL", "null", "Null", " nan", "nan", "N/A", "x", None]
    assert one_col(spark, vals, missing_to_null) == [None, None, None, "Null", " nan", None, None, "x", None]


def test_strip_handles_tabs_and_newlines(spark):
    assert one_col(spark, ["\t a b \n", " x "], strip_text) == ["a b", "x"]


def test_gender(spark):
    assert one_col(spark, [" MALE ", "f", "x", None, "Female", "M"], normalize_gender) == ["M", "F", "Other", "Other", "F", "M"]


def test_capitalize_does_not_trim(spark):
    assert one_col(spark, ["COMPLETED", " Completed", "no show", None, ""], capitalize) == [
        "Completed", " completed", "No show", None, "",
    ]


def test_parse_date_formats(spark):
    vals = [
        "03/04/2024", "13/04/2024", "2024-02-30", "2024-01-05 00:00:00", "2024-01-05T10:11:12",
        "2024/1/5", "20240105", "5 Jan 2024", "Jan 5, 2024", "2024-01-05 junk", "TBD", " 2024-01-05 ", "04-03-2024",
    ]
    got = one_col(spark, vals, parse_date)
    d = dt.date
    assert got == [
        d(2024, 3, 4), d(2024, 4, 13), None, d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5),
        d(2024, 1, 5), d(2024, 1, 5), None, None, d(2024, 1, 5), d(2024, 4, 3),
    ]


def test_parse_amount(spark):
    vals = ["0", "2.675", "-0.001", " 1234.50 ", "$12", "1,234.5", "1e3", "inf", "-0.00", "99999999.995", "2.6749999", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    num, neg, amt = parse_amount(F.col("v"))
    rows = df.select(num.alias("n"), neg.alias("neg"), amt.alias("a")).collect()
    assert [r["n"] for r in rows] == [True, True, True, True, False, False, True, False, True, True, True, False]
    assert [r["neg"] for r in rows][:3] == [False, False, True]
    assert rows[8]["neg"] is False
    assert rows[0]["a"] == Decimal("0.00")
    assert rows[1]["a"] == Decimal("2.68")
    assert rows[3]["a"] == Decimal("1234.50")
    assert rows[6]["a"] == Decimal("1000.00")
    assert rows[9]["a"] == Decimal("100000000.00")
    assert rows[10]["a"] == Decimal("2.67")


def test_completed_years_leap_day(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2018, 2, 28)), (dt.date(2000, 2, 29), dt.date(2018, 3, 1))], "b date, a date"
    )
    assert [r[0] for r in df.select(completed_years(F.col("b"), F.col("a"))).collect()] == [17, 18]


def test_age_groups(spark):
    ages = [17, 18, 35, 36, 50, 51, 65, 66, 0]
    assert one_col(spark, ages, age_group, "int") == ["0-17", "18-35", "18-35", "36-50", "36-50", "51-65", "51-65", "65+", "0-17"]


def test_completion_rate_half_up(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (0, 0), (10, 10), (None, 5)], "c long, t long")
    got = [r[0] for r in df.select(completion_rate(F.col("c"), F.col("t"))).collect()]
    assert got == [Decimal("3.13"), Decimal("14.38"), None, Decimal("100.00"), None]


def test_trailing_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 15),), (dt.date(2024, 7, 1),)], "d date")
    got = [r[0] for r in df.select(trailing_months_start(F.col("d"), 6)).collect()]
    assert got == [dt.date(2024, 2, 1), dt.date(2024, 1, 1)]
