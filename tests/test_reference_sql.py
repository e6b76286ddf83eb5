"""Every job that has reference SQL returns exactly the rows DuckDB computes from the raw tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from carelake import jobs
from carelake.plans.reference_sql import REFERENCE_SQL

VIEWS = ("patients", "doctors", "appointments", "prescriptions", "billing", "landed_files")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    folder = os.path.join(data_root, "sf0.001")
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    expected = duck.execute(REFERENCE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, small_dir).collect()
    assert _rows(got) == _rows(expected)
