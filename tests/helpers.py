"""Builders of small raw tables for tests."""

import datetime as dt

from carelake.schemas import RAW_COLUMNS, raw_schema

EXTRACT = dt.datetime(2024, 1, 1, 2, 0, 0)


def raw_frame(spark, table, rows, extracted_at=EXTRACT, src_file=None):
    """Raw table from tuples of source values; lineage is filled in by position."""
    src_file = src_file or f"site0/{table}/2024-01-01.csv"
    data = []
    for i, r in enumerate(rows, start=1):
        if isinstance(r, dict):
            vals = tuple(r.get(c) for c in RAW_COLUMNS[table])
            line = r.get("_line", i)
            ts = r.get("_at", extracted_at)
            f = r.get("_file", src_file)
        else:
            vals, line, ts, f = tuple(r), i, extracted_at, src_file
        data.append(vals + (f, line, ts))
    return spark.createDataFrame(data, raw_schema(table))


def empty_raw(spark, table):
    return spark.createDataFrame([], raw_schema(table))
