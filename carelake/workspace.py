"""Stored layers that jobs share.

The job functions take ``(spark, data_dir)``. The first one that needs silver
(or the marts) builds it into a new warehouse and lists it in a catalogue with a
fingerprint of its input. Later jobs find it there, also those of other
applications if ``spark.checkpoint.dir`` names a folder that outlives them;
input that has changed since is cleaned anew.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.corrections import correct_silver
from carelake.plans.publish import build_gold, published_run, read_gold
from carelake.plans.silver import COUNTS_SCHEMA, as_of_date, build_silver, read_silver
from carelake.schemas import TABLES
from carelake.sources.catalogue import Catalogue, durable_dir, fingerprint
from carelake.sources.raw import read_raw
from carelake.sources.storage import Warehouse, read_layer

_LOCK = threading.RLock()
_NAMED: dict[tuple, Warehouse] = {}

DEFAULT_RUN_ID = "load"


def _input_mark(spark: SparkSession, data_dir: str, as_of: dt.date | str | None) -> str:
    return fingerprint(spark, data_dir, TABLES, as_of_date(as_of).isoformat())


def load_silver(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> Warehouse:
    """Clean ``data_dir``'s raw tables into a new warehouse, which later jobs then find."""
    mark = _input_mark(spark, data_dir, as_of)
    wh = Warehouse(f"{durable_dir(spark)}/layers-{uuid.uuid4().hex[:12]}")
    counts = build_silver(spark, read_raw(spark, data_dir), wh, as_of, DEFAULT_RUN_ID)
    counts.coalesce(1).write.parquet(wh.path("load_counts"))
    Catalogue(durable_dir(spark)).add(spark, "silver", mark, wh.root)
    return wh


def silver_warehouse(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> Warehouse:
    """Warehouse holding silver (and the reject audit) built from ``data_dir``'s raw tables as they are now."""
    with _LOCK:
        root = Catalogue(durable_dir(spark)).find(spark, "silver", _input_mark(spark, data_dir, as_of))
        return Warehouse(root) if root else load_silver(spark, data_dir, as_of)


def silver_load_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per-table counts (checked, valid, rejected, stored) of the load that built the silver of ``wh``."""
    return read_layer(spark, wh.path("load_counts"), COUNTS_SCHEMA)


def silver_tables(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """Stored silver tables by name."""
    wh = silver_warehouse(spark, data_dir, as_of)
    return {t: read_silver(spark, wh, t) for t in TABLES}


def corrected_warehouse(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> Warehouse:
    """Warehouse holding the last valid version of every silver row, and the marts over them."""
    first = silver_warehouse(spark, data_dir, as_of)
    with _LOCK:
        catalogue, mark = Catalogue(durable_dir(spark)), _input_mark(spark, data_dir, as_of)
        root = catalogue.find(spark, "corrected", mark)
        if root:
            return Warehouse(root)
        wh = Warehouse(f"{durable_dir(spark)}/corrected-{uuid.uuid4().hex[:12]}")
        checked = {t: spark.read.parquet(first.staging(DEFAULT_RUN_ID, t)) for t in TABLES}
        correct_silver(spark, {t: read_silver(spark, first, t) for t in TABLES}, checked, wh, as_of)
        catalogue.add(spark, "corrected", mark, wh.root)
        return wh


def gold_warehouse(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> Warehouse:
    """Warehouse whose newest published mart set was built from this silver."""
    wh = silver_warehouse(spark, data_dir, as_of)
    with _LOCK:
        if published_run(spark, wh) is None:
            build_gold(spark, {t: read_silver(spark, wh, t) for t in TABLES}, wh, "gold", as_of)
    return wh


def gold_tables(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """Stored marts of the newest published set, by name."""
    return read_gold(spark, gold_warehouse(spark, data_dir, as_of))


def named_warehouse(spark: SparkSession, data_dir: str, name: str, store: str | None = None) -> Warehouse:
    """The warehouse at ``store``; without one, this application's own for ``name`` and ``data_dir``."""
    if store is not None:
        return Warehouse(store)
    folder = data_dir if ":" in data_dir else os.path.abspath(data_dir)
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), name)
    with _LOCK:
        if key not in _NAMED:
            _NAMED[key] = Warehouse.fresh(spark, name)
        return _NAMED[key]
