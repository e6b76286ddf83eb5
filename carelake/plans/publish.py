"""Building and publishing the thirteen marts as one set.

Marts of a build go to a new folder ``gold/runs/<run>``; only after all of them
are written is a publication row appended to ``gold/_published``. Readers take
the newest publication, so they never see a partly written set, and a failed
build leaves the previous set visible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.plans.gold import MARTS, PAID_BY_DOCTOR_MONTH, build_mart, paid_by_doctor_month
from carelake.sources.storage import MissingLayer, Warehouse, literal_frame, read_if_exists, write_counted

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("run_path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("mart_count", T.IntegerType()),
    ]
)

BUILD_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def build_gold(
    spark: SparkSession,
    silver: Mapping[str, DataFrame],
    wh: Warehouse,
    run_id: str = "gold",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Write all marts to a fresh run folder, then publish them together.

    Returns one row per mart: table_name, rows.
    """
    run_path = wh.gold_run(f"{run_id}-{uuid.uuid4().hex[:12]}")
    # Revenue marts share one join of bills to appointments; it is stored
    # once per build (one row per doctor and month) and read by each of them.
    shared_path = f"{run_path}/_{PAID_BY_DOCTOR_MONTH}"
    paid_by_doctor_month(silver).write.mode("overwrite").parquet(shared_path)
    silver = {**silver, PAID_BY_DOCTOR_MONTH: spark.read.parquet(shared_path)}

    def write(name: str) -> tuple[str, int]:
        return name, write_counted(build_mart(name, silver, as_of), f"{run_path}/{name}")

    # The marts are independent jobs; a few run at once to keep executors busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(write, MARTS))
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    literal_frame(spark, [(run_path, run_id, stamp, len(MARTS))], PUBLISHED_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(wh.gold_published)
    return literal_frame(spark, counts, BUILD_SCHEMA)


def published_run(spark: SparkSession, wh: Warehouse) -> str | None:
    """Folder of the newest complete mart set, or ``None`` before the first build."""
    pubs = read_if_exists(spark, wh.gold_published, PUBLISHED_SCHEMA)
    if pubs is None:
        return None
    row = pubs.orderBy(F.desc("published_at"), F.desc("run_path")).select("run_path").first()
    return row["run_path"] if row else None


def read_gold(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The marts of the newest published set, by name; ``MissingLayer`` if none was published."""
    run_path = published_run(spark, wh)
    if run_path is None:
        raise MissingLayer(f"no marts are published in {wh.root}")
    return {name: spark.read.parquet(f"{run_path}/{name}") for name in MARTS}
