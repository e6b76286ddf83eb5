import datetime as dt

from pyspark.sql import functions as F
from carelake.plans.silver import AUDIT_SCHEMA, read_audit
from carelake.sources.landed import parse_landed


def test_long_field_is_read(spark):
    """A made-up file with one field of 200,000 characters."""
    landed = spark.createDataFrame([("a.csv", "patients", dt.datetime(2025, 1, 6), "x,y\n1," + "z" * 200_000)], "path string, tab string, landed_at timestamp, content string")
    assert parse_landed(landed).select(F.length(F.col("fields")[1])).first()[0] == 200_000


def test_run_ids_of_rejects_stay_text(spark, warehouse):
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields])
    for run in ("2024-01-15", "007"):
        row.withColumns({"run_id": F.lit(run), "table_name": F.lit("patients")}).write.mode("append").partitionBy("table_name", "run_id").parquet(warehouse.audit)
    assert sorted(r["run_id"] for r in read_audit(spark, warehouse).collect()) == ["007", "2024-01-15"]
