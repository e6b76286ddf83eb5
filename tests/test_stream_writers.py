"""The streaming batch writers are idempotent: replays and re-offered files change nothing."""

import datetime as dt
from carelake.streaming.bronze_stream import LANDED_FILE_SCHEMA, bronze_batch_writer, ingest_log

T1 = dt.datetime(2025, 1, 6, 2)
T2 = dt.datetime(2025, 1, 13, 2)

# Made-up landed files for the test.
FILE_A = ("landing/s/c/2025-01-06/patients.csv", "patients", T1, "patient_id,name,gender,dob,city,contact_no\n1,A,M,1990-01-01,,\n")
FILE_B = ("landing/s/c/2025-01-13/patients.csv", "patients", T2, "patient_id,name,gender,dob,city,contact_no\n2,B,F,1991-01-01,,\n3,C,F,1992-01-01,,\n")


def test_bronze_writer_appends_each_file_once(spark, warehouse):
    write = bronze_batch_writer(warehouse)
    batch1 = spark.createDataFrame([FILE_A], LANDED_FILE_SCHEMA)
    batch2 = spark.createDataFrame([FILE_A, FILE_B], LANDED_FILE_SCHEMA)
    write(batch1, 0)
    write(batch1, 0)
    write(batch2, 1)
    write(batch2, 1)
    log = {r["file"]: r["rows"] for r in ingest_log(spark, warehouse).collect()}
    assert log == {FILE_A[0]: 1, FILE_B[0]: 2}
    rows = spark.read.parquet(warehouse.path("bronze_stream", "landed")).where("tab = 'patients'")
    assert sorted(r["patient_id"] for r in rows.collect()) == ["1", "2", "3"]
