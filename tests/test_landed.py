import csv
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from carelake.plans.ingest import bronze_load, bronze_table, extract_tabs
from carelake.sources.landed import checksums, cells, empty_record_counts, parse_landed, tidy_columns

LANDED = dt.datetime(2025, 1, 6, 2)

# Made-up landed files for the tests: quoting, blank lines, empty records,
# padded headers, an empty trailing column, a header-only and an empty file.
FILES = [
    (
        "landing/s1/c1/2025-01-06/patients.csv",
        "patients",
        ' patient_id ,name,gender,dob,city,contact_no,\n'
        '1,"Doe, Jane", f ,2000-01-01,"Line1\nLine2",123,\n'
        "\n"
        ",,,,,,\n"
        '2,"Say ""hi""",M,NULL,,n/a,\n'
        "3,Bo\n",
    ),
    ("landing/s1/c1/2025-01-06/doctors.csv", "doctors", "doctor_id,name,specialization,years_experience,department,availability_status\n"),
    ("landing/s1/c1/2025-01-06/billing.csv", "billing", ""),
    ("landing/s1/c1/2025-01-06/appointments.csv", "appointments", "appointment_id,bogus\n5,x\n"),
]


def _landed(spark):
    return spark.createDataFrame([(p, t, LANDED, c) for p, t, c in FILES], "path string, tab string, landed_at timestamp, content string")


def test_parse_and_cells(spark):
    landed = _landed(spark)
    recs = parse_landed(landed)
    got = {(r["record_no"], r["column_no"]): r["value"] for r in cells(recs).where(F.col("path") == FILES[0][0]).collect()}
    assert got[(1, 2)] == "Doe, Jane"
    assert got[(1, 3)] == " f "
    assert got[(1, 5)] == "Line1\nLine2"
    assert got[(3, 2)] == 'Say "hi"'
    assert got[(3, 4)] is None and got[(3, 6)] is None
    assert got[(4, 3)] is None
    assert max(k[0] for k in got) == 4
    header = {r["column_no"]: r["column_name"] for r in cells(recs).where(F.col("path") == FILES[0][0]).collect()}
    assert header[1] == " patient_id " and header[7] == ""


def test_empty_record_counts(spark):
    landed = _landed(spark)
    rows = {r["path"]: r for r in empty_record_counts(landed, parse_landed(landed)).collect()}
    assert (rows[FILES[0][0]]["records"], rows[FILES[0][0]]["empty_records"], rows[FILES[0][0]]["kept"]) == (4, 1, 3)
    assert rows[FILES[1][0]]["records"] == 0
    assert (rows[FILES[2][0]]["records"], rows[FILES[2][0]]["kept"]) == (0, 0)


def test_tidy_columns(spark):
    landed = _landed(spark)
    cols = tidy_columns(parse_landed(landed)).where(F.col("path") == FILES[0][0]).orderBy("tidy_no").collect()
    assert [c["tidy_name"] for c in cols] == ["patient_id", "name", "gender", "dob", "city", "contact_no"]
    assert tidy_columns(parse_landed(landed)).where(F.col("path") == FILES[1][0]).count() == 0


def test_checksums(spark):
    import hashlib

    got = {r["path"]: (r["bytes"], r["md5"]) for r in checksums(_landed(spark)).collect()}
    for p, _, c in FILES:
        assert got[p] == (len(c.encode()), hashlib.md5(c.encode()).hexdigest())


def test_extract_round_trip(spark, tmp_path):
    out = str(tmp_path / "extract")
    rows = {r["source_path"]: r for r in extract_tabs(spark, _landed(spark), out).collect()}
    assert FILES[2][0] not in rows
    r = rows[FILES[0][0]]
    assert (r["rows"], r["columns"]) == (3, 6)
    local = r["path"][5:] if r["path"].startswith("file:") else r["path"]
    data = open(local, "rb").read()
    import hashlib

    assert hashlib.md5(data).hexdigest() == r["md5"]
    parsed = list(csv.reader(io.StringIO(data.decode(), newline="")))
    assert parsed[0] == ["patient_id", "name", "gender", "dob", "city", "contact_no"]
    assert parsed[1] == ["1", "Doe, Jane", " f ", "2000-01-01", "Line1\nLine2", "123"]
    assert parsed[2] == ["2", 'Say "hi"', "M", "", "", ""]
    assert parsed[3] == ["3", "Bo", "", "", "", ""]
    again = extract_tabs(spark, _landed(spark), out).count()
    assert again == len(rows)
    assert len([f for f in os.listdir(out) if f.startswith("file_key=")]) == 3


def test_bronze_load_manifest(spark, warehouse):
    m = {r["file"]: r for r in bronze_load(spark, _landed(spark), warehouse).collect()}
    folder = "landing/s1/c1/2025-01-06"
    assert m[f"{folder}/patients.csv"]["rows"] == 3 and m[f"{folder}/patients.csv"]["status"] == "loaded"
    assert m[f"{folder}/doctors.csv"]["rows"] == 0 and m[f"{folder}/doctors.csv"]["status"] == "loaded"
    assert m[f"{folder}/billing.csv"]["status"] == "loaded" and m[f"{folder}/billing.csv"]["checksum"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert m[f"{folder}/appointments.csv"]["status"] == "failed"
    assert m[f"{folder}/prescriptions.csv"]["status"] == "missing_file"
    assert m[f"{folder}/prescriptions.csv"]["checksum"] is None
    pats = bronze_table(spark, None, warehouse, "patients").orderBy("src_line").collect()
    assert [p["patient_id"] for p in pats] == ["1", "2", "3"]
    assert pats[0]["src_file"] == FILES[0][0] and pats[0]["extracted_at"] == LANDED
    assert pats[1]["dob"] is None and pats[2]["gender"] is None


def test_unnamed_headers_get_positions(spark):
    # Made-up landed file: unnamed columns that hold data are kept and named by position.
    content = "a,,nan,None,   , b ,empty\n1,2,3,4,5,6,\n"
    landed = spark.createDataFrame(
        [("landing/x/y/2025-01-06/patients.csv", "patients", LANDED, content)],
        "path string, tab string, landed_at timestamp, content string",
    )
    cols = tidy_columns(parse_landed(landed)).orderBy("tidy_no").collect()
    assert [(c["column_no"], c["tidy_name"]) for c in cols] == [
        (1, "a"), (2, "col_1"), (3, "col_2"), (4, "col_3"), (5, ""), (6, "b"),
    ]
