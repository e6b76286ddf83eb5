"""Landed CSV files: parsing, tidying, checksums.

``landed_files`` holds one row per landed file (path, tab, landed_at and the
whole CSV text as ``content``). Splitting a file's text into records must
respect quoted fields that hold commas, quotes and line breaks, so texts are
parsed by Python's ``csv`` module inside ``mapInPandas``. A long file is first
cut where records start (``carelake.sources.records``), so that many tasks
parse it. Everything after that is native Spark.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carelake.functions.parsing import MISSING_TOKENS, strip_text
from carelake.sources.records import cut_at_records

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("tab", T.StringType()),
        T.StructField("landed_us", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

# Records per Arrow batch handed back to Spark.
_OUT_BATCH = 10_000


def parse_landed(landed: DataFrame, piece: int = 8 << 20) -> DataFrame:
    """Records of every landed file, with its header.

    Columns: path, tab, landed_at, record_no (1-based among data records; 0
    marks a header-only file), header (array of header texts as written) and
    fields (array of raw field texts). The first non-blank record is the
    header; lines with no characters are skipped; an empty file yields
    nothing. Files of more than ``piece`` bytes are parsed by several tasks,
    with the same result; their paths must be unique.
    """
    cols = [f.name for f in RECORD_SCHEMA.fields]
    out_batch = _OUT_BATCH

    # Defined here so that it is shipped to the Python workers by value.
    def split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)  # the csv module refuses fields over 131,072 characters otherwise
        for pdf in batches:
            buf: list[tuple] = []
            for path, tab, landed_us, content, header, n, whole in pdf.itertuples(index=False, name=None):
                if not content:
                    continue
                for rec in csv.reader(io.StringIO(content, newline="")):
                    if not rec:
                        continue
                    if header is None:
                        header = rec
                        continue
                    n += 1
                    buf.append((path, tab, landed_us, n, header, rec))
                    if len(buf) >= out_batch:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
                if whole and header is not None and n == 0:
                    buf.append((path, tab, landed_us, 0, header, None))
            if buf:
                yield pd.DataFrame(buf, columns=cols)

    src = landed.select("path", "tab", F.unix_micros("landed_at").alias("landed_us"), "content")
    is_long = F.octet_length("content") > piece
    short = src.where(~is_long).select(
        "*", F.lit(None).cast("array<string>").alias("header"), F.lit(0).cast("long").alias("before"), F.lit(True).alias("whole")
    )
    parsed = short.unionByName(cut_at_records(src.where(is_long), piece)).mapInPandas(split_records, RECORD_SCHEMA)
    return parsed.select(
        "path", "tab", F.timestamp_micros("landed_us").alias("landed_at"), "record_no", "header", "fields"
    )


def missing(c: Column) -> Column:
    """True when a cell is NULL or a missing-value token."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def cells(records: DataFrame) -> DataFrame:
    """One row per (file, data record, header column): the cell value, NULL when missing or absent."""
    data = records.where(F.col("record_no") > 0)
    exploded = data.select("path", "tab", "landed_at", "record_no", "fields", F.posexplode("header").alias("pos", "column_name"))
    value = F.get(F.col("fields"), F.col("pos"))
    return exploded.select(
        "path",
        "tab",
        "landed_at",
        "record_no",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        "column_name",
        F.when(~missing(value), value).alias("value"),
    )


def record_is_empty(records: DataFrame) -> Column:
    """True when every header column of the record is missing."""
    return F.forall(
        F.sequence(F.lit(0), F.size("header") - 1),
        lambda i: missing(F.get(F.col("fields"), i)),
    )


def checksums(landed: DataFrame) -> DataFrame:
    """path, bytes (UTF-8 length of the content) and lower-case hex MD5 of those bytes."""
    return landed.select(
        "path",
        F.octet_length("content").cast("long").alias("bytes"),
        F.md5(F.col("content").cast("binary")).alias("md5"),
    )


def empty_record_counts(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Per landed file: records, empty_records and kept (0 for an empty file)."""
    per_file = (
        records.where(F.col("record_no") > 0)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(record_is_empty(records)).alias("empty_records"),
        )
    )
    out = landed.select("path").join(per_file, "path", "left")
    records_ = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    empty = F.coalesce(F.col("empty_records"), F.lit(0)).cast("long")
    return out.select("path", records_.alias("records"), empty.alias("empty_records"), (records_ - empty).alias("kept"))


# Header texts that are replaced by a positional name when a column is kept.
UNNAMED_HEADERS = ("", "nan", "None")


def tidy_columns(records: DataFrame) -> DataFrame:
    """The columns each file keeps and their tidy names.

    All-empty records are dropped first, then columns missing in every kept
    record (all columns of a file without kept records). Kept columns are
    renamed: a header of '', 'nan' or 'None' becomes ``col_<i>`` (``i`` its
    0-based position among kept columns), any other is trimmed. Columns:
    path, tab, column_no, column_name, tidy_no, tidy_name.
    """
    kept = records.where((F.col("record_no") > 0) & ~record_is_empty(records))
    present = (
        cells(kept)
        .where(F.col("value").isNotNull())
        .select("path", "column_no")
        .distinct()
    )
    headers = records.groupBy("path", "tab").agg(F.first("header").alias("header"))
    cols = headers.select(
        "path", "tab", F.posexplode("header").alias("pos", "column_name")
    ).select("path", "tab", (F.col("pos") + 1).cast("int").alias("column_no"), "column_name")
    keep = cols.join(present, ["path", "column_no"], "left_semi")
    w = Window.partitionBy("path").orderBy("column_no")
    numbered = keep.withColumn("tidy_no", F.row_number().over(w).cast("int"))
    name = F.when(
        F.col("column_name").isin(*UNNAMED_HEADERS), F.concat(F.lit("col_"), (F.col("tidy_no") - 1).cast("string"))
    ).otherwise(strip_text("column_name"))
    return numbered.select("path", "tab", "column_no", "column_name", "tidy_no", name.alias("tidy_name"))


def tidy_records(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Kept records of each file as (path, tab, landed_at, record_no, names, values) in tidy column order."""
    kept = records.where((F.col("record_no") > 0) & ~record_is_empty(records))
    spec = columns.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("tidy_no", "column_no", "tidy_name"))).alias("spec")
    )
    joined = kept.join(spec, "path")
    values = F.transform(
        F.col("spec"),
        lambda s: F.when(~missing(F.get(F.col("fields"), s["column_no"] - 1)), F.get(F.col("fields"), s["column_no"] - 1)),
    )
    return joined.select(
        "path",
        "tab",
        "landed_at",
        "record_no",
        F.transform(F.col("spec"), lambda s: s["tidy_name"]).alias("names"),
        values.alias("values"),
    )


def csv_field(c: Column) -> Column:
    """A value as CSV field text: NULL empty; quoted (quotes doubled) when it holds a comma, quote or line break."""
    needs = c.rlike('[",\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))
