"""Landing and loading extract files.

* ``extract_tabs``: write each landed tab as a tidy CSV (empty records and
  columns dropped, headers normalised) and report rows, columns, path and
  the MD5 of the written bytes.
* ``bronze_load``: append the tidy records of each landed file to the text
  bronze table named by its tab, matching columns by header name, and write
  a load manifest with one row per expected file. Loads are numbered and count
  once they are complete, so one that stops is simply started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carelake.schemas import LINEAGE, RAW_COLUMNS, TABLES, raw_schema
from carelake.sources.landed import (
    checksums,
    csv_field,
    parse_landed,
    tidy_columns,
    tidy_records,
)
from carelake.sources.storage import MissingLayer, Warehouse, append_rows, literal_frame, read_if_exists


def _file_key(path: F.Column) -> F.Column:
    """A folder-safe, unique name for a landed path."""
    safe = F.regexp_replace(path, "[^A-Za-z0-9._-]+", "_")
    return F.concat(F.substring(safe, -80, 80), F.lit("-"), F.substring(F.md5(path), 1, 12))


EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("tab", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("md5", T.StringType()),
    ]
)


def parsed_once(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """The records of the landed files, written to ``path`` so that each file is parsed a single time."""
    parse_landed(landed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tidy_texts(landed: DataFrame, records: DataFrame) -> DataFrame:
    """The tidy CSV text of each non-empty landed file, from its parsed ``records``.

    Columns: source_path, tab, rows, columns, text (header line, then kept
    records in their original order, each line ending in a line break except
    the last, which the text writer terminates).
    """
    cols = tidy_columns(records)
    header = cols.groupBy("path").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("tidy_no", "tidy_name"))), lambda s: csv_field(s["tidy_name"])),
            ",",
        ).alias("header_line"),
        F.count(F.lit(1)).alias("columns"),
    )
    lines = tidy_records(records, cols).select(
        "path", "record_no", F.array_join(F.transform("values", csv_field), ",", "").alias("line")
    )
    body = lines.groupBy("path").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("record_no", "line"))), lambda s: s["line"]), "\n"
        ).alias("body"),
        F.count(F.lit(1)).alias("rows"),
    )
    files = landed.where(F.length("content") > 0).select(F.col("path"), "tab")
    out = files.join(header, "path", "left").join(body, "path", "left")
    header_line = F.coalesce(F.col("header_line"), F.lit(""))
    text = F.when(F.col("body").isNull(), header_line).otherwise(F.concat(header_line, F.lit("\n"), F.col("body")))
    return out.select(
        F.col("path").alias("source_path"),
        "tab",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("columns"), F.lit(0)).cast("long").alias("columns"),
        text.alias("text"),
    )


def extract_tabs(spark: SparkSession, landed: DataFrame, out_dir: str) -> DataFrame:
    """Write every landed tab as a tidy CSV under ``out_dir`` (replacing the previous landing).

    An empty (0-byte) source is an error for that tab: it is not written and
    gets no row. The reported md5 is computed from the bytes read back.
    """
    records = parsed_once(spark, landed, f"{out_dir.rstrip('/')}-records")
    texts = tidy_texts(landed, records).withColumn("file_key", _file_key(F.col("source_path")))
    texts.select("file_key", "text").write.mode("overwrite").partitionBy("file_key").text(out_dir)
    written = (
        spark.read.format("binaryFile")
        .load(out_dir)
        .select(F.col("path").alias("written_path"), F.md5("content").alias("md5"), "file_key")
    )
    return texts.join(written, "file_key").select(
        "source_path", "tab", "rows", "columns", F.col("written_path").alias("path"), "md5"
    )


# Every source column of the five tabs; landed rows carry all of them.
LANDED_COLUMNS = tuple(sorted({c for t in TABLES for c in RAW_COLUMNS[t]}))

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def bronze_rows(landed: DataFrame, records: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Tidy records mapped onto bronze columns, and a per-file verdict.

    Returns ``(rows, verdict)``: rows has the tab's source columns (NULL when
    the file lacks them) plus lineage (src_file = landed path, src_line =
    record number, extracted_at = landed_at) and ``tab``; verdict has path,
    tab and ``unknown``, the tidy columns that match no bronze column (a file
    with any is not loaded). ``records`` are the parsed files, if at hand.
    """
    records = parse_landed(landed) if records is None else records
    cols = tidy_columns(records)
    allowed = F.create_map(
        *[x for t in TABLES for x in (F.lit(t), F.array(*[F.lit(c) for c in RAW_COLUMNS[t]]))]
    )
    dup = F.count(F.lit(1)).over(Window.partitionBy("path", "tidy_name")) > 1
    flagged = cols.withColumn("_dup", dup).withColumn(
        "_bad", ~F.coalesce(F.array_contains(F.element_at(allowed, F.col("tab")), F.col("tidy_name")), F.lit(False)) | F.col("_dup")
    )
    verdict = (
        landed.where(F.length("content") > 0)
        .select("path", "tab")
        .join(
            flagged.where("_bad").groupBy("path").agg(F.array_sort(F.collect_set("tidy_name")).alias("unknown")),
            "path",
            "left",
        )
    )
    good = verdict.where(F.col("unknown").isNull()).select("path")
    tidy = tidy_records(records, cols).join(good, "path", "left_semi")
    by_name = tidy.withColumn("_m", F.map_from_arrays("names", "values"))
    rows = by_name.select(
        "tab",
        *[F.try_element_at(F.col("_m"), F.lit(c)).alias(c) for c in LANDED_COLUMNS],
        F.col("path").alias("src_file"),
        F.col("record_no").alias("src_line"),
        F.col("landed_at").alias("extracted_at"),
    )
    return rows, verdict


def landed_schema() -> T.StructType:
    """Schema of the landed part of bronze: every source column, lineage and tab."""
    fields = [T.StructField(c, T.StringType()) for c in LANDED_COLUMNS]
    fields += [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("tab", T.StringType()),
    ]
    return T.StructType(fields)


LOADS_SCHEMA = T.StructType([T.StructField("load", T.LongType()), T.StructField("snapshot", T.LongType())])


def finished_loads(spark: SparkSession, wh: Warehouse) -> list[tuple[int, int]]:
    """(load, snapshot) of every finished bronze load, oldest first; one row per call of ``bronze_load``."""
    rows = read_if_exists(spark, wh.path("bronze", "loads"), LOADS_SCHEMA)
    return sorted((r["load"], r["snapshot"]) for r in rows.collect()) if rows is not None else []


def live_loads(loads: list[tuple[int, int]]) -> list[int]:
    """The loads that make up bronze now: those since it was last emptied."""
    return [load for load, snapshot in loads if snapshot == loads[-1][1]]


def read_manifest(spark: SparkSession, wh: Warehouse, loads: list[int]) -> DataFrame:
    """The manifest rows of some loads."""
    schema = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("load", T.LongType())])
    return spark.read.schema(schema).parquet(wh.path("bronze", "files")).where(F.col("load").isin(loads))


def bronze_table(spark: SparkSession, raw: DataFrame | None, wh: Warehouse, table: str) -> DataFrame:
    """A bronze table: the given raw rows plus every landed row of its tab; ``MissingLayer`` before the first load."""
    loads = finished_loads(spark, wh)
    if not loads:
        raise MissingLayer(f"no bronze load is finished in {wh.root}")
    schema = T.StructType([*landed_schema().fields, T.StructField("load", T.LongType())])
    landed = spark.read.schema(schema).parquet(wh.path("bronze", "landed"))
    rows = landed.where(F.col("load").isin(live_loads(loads)) & (F.col("tab") == table)).select(*RAW_COLUMNS[table], *LINEAGE)
    return rows if raw is None else raw.select(*RAW_COLUMNS[table], *LINEAGE).unionByName(rows)


def bronze_load(spark: SparkSession, landed: DataFrame, wh: Warehouse, refresh: bool = False) -> DataFrame:
    """Append landed files to bronze by header name and return the load manifest.

    Expected files are ``<folder>/<tab>.csv`` for every landing folder and each
    of the five tabs. A present file is 'loaded' (0-byte and header-only files
    with 0 rows) or 'failed' when a column matches no bronze column; an absent
    one is 'missing_file' with 0 rows and no checksum. The warehouse's bronze
    holds landed rows only (``bronze_table`` adds the raw tables a caller passes).

    A file that bronze already has, with the same checksum, is not appended
    again; the manifest repeats its row. ``refresh`` starts a new snapshot with
    this load's rows alone. Readers see a load once it is complete; what a
    stopped load has written is replaced by the next.
    """
    loads = finished_loads(spark, wh)
    number = loads[-1][0] + 1 if loads else 1
    snapshot = (loads[-1][1] if loads else 0) + (1 if refresh or not loads else 0)
    sums = checksums(landed).select(F.col("path").alias("file"), F.col("md5").alias("checksum"))
    kept, new = literal_frame(spark, [], MANIFEST_SCHEMA), landed
    if loads and not refresh:
        before = read_manifest(spark, wh, live_loads(loads)).where("status = 'loaded'").select(*MANIFEST_SCHEMA.names).distinct()
        kept = before.join(sums, ["file", "checksum"], "left_semi")
        new = landed.join(kept.select(F.col("file").alias("path")), "path", "left_anti")
    records = parsed_once(spark, new, wh.path("bronze", "records", str(number)))
    rows, verdict = bronze_rows(new, records)
    (
        rows.select(*LANDED_COLUMNS, "src_file", "src_line", "extracted_at", "tab", F.lit(number).alias("load"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load", "tab")
        .parquet(wh.path("bronze", "landed"))
    )
    schema = T.StructType([*landed_schema().fields, T.StructField("load", T.LongType())])
    stored = read_if_exists(spark, wh.path("bronze", "landed"), schema).where(F.col("load") == number)
    counts = stored.groupBy(F.col("src_file").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    loaded = counts.unionByName(kept.select("file", F.col("rows").alias("n")))
    folders = landed.select(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).distinct()
    expected = folders.select("folder", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("tab")).select(
        F.concat_ws("/", "folder", F.concat("tab", F.lit(".csv"))).alias("file"), "tab"
    )
    present = landed.select(F.col("path").alias("file"), F.col("tab").alias("landed_tab"))
    failed = verdict.where(F.col("unknown").isNotNull()).select(F.col("path").alias("file"), F.lit(True).alias("failed"))
    m = (
        expected.join(present, "file", "left")
        .join(sums, "file", "left")
        .join(loaded, "file", "left")
        .join(failed, "file", "left")
    )
    status = (
        F.when(F.col("landed_tab").isNull(), F.lit("missing_file"))
        .when(F.col("failed"), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    manifest = m.select(
        F.concat(F.lit("bronze."), F.col("tab")).alias("table"),
        "file",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("landed_tab").isNotNull(), F.col("checksum")).alias("checksum"),
        status.alias("status"),
        F.lit(number).alias("load"),
    )
    manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(wh.path("bronze", "files"))
    append_rows(spark, [(number, snapshot)], LOADS_SCHEMA, wh.path("bronze", "loads"))
    return read_manifest(spark, wh, [number]).drop("load")
