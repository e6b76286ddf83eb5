"""From raw documents to training sequences: toxicity, exact and near duplicates, repeated passages, packing.

Write the result of a stage before the next one is called: that first deletes
the tables that earlier stages have stored on their way, unless its documents are
still to be computed from them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import exact_dedup, packing, repeats, similar, toxicity
from carelake.llm.common import listing_stored, remove_stored, stored, table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_LEFT: list[str] = []


def stage(function: Stage) -> Stage:
    """Delete what earlier stages have stored and ``docs`` doesn't read, and list what this one stores."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = "\n".join(docs.inputFiles())
        needed = [path for path in _LEFT if path.rsplit("/", 1)[-1] in read]
        remove_stored(spark, set(_LEFT) - set(needed))
        _LEFT[:] = needed
        with listing_stored(_LEFT):
            return function(spark, docs, sf_dir)

    return run_stage


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half; the models learn from the table ``labels``."""
    scored = toxicity.score(docs, table(spark, sf_dir, "labels"))
    return scored.where("toxicity < 0.5").select(docs.columns)


def keyed(docs: DataFrame) -> DataFrame:
    """(row, doc) of every row, stored: a number of its own, as ids can be missing or repeated, and all its columns."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))


def one_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of ``rows`` without all but one of each group; ``groups`` has row and grp of every row.

    The smallest doc_id stays; rows without one come last, and of rows that repeat it one stays.
    """
    members = stored(rows.select("row", "doc.doc_id").join(groups, "row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    kept = members.groupBy("grp").agg(first).select("first.row")
    dropped = members.select("row").join(kept, "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


@stage
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = keyed(docs)
    groups = exact_dedup.duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return one_of_each(rows, groups.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("grp")))


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    rows = keyed(docs)
    groups = similar.components(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return one_of_each(rows, groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("grp")))


@stage
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that the corpus repeats; ``n_chars`` counts what is left."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = repeats.remove_repeats(docs, characters=True, others=others)
    cut = cut.select("doc_id", F.col("kept").cast("string").alias("text"), "others.*") if others else cut.select("doc_id", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


@stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 1,024 tokens."""
    return packing.pack(docs, longest=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next reads it."""
    docs, before = table(spark, sf_dir, "documents"), []
    for _, apply in STAGES[:-1]:
        result, written = apply(spark, docs, sf_dir), []
        with listing_stored(written):
            docs = stored(result)
        remove_stored(spark, before)
        before = written
    return STAGES[-1][1](spark, docs, sf_dir)
