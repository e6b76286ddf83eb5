"""Exact duplicates by chunk recipes.

Each normalised text is cut into chunks at places that its content determines.
Chunks are deduplicated to identifiers, verified by length and SHA-256, and
documents are equal when their ordered lists of identifiers are. A text is read
once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: A chunk ends with the first sentence after 2,048 characters; without one, after 16,384.
CHUNK = r"(?s).{2048,16383}?[.!?] |.{1,16384}"


def normalised(text: Column) -> Column:
    """``text`` with each run of blanks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def chunk_digests(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_sha256, chunks): the length and SHA-256 of each text's chunks, stored."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    cut = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("parts"))
    digests = F.transform("parts", lambda c: F.struct(F.length(c).alias("size"), F.unhex(F.sha2(c, 256)).alias("digest")))
    return stored(cut.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_sha256", digests.alias("chunks")))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document with its group of equal texts.

    Returns (row, doc_id, keep_id, group_size, kept, text_sha256); ``row`` is
    unique. The smallest doc_id of a group stays; rows without a doc_id come
    last, and of rows that repeat an id one stays. Null texts count as empty.
    Other columns are dropped.
    """
    rows = chunk_digests(docs)
    chunks = rows.select("row", F.posexplode("chunks").alias("at", "chunk"))
    known = chunks.groupBy("chunk").agg(F.min(F.struct("row", "at")).alias("chunk_id"))
    parts = chunks.join(known, "chunk").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "chunk_id"))).alias("parts"))
    recipes = stored(
        rows.select("row", "doc_id", "text_sha256")
        .join(parts, "row", "left")
        .select("row", "doc_id", "text_sha256", F.coalesce(F.col("parts.chunk_id"), F.array().cast("array<struct<row:bigint,at:int>>")).alias("recipe"))
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    groups = recipes.groupBy("recipe").agg(first, F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
