"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import stored

#: Bytes that each document counts besides its text.
OVERHEAD = 16


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Cut the documents, in order of doc_id, into ``shards`` runs of near-equal size.

    The sizes are summed per range partition, the partitions' totals give each
    partition's place in the whole, and a document belongs to the shard in
    which its middle byte falls. Returns (doc_id, size, text_crc32, shard,
    slot), where ``slot`` counts from 0 in each shard. Null texts have no
    bytes; rows without a doc_id come first and repeated rows count each.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    )
    ranged = stored(sizes.repartitionByRange("doc_id", "row").withColumn("part", F.spark_partition_id()))
    # One row for each partition: few enough for one task and a broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = (
        ranged.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(everything).alias("all_bytes"),
        )
    )
    own = Window.partitionBy("part").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(own)) - F.col("size")
    placed = stored(
        ranged.join(F.broadcast(starts), "part").select(
            "doc_id", "size", "text_crc32",
            F.floor(middle.cast("decimal(38,0)") * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
            (F.col("rows_before") + F.count("*").over(own) - 1).alias("place"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
