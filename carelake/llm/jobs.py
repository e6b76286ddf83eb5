"""The corpus operators as jobs over a folder of tables; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import collocations, encoding, exact_dedup, lexical, metric_join, nearest, packing, passages, repeats, sharding, similar, toxicity, url_filter
from carelake.llm.common import stored, table


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; fingerprints of its ids and of the decoded text."""
    # Stored between the two, so that no executor runs the Python workers of both at a time.
    decoded = encoding.decode(stored(encoding.encode(table(spark, data_dir, "documents")), small=True))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 1,024 tokens; the checksum of each piece's ids."""
    packed = packing.pack(table(spark, data_dir, "documents"), longest=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


#: Which pages a crawl takes or leaves, whatever the templates say.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it stays."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents")).drop("row")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty contiguous shards of near-equal size."""
    return sharding.shard_by_bytes(table(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scored = toxicity.score(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere too."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    n_bytes = F.octet_length("text").cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without windows of 50 words that an earlier document has."""
    found = passages.remove_earlier_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.components(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.phrases(table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links with others of its label at a cosine of 0.98 or more, and the group they form."""
    return metric_join.near_vectors(table(spark, data_dir, "embeddings"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
