"""Encoding a corpus through a table of its distinct words, and decoding it.

The words of all texts are counted in Spark. The most frequent ones form a
table of bounded size in which each is encoded once; it is broadcast and
joined to the texts by word position. Words beyond the table are encoded where
they occur, once for each slice of text. Decoding joins ids to the pieces of
the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored, text_slices
from carelake.llm.tokens import coder, default_vocabulary, split_words

#: Words that the broadcast table holds at most (some 10 MB).
TABLE_WORDS = 200_000
#: Bytes of text that are cut into words at a time; the arrays this takes are many times as large.
SLICE = 1 << 20


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word of the tokenizer's kind occurs in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            words = split_words(batch.column("text"))[0].dictionary_encode()
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(n)], names=["word", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = TABLE_WORDS) -> DataFrame:
    """The words that occur at least as often as it takes for ``most`` words or fewer to remain."""
    level = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(level >= least) if least is not None else counts.limit(0)


def word_table(docs: DataFrame, vocabulary: str, most: int = TABLE_WORDS) -> DataFrame:
    """(word, code): the ids of each frequent word as little-endian 32-bit integers."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = coder(vocabulary).encode_words(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(codes, pa.binary())], names=["word", "code"])

    return frequent_words(stored(count_words(docs)), most).select("word").mapInArrow(coded, "word binary, code binary")


def encode(docs: DataFrame, vocabulary: str | None = None, table_words: int = TABLE_WORDS) -> DataFrame:
    """(doc_id, ids array<int>) of every document, without added special tokens.

    A special token's string in a text becomes that token. Null and empty texts
    have no ids. Repeated rows and rows without a doc_id are encoded like any
    other; other columns are dropped.
    """
    vocabulary = vocabulary or default_vocabulary()
    table = word_table(docs, vocabulary, table_words).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((table["word"].tolist(), table["code"].tolist()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(vocabulary)
        own.learn(*shared.value)
        for batch in text_slices(batches, most=SLICE):
            ids, before = own.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids, text): the text of each row's ids, special tokens included.

    Ids outside the vocabulary give no text; null ids give an empty text.
    """
    vocabulary = vocabulary or default_vocabulary()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column("ids")
                before = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
                texts = coder(vocabulary).decode(lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False), before)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
