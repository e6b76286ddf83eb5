"""Ranked search for the words of a text, by Block-Max MaxScore over an index in shards.

Each shard of the index holds the documents of one slice of the corpus and, for
every term, the documents that hold it in compressed blocks. A list's highest
possible score decides whether documents found in no other list can still reach
the best ones; where they cannot, the list is only consulted for documents that
other lists bring up, and the highest possible score of a block rejects most of
those before the block is decompressed. Tasks keep their best documents over all
their shards, and the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import stored, text_slices
from carelake.llm.lexicon import bytes_marked, lower_words

#: ASCII letters and digits and everything beyond ASCII are part of a term.
BETWEEN_TERMS = bytes_marked(*(b for b in range(128) if not chr(b).isalnum()))
SHARD_BYTES = 8 << 20
#: Documents to a block of a list.
BLOCK = 64
#: Text of the items that are searched for at a time.
QUERY_BYTES = 4 << 20

INDEX_COLUMNS = {
    "ids": np.int64,  # documents of the shard
    "sizes": np.int32,  # terms of each
    "terms": np.uint64,  # hashes, ascending
    "df": np.int32,  # documents that hold each term
    "last": np.int32,  # of each block: its last document,
    "most": np.int32,  # the most occurrences in one document,
    "least": np.int32,  # the fewest terms of one document,
    "at": np.int32,  # and where it starts in ``postings``
    "postings": np.uint8,
}


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in seven bits a byte, the last byte of each below 128, and where each starts."""
    width = 1 + (values >= 1 << 7) + (values >= 1 << 14) + (values >= 1 << 21) + (values >= 1 << 28)
    at = np.append(0, np.cumsum(width))
    found = np.zeros(at[-1], np.uint8)
    for k in range(5):
        longer = width > k
        found[at[:-1][longer] + k] = (values[longer] >> 7 * k & 127) | np.where(width[longer] > k + 1, 128, 0)
    return found, at


def unpacked(data: np.ndarray) -> np.ndarray:
    """The whole numbers of ``packed``."""
    first = np.flatnonzero(np.append(True, data[:-1] < 128))
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, first)


def shard_index(ids: pa.Array, texts: pa.Array) -> dict[str, np.ndarray]:
    """The inverted lists of one slice of documents, by the names of INDEX_COLUMNS."""
    words = lower_words(texts, BETWEEN_TERMS)
    sizes = np.diff(words.before)
    order = np.argsort(words.hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    doc = np.repeat(np.arange(len(texts)), sizes)
    keys, count = np.unique(rank[words.codes] * max(len(texts), 1) + doc, return_counts=True)
    term, doc = np.divmod(keys, max(len(texts), 1))
    df = np.bincount(term, minlength=len(order))
    first = np.append(0, np.cumsum(df))
    block = np.flatnonzero((np.arange(len(term)) - first[term]) % BLOCK == 0)
    step = np.diff(doc, prepend=0)
    step[block] = doc[block]
    postings, at = packed(np.column_stack([step, count]).ravel())
    empty = np.empty(0, np.int64)
    return {
        "ids": ids.to_numpy(zero_copy_only=False),
        "sizes": sizes,
        "terms": words.hashes[order],
        "df": df,
        "last": doc[np.append(block[1:], len(doc)) - 1] if len(block) else empty,
        "most": np.maximum.reduceat(count, block) if len(block) else empty,
        "least": np.minimum.reduceat(sizes[doc], block) if len(block) else empty,
        "at": at[2 * block],
        "postings": postings,
    }


def index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text): one row per shard, with its documents and terms counted.

    The columns of INDEX_COLUMNS hold numbers in the types named there. Rows
    without a doc_id are left out; null texts have no terms.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SHARD_BYTES):
            found = shard_index(batch.column("doc_id"), batch.column("text"))
            counts = [pa.array([int((found["sizes"] > 0).sum())]), pa.array([int(found["sizes"].sum())])]
            held = [pa.array([found[name].astype(kind).tobytes()], pa.binary()) for name, kind in INDEX_COLUMNS.items()]
            yield pa.RecordBatch.from_arrays(counts + held, names=["documents", "words", *INDEX_COLUMNS])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInArrow(indexed, "documents long, words long, " + ", ".join(f"{name} binary" for name in INDEX_COLUMNS)))


class Queries(NamedTuple):
    """Items and their terms: those of item i lie from ``before[i]`` to ``before[i + 1]``."""

    items: np.ndarray
    terms: np.ndarray
    before: np.ndarray


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The terms of all items, a bounded amount of text at a time; texts that share an item_id form one item."""
    texts = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
    held, size = [], 0

    def block() -> Queries:
        words = lower_words(pa.array([text for _, text in held], pa.string()), BETWEEN_TERMS)
        own = [np.unique(words.hashes[words.codes[a:b]]) for a, b in zip(words.before, words.before[1:])]
        return Queries(np.array([item for item, _ in held]), np.concatenate(own), np.cumsum([0, *map(len, own)]))

    for row in texts.agg(F.concat_ws("\n", F.collect_set("text")).alias("text")).toLocalIterator():
        held.append(row)
        size += len(row["text"])
        if size >= QUERY_BYTES:
            yield block()
            held, size = [], 0
    if held:
        yield block()


def document_counts(shards: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``terms`` occurs."""
    wanted = shards.sparkSession.sparkContext.broadcast(terms)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for own, df in zip(batch.column("terms"), batch.column("df")):
                own, df = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(df.as_py(), np.int32)
                at = np.minimum(np.searchsorted(own, wanted.value), max(len(own) - 1, 0))
                if len(own):
                    total += np.where(own[at] == wanted.value, df[at], 0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    found = np.zeros(len(terms), np.int64)
    for row in shards.select("terms", "df").mapInArrow(looked_up, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return found


class Shard:
    """One shard as the queries at hand see it; ``found`` has the number of each of their terms in it, or -1."""

    def __init__(self, row: dict[str, np.ndarray], terms: np.ndarray, documents: int, words: int):
        self.__dict__.update(row)
        self.documents, self.words = documents, words
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        self.found = np.where(self.terms[at] == terms, at, -1) if len(self.terms) else np.full(len(terms), -1)
        self.first = np.append(0, np.cumsum(-(-self.df // BLOCK)))
        self.ends = np.append(self.at[1:], len(self.postings))
        self.held = np.full(len(self.at), BLOCK)
        self.held[self.first[1:] - 1] = (self.df - 1) % BLOCK + 1
        self.highest = self.impact(self.most, self.least)
        self.bounds = np.maximum.reduceat(self.highest, self.first[:-1]) if len(self.terms) else np.empty(0, np.int64)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def impact(self, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a term's weight is multiplied by, if it occurs ``count`` times among ``size`` terms."""
        count = count.astype(np.int64)
        longer = 10 + 90 * size.astype(np.int64) * self.documents // max(self.words, 1)
        return 1_000_000_000 * count // (1000 * count + 8 * longer)

    def blocks(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some blocks, in order, and the impact on each."""
        step, count = unpacked(np.concatenate([self.postings[self.at[b] : self.ends[b]] for b in chosen])).reshape(-1, 2).T
        # A block's first number is its document, the others are steps.
        first = np.append(0, np.cumsum(self.held[chosen])[:-1])
        total = np.cumsum(step)
        doc = total - np.repeat(total[first] - step[first], self.held[chosen])
        return doc, self.impact(count, self.sizes[doc])

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.lists:
            self.lists[term] = self.blocks(np.arange(self.first[term], self.first[term + 1]))
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that score ``least`` or more, and maybe some more, with their scores."""
        bounds = weights * self.bounds[terms]
        order = np.argsort(bounds, kind="stable")
        reach = np.cumsum(bounds[order])
        # Documents that are only in the lists before this one cannot reach ``least``.
        essential = int(np.searchsorted(reach, least))
        scores = np.zeros(len(self.ids), np.int64)
        for i in order[essential:]:
            doc, impact = self.whole_list(terms[i])
            scores[doc] += weights[i] * impact
        near = np.flatnonzero(scores)
        for k in range(essential - 1, -1, -1):
            near = near[scores[near] + reach[k] >= least]
            if not len(near):
                break
            i, others = order[k], reach[k - 1] if k else 0
            begin, end = self.first[terms[i]], self.first[terms[i] + 1]
            block = begin + np.searchsorted(self.last[begin:end], near)
            inside = block < end
            best = np.where(inside, weights[i] * self.highest[np.minimum(block, end - 1)], 0)
            hopeful = scores[near] + best + others >= least
            near, opened = near[hopeful], np.unique(block[hopeful & inside])
            if len(opened):
                doc, impact = self.blocks(opened)
                at = np.minimum(np.searchsorted(doc, near), len(doc) - 1)
                scores[near] += np.where(doc[at] == near, weights[i] * impact[at], 0)
        return self.ids[near], scores[near]


def search_index(shards: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each task for each item, stored."""
    documents, words = shards.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    terms, number = np.unique(queries.terms, return_inverse=True)
    df = document_counts(shards, terms)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    shared = shards.sparkSession.sparkContext.broadcast((queries, terms, number, weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, terms, number, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.items)
        for batch in batches:
            for row in range(batch.num_rows):
                columns = {name: np.frombuffer(batch.column(name)[row].as_py(), kind) for name, kind in INDEX_COLUMNS.items()}
                shard = Shard(columns, terms, documents, words)
                for q, (a, b) in enumerate(zip(queries.before, queries.before[1:])):
                    own = number[a:b][shard.found[number[a:b]] >= 0]
                    if not len(own):
                        continue
                    ids, scores = best[q]
                    more, their = shard.search(shard.found[own], weights[own], int(scores[-1]) if len(ids) == k else 1)
                    ids, scores = np.append(ids, more), np.append(scores, their)
                    first = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[first][scores[first] > 0], scores[first][scores[first] > 0]
        for a in range(0, len(best), 10_000):
            some = best[a : a + 10_000]
            items = np.repeat(queries.items[a : a + 10_000], [len(ids) for ids, _ in some])
            yield pa.RecordBatch.from_arrays([pa.array(items), *(pa.array(np.concatenate([x[c] for x in some])) for c in (0, 1))], names=["item_id", "doc_id", "score"])

    return stored(shards.select(*INDEX_COLUMNS).mapInArrow(searched, "item_id long, doc_id long, score long"))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that fit the text of each item best.

    A term weighs more the fewer documents hold it, and counts more the more
    often it occurs in a document and the shorter that is. Documents without any
    of an item's terms are not listed; equal scores go to the smaller doc_id.
    Items without terms find nothing, and rows that share an item_id are one
    item. Rows without an id take no part; a document that repeats an id is
    ranked on its own. Other columns are ignored.
    """
    shards = index(docs)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for queries in query_blocks(items):
        found = found.unionByName(search_index(shards, queries, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
