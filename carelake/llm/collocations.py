"""Phrases of words that belong together, counted by a multikey quicksort of suffix pointers.

Every place in a text points to the words that follow it. Pointers are first
routed by their two leading words; those of pairs that are too rare are given
up. The others are sorted by a three-way quicksort, word after word to the
longest phrase: the size of each partition of equal words is the count of a
phrase, and partitions that are too small are given up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.anchors import mixed
from carelake.llm.common import binary_array, stored, text_slices
from carelake.llm.lexicon import Words, bytes_marked, lower_words

#: What ends a piece of text, and what separates words.
BREAKS = bytes_marked(*b".,;:!?\n\v\f\r")
BETWEEN = BREAKS | bytes_marked(*b" \t")
SLICE = 8 << 20
#: Pointers that meet in one task.
BUCKET_ROWS = 2_000_000
#: A pair of leading words that is as frequent is spread over many tasks.
SPREAD_FROM = 200_000
#: Bits of a filter of word pairs at most (8 MB).
FILTER_BITS = 1 << 26


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """Each language of each slice of texts, its words, and for each word whether the next one continues its piece."""
    for batch in text_slices(batches, most=SLICE):
        languages = batch.column("lang").dictionary_encode()
        codes = languages.indices.to_numpy()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            words = lower_words(batch.column("text").take(pa.array(np.flatnonzero(codes == code))), BETWEEN)
            if len(words.codes):
                piece = np.cumsum(BREAKS[words.data])[words.starts]
                text = np.repeat(np.arange(len(words.before) - 1), np.diff(words.before))
                joined = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)
                yield language, words, joined


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, code, n), stored: how often each word occurs, and the hash that stands for it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words, _ in by_language(batches):
            n = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(n)), words.distinct, pa.array(words.hashes.view(np.int64)), pa.array(n)], names=["lang", "word", "code", "n"])

    found = texts.mapInArrow(counted, "lang string, word binary, code long, n long")
    return stored(found.groupBy("lang", "word", "code").agg(F.sum("n").alias("n")).withColumn("word", F.col("word").cast("string")))


def leading_pairs(codes: np.ndarray) -> np.ndarray:
    """One hash for each word and the one after it."""
    return mixed(mixed(codes) + np.append(codes[1:], np.uint64(0)))


def routed(language: str, bucket: np.ndarray, buckets: int, rows: np.ndarray, spread: bool = False) -> pa.RecordBatch:
    """``rows`` as one block of bytes for each bucket."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    held = np.flatnonzero(np.diff(cuts))
    blocks = binary_array(rows[order].view(np.uint8), np.append(cuts[held], cuts[-1]) * rows.itemsize)
    columns = [pa.array([language] * len(held)), pa.array(held.astype(np.int32)), pa.array([spread] * len(held)), blocks]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "bucket", "spread", "rows"])


BLOCKS = "lang string, bucket int, spread boolean, rows binary"
PAIR = np.dtype([("pair", "<u8"), ("n", "<u4")])


def counted_in_buckets(blocks: DataFrame, buckets: int, kind: np.dtype, count: Callable[[np.ndarray, bool], pa.RecordBatch], schema: str) -> DataFrame:
    """``count`` applied to all rows of a language and bucket together."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, bool], list[bytes]] = {}
        for batch in batches:
            for language, spread, rows in zip(*(batch.column(c).to_pylist() for c in ("lang", "spread", "rows"))):
                held.setdefault((language, spread), []).append(rows)
        for language, spread in list(held):
            found = count(np.frombuffer(b"".join(held.pop((language, spread))), kind), spread)
            yield pa.RecordBatch.from_arrays([pa.array([language] * found.num_rows, pa.string()), *found.columns], names=["lang", *found.schema.names])

    return blocks.repartitionById(buckets, F.col("bucket")).mapInArrow(gathered, schema)


def pair_counts(texts: DataFrame, words: int, least: int) -> DataFrame:
    """(lang, pair, n), stored: the pairs of words that occur ``least`` times or more."""
    buckets = words // (2 * BUCKET_ROWS) + 1

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words, joined in by_language(batches):
            pair, n = np.unique(leading_pairs(words.hashes[words.codes])[joined], return_counts=True)
            rows = np.empty(len(pair), PAIR)
            rows["pair"], rows["n"] = pair, n
            yield routed(language, (pair >> np.uint64(32)) % np.uint64(buckets), buckets, rows)

    def counted(rows: np.ndarray, spread: bool) -> pa.RecordBatch:
        order = np.argsort(rows["pair"])
        pair = rows["pair"][order]
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        n = np.add.reduceat(rows["n"][order].astype(np.int64), first)
        often = n >= least
        return pa.RecordBatch.from_arrays([pa.array(pair[first][often].view(np.int64)), pa.array(n[often])], names=["pair", "n"])

    return stored(counted_in_buckets(texts.mapInArrow(sent, BLOCKS), buckets, PAIR, counted, "lang string, pair long, n long"))


def pair_filter(pairs: DataFrame, bits: int) -> np.ndarray:
    """A bit for each hash of ``pairs``, by its lowest bits; others may share it."""
    groups = pairs.groupBy(F.expr(f"shiftright(pair & {bits - 1}, 5)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(pair & 31 as int)))").alias("held")).toArrow()
    found = np.zeros(bits >> 5, np.uint32)
    found[groups.column("at").to_numpy()] = groups.column("held").to_numpy()
    return found


def passes(kept: np.ndarray, pair: np.ndarray) -> np.ndarray:
    place = pair & np.uint64(32 * len(kept) - 1)
    return (kept[place >> np.uint64(5)] >> (pair & np.uint64(31)).astype(np.uint32) & 1).astype(bool)


def frequent_starts(suffixes: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, length, count) of the words with which ``least`` suffixes or more start, two words or longer.

    ``suffixes`` has a row for each place of a word, ``n`` how many suffixes
    have that word sequence; 0 follows the last word. A multikey quicksort:
    partitions with the same words so far are split in three by the next one.
    """
    waiting = [(np.random.default_rng(0).permutation(len(n)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if n[rows].sum() < least:
            continue
        word = suffixes[depth][rows]
        pivot = word[len(word) // 2]
        waiting += [(rows[word < pivot], depth), (rows[word > pivot], depth)]
        same = rows[word == pivot]
        count = int(n[same].sum())
        if pivot and count >= least:
            if depth:
                yield int(same[0]), depth + 1, count
            if depth + 1 < len(suffixes):
                waiting.append((same, depth + 1))


def phrase_counts(texts: DataFrame, pairs: DataFrame, least: int, longest: int, spread_from: int) -> DataFrame:
    """(lang, words, n), stored: phrases of two words or more that occur ``least`` times or more, as hashes of their words."""
    spark = texts.sparkSession
    distinct, total = pairs.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    buckets = total // BUCKET_ROWS + 1
    bits = min(FILTER_BITS, 1 << max(10, (16 * distinct).bit_length()))
    shared = spark.sparkContext.broadcast((pair_filter(pairs, bits), pair_filter(pairs.where(F.col("n") >= spread_from), bits)))
    kind = np.dtype([("words", "<u8", (longest,)), ("n", "<u4")])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, hot = shared.value
        for language, words, joined in by_language(batches):
            codes = words.hashes[words.codes]
            pair = leading_pairs(codes)
            goes_on = joined & passes(frequent, pair)
            at = np.flatnonzero(goes_on)
            suffixes = np.zeros((len(at), longest), np.uint64)
            open_ended = np.ones(len(at), bool)
            whole = np.zeros(len(at), np.uint64)
            for k in range(longest):
                place = np.minimum(at + k, len(codes) - 1)
                suffixes[open_ended, k] = codes[place[open_ended]]
                whole = mixed(whole + suffixes[:, k])
                open_ended &= goes_on[place]
            _, first, n = np.unique(whole, return_index=True, return_counts=True)
            rows = np.empty(len(first), kind)
            rows["words"], rows["n"] = suffixes[first], n
            leading, whole = pair[at[first]], whole[first]
            spread = passes(hot, leading)
            for some, by, apart in ((~spread, leading, False), (spread, whole, True)):
                if some.any():
                    yield routed(language, (by[some] >> np.uint64(32)) % np.uint64(buckets), buckets, rows[some], apart)

    def counted(rows: np.ndarray, spread: bool) -> pa.RecordBatch:
        suffixes = np.ascontiguousarray(rows["words"].T)
        # Spread pairs have only part of their suffixes here.
        found = list(frequent_starts(suffixes, rows["n"].astype(np.int64), 1 if spread else least))
        row, length, n = (np.array(c, np.int64) for c in (zip(*found) if found else ([], [], [])))
        inside = np.arange(longest) < length[:, None]
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(rows["words"][row][inside].view(np.int64)))
        return pa.RecordBatch.from_arrays([lists, pa.array(n)], names=["words", "n"])

    found = counted_in_buckets(texts.mapInArrow(sent, BLOCKS), buckets, kind, counted, "lang string, words array<long>, n long")
    return stored(found.groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, words, a, l, r, score) of each phrase, by the cut at which its parts belong together least."""
    counts = stored(phrases.unionByName(words.select("lang", F.array("code").alias("words"), "n")))
    cuts = phrases.withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    left = counts.select("lang", F.col("words").alias("start"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r"))
    parts = cuts.withColumn("start", F.slice("words", F.lit(1), F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words")))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    cut = parts.join(left, ["lang", "start"]).join(right, ["lang", "rest"]).withColumn("score", score)
    lowest = cut.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def outgrown(phrases: DataFrame, percent: int) -> DataFrame:
    """(lang, words) of the phrases that in ``percent`` of cases or more are part of one longer phrase."""
    size = F.size("words")
    lengths = F.sequence(F.lit(2), size - 1)
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n))))
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("words"), F.col("n").alias("longer"))
    most = longer.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    return most.join(phrases, ["lang", "words"]).where(F.col("longer").cast("decimal(19,0)") * 100 >= F.col("n").cast("decimal(19,0)") * percent).select("lang", "words")


def phrases(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, percent: int = 80, spread_from: int = SPREAD_FROM) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words belong together most.

    A phrase of two to ``longest`` words counts if it occurs ``least`` times or
    more (``a``) within pieces of text that punctuation and line breaks end.
    Cut in two, its parts occur ``l`` and ``r`` times; the score is
    2,000,000 a / (l + r), rounded down, at the cut that gives the least. A
    phrase that ``percent`` of the time is part of one longer phrase is left
    out. ``n`` counts the language's words. Equal scores go to the more frequent
    phrase, then to the first in byte order. A-Z are lower-cased; rows without a
    language are of ``und``, null texts have no words, repeated rows count each
    time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = word_counts(texts)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    every = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = phrase_counts(texts, pair_counts(texts, every, least), least, longest, spread_from)
    kept = scored(found, words.where(F.col("n") >= least)).join(outgrown(found, percent), ["lang", "words"], "left_anti")
    best = [F.desc("score"), F.desc("a")]
    # Words are looked up only for phrases that can be among the first.
    near = stored(kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= top).drop("place"))
    spelled = near.select("lang", "words", F.posexplode("words").alias("i", "code")).join(words.select("lang", "code", "word"), ["lang", "code"])
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ")
    named = near.join(spelled.groupBy("lang", "words").agg(text.alias("phrase")), ["lang", "words"])
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
