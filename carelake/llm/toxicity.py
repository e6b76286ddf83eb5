"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models are bigram models whose rare expressions fall back on counts that
they share: how often each word occurs in the whole corpus. A text's score
follows from the difference of its two log-likelihoods in proportion to its
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored, text_slices
from carelake.llm.words import NO_LETTER, word_hashes

#: Labelled texts of each class that the models are counted on, and texts that the score is fitted to, at most.
COUNTED, FITTED = 20_000, 20_000
#: Entries of either broadcast table at most, and how often an expression must occur to be one.
ENTRIES, OFTEN = 250_000, 3
#: Standard errors by which the classes must differ in an expression; both models are pruned of the rest.
APART = 3.5
DISCOUNT = 0.75
MIX = np.uint64(0x9E3779B97F4A7C15)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring words."""
    mixed = (first ^ (first >> np.uint64(29))) * MIX + second
    return (mixed ^ (mixed >> np.uint64(32))) * MIX


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its hash, occurs in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=16 << 20):
            words, n = np.unique(word_hashes(batch.column("text"), NO_LETTER, lower=True)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_pairs(labelled: DataFrame) -> DataFrame:
    """(first, second, toxic, ordinary, toxic_contexts, ordinary_contexts) of each pair of words.

    How often it occurs in the texts of either class, and after how many different words.
    """
    names = ["first", "second", "context", "toxic", "ordinary"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, before = word_hashes(batch.column("text"), NO_LETTER, lower=True)
            bad = np.repeat(batch.column("toxic").to_numpy(), np.diff(before)).astype(np.int64)
            inner = np.ones(len(words), bool)
            inner[before[before < len(words)]] = False
            first = np.where(inner, np.roll(words, 1), np.uint64(0))
            place = np.arange(len(words)) - np.repeat(before[:-1], np.diff(before))
            context = np.where(place > 1, np.roll(words, 2), np.uint64(0))
            columns = [first.view(np.int64), words.view(np.int64), context.view(np.int64), bad, 1 - bad]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    pairs = labelled.mapInArrow(counted, ", ".join(f"{c} long" for c in names))
    sums = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]
    contexts = [F.count_if(F.col(c) > 0).alias(f"{c}_contexts") for c in ("toxic", "ordinary")]
    return pairs.groupBy("first", "second", "context").agg(*sums).groupBy("first", "second").agg(*sums, *contexts)


@dataclass
class Model:
    """Log-likelihood ratios (toxic to ordinary) by hash, and the weights that turn a text's into a score."""

    words: np.ndarray
    word_ratio: np.ndarray
    context_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    weights: np.ndarray

    @staticmethod
    def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: 1, its mean ratio for each word, and its ratio in standard errors."""
        words, before = word_hashes(texts, NO_LETTER, lower=True)
        total = np.zeros(len(words) + 1)
        if len(words):
            distinct, index = np.unique(words, return_inverse=True)
            at, known = self.find(self.words, distinct)
            own = np.where(known, self.word_ratio[at], 0.0)[index]
            context = np.roll(np.where(known, self.context_ratio[at], 0.0)[index], 1)
            first = np.roll(words, 1)
            starts = before[before < len(words)]
            context[starts], first[starts] = 0.0, 0
            at, known = self.find(self.pairs, pair_hash(first, words))
            ratio = np.where(known, self.pair_ratio[at], own + context) if len(self.pairs) else own + context
            np.cumsum(ratio, out=total[1:])
        n = np.maximum(np.diff(before), 1)
        ratio = np.diff(total[before])
        return np.column_stack([np.ones(len(texts)), ratio / n, ratio / np.sqrt(n)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def kneser_ney(counts: dict[str, np.ndarray], shared: np.ndarray, totals: dict[str, float]) -> np.ndarray:
    """Each word's probability from the number of words it follows, falling back on its ``shared`` one."""
    return (np.maximum(counts["follows"] - DISCOUNT, 0) + DISCOUNT * totals["kinds"] * shared) / totals["follows"]


def telling(table: DataFrame, toxic: str, ordinary: str) -> DataFrame:
    """Rows whose counts differ between the classes by more than chance, with their sum as ``n``.

    The classes are counted on equally many texts, so equal counts are expected.
    """
    total = F.col(toxic) + F.col(ordinary)
    return table.withColumn("n", total).where((total >= OFTEN) & (F.abs(F.col(toxic) - F.col(ordinary)) > APART * F.sqrt(total)))


def most_frequent(table: DataFrame, count: str, most: int = ENTRIES) -> DataFrame:
    """Rows whose ``count`` is at least what leaves ``most`` rows or fewer."""
    kept, least = 0, None
    for row in table.groupBy(F.floor(F.log2(count) * 16).alias("level")).count().orderBy(F.desc("level")).collect():
        kept += row["count"]
        if kept > most:
            break
        least = row["level"]
    return table.where(F.floor(F.log2(count) * 16) >= least) if least is not None else table.limit(0)


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag([1e-6] + [1e-4] * (features.shape[1] - 1))
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - ridge @ weights
        weights = weights + np.linalg.solve((features.T * (chance * (1 - chance) + 1e-9)) @ features + ridge, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Count and fit the models on ``labels`` (doc_id, toxic); None if a class has no text.

    A quarter of the labelled documents, by a hash of their id, is left out of
    the counts; the score's weights are fitted to it.
    """
    split = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.withColumn("fitted", split == 0).withColumn("draw", F.xxhash64("doc_id", F.lit(1)))
    sizes = {(r["fitted"], r["toxic"]): r["count"] for r in known.groupBy("fitted", "toxic").count().collect()}
    each = min(COUNTED, sizes.get((False, 0), 0), sizes.get((False, 1), 0))
    if not each:
        return None
    draw = lambda rows, n: rows.orderBy("draw", "doc_id").limit(n)
    sample = draw(known.where("not fitted and toxic = 1"), each).union(draw(known.where("not fitted and toxic = 0"), each)).union(draw(known.where("fitted"), FITTED))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample is bounded by the limits above.
    labelled = stored(texts.join(F.broadcast(sample.select("doc_id", "toxic", "fitted")), "doc_id"))

    pairs = stored(class_pairs(labelled.where("not fitted").select("text", "toxic")))
    kinds = lambda c: F.sum((F.col(c) > 0).cast("long"))
    after = pairs.groupBy(F.col("second").alias("word")).agg(
        kinds("toxic").alias("toxic_follows"), kinds("ordinary").alias("ordinary_follows")
    )
    before = pairs.groupBy(F.col("first").alias("word")).agg(
        F.sum("toxic").alias("toxic_n"), kinds("toxic").alias("toxic_next"), F.sum("ordinary").alias("ordinary_n"), kinds("ordinary").alias("ordinary_next")
    )
    sums = after.agg(*[f(c).alias(f"{name}_{c}") for c in ("toxic_follows", "ordinary_follows") for name, f in (("all", F.sum), ("kinds", kinds))]).first()
    corpus = stored(corpus_counts(texts))
    everything = corpus.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).first()
    # By their contexts, as copies of a text or line would make each of its pairs telling.
    often = stored(most_frequent(telling(pairs, "toxic_contexts", "ordinary_contexts"), "n"))
    # The words of a telling pair are needed for its probabilities, however ordinary they are.
    frequent = most_frequent(telling(after, "toxic_follows", "ordinary_follows"), "n").select("word")
    wanted = frequent.union(often.select("first")).union(often.select("second")).distinct()
    words = wanted.join(after, "word", "left").join(corpus.select("word", F.col("n").alias("corpus_n")), "word", "left").join(before, "word", "left").fillna(0).toPandas().sort_values("word", key=lambda k: k.to_numpy().view(np.uint64))
    keys = words["word"].to_numpy().view(np.uint64)
    shared = (words["corpus_n"].to_numpy() + 1) / ((everything["n"] or 0) + (everything["kinds"] or 0) + 1)
    single, fallback, unseen = {}, {}, {}
    for c in ("toxic", "ordinary"):
        totals = {"follows": max(sums[f"all_{c}_follows"] or 0, 1), "kinds": max(sums[f"kinds_{c}_follows"] or 0, 1)}
        single[c] = kneser_ney({"follows": words[f"{c}_follows"].to_numpy()}, shared, totals)
        unseen[c] = totals["kinds"] / totals["follows"]
        seen = words[f"{c}_n"].to_numpy()
        fallback[c] = np.where(seen > 0, DISCOUNT * words[f"{c}_next"].to_numpy() / np.maximum(seen, 1), 1.0)

    often = often.toPandas()
    first, second = (often[c].to_numpy().view(np.uint64) for c in ("first", "second"))
    a, b, hashed = Model.find(keys, first)[0], Model.find(keys, second)[0], pair_hash(first, second)
    chance = {
        c: np.maximum(often[c].to_numpy() - DISCOUNT, 0) / np.maximum(words[f"{c}_n"].to_numpy()[a], 1) + fallback[c][a] * single[c][b]
        for c in ("toxic", "ordinary")
    }
    order = np.argsort(hashed)
    # Other words have the shared counts alone, so one ratio; all are taken relative to it, and a text without evidence has 0.
    base = np.log(unseen["toxic"] / unseen["ordinary"])
    model = Model(
        keys, np.log(single["toxic"] / single["ordinary"]) - base, np.log(fallback["toxic"] / fallback["ordinary"]),
        hashed[order], np.log(chance["toxic"] / chance["ordinary"])[order] - base, np.zeros(3),
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, model.features(batch.column("text")).T), batch.column("toxic")], names=["one", "mean", "error", "toxic"])

    seen = labelled.where("fitted").select("text", "toxic").mapInArrow(described, "one double, mean double, error double, toxic int").toPandas()
    model.weights = fit_weights(seen[["one", "mean", "error"]].to_numpy(), seen["toxic"].to_numpy()) if len(seen) else np.array([0.0, 1.0, 0.0])
    return model


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; 0.5 and more is toxic.

    Null and empty texts get the score of a text without any evidence. Without
    labelled texts of both classes every score is 0. Repeated rows are scored
    alike; other columns are kept.
    """
    model = fit(docs, labels)
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        if not len(text):
            return pa.array([], pa.float64())
        batch = pa.RecordBatch.from_arrays([text], names=["text"])
        return pa.array(np.concatenate([shared.value.scores(part.column("text")) for part in text_slices(iter([batch]))]))

    return docs.withColumn("toxicity", toxicity(F.coalesce("text", F.lit(""))))
