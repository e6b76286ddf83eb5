"""Phrases, near vectors and ranked search against brute force, on small made-up tables with odd rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carelake.llm import collocations, lexical, metric_join

DOCS = "doc_id long, text string, lang string, phrase int, n string, words string, score string"


def clashing(rows):
    """(doc_id, text, lang) with columns named like the operators' own."""
    return [(*r, 1, "n", "w", "s") for r in rows]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, so that phrases repeat; nulls, blanks and repeated rows among them."""
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "new", "york", "été", "x1", "rare", "old", "town"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for _ in range(n))
    made = [(i, text(rng.randint(0, 300)), rng.choice(["en", "de", None])) for i in range(60)]
    made += [(60, None, "en"), (61, "", None), (62, " ,. \n", "fr"), (63, "of the new york town " * 400, "en"), (64, "zz " * 50, "und")]
    return made + [made[3], made[3]]


def brute_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][words[i : i + n]] += 1
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in often.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in often.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("spread_from", [1, 40, 10**9])
def test_phrases(spark, rows, spread_from):
    docs = spark.createDataFrame(clashing(rows), DOCS)
    for top in (2000, 7):
        got = collocations.phrases(docs, top=top, spread_from=spread_from).collect()
        assert sorted(map(tuple, got)) == brute_phrases(rows, 30, top)


def test_phrase_counts_do_not_depend_on_buckets(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "BUCKET_ROWS", 300)
    got = collocations.phrases(spark.createDataFrame(clashing(rows), DOCS).repartition(5), spread_from=500).collect()
    assert sorted(map(tuple, got)) == brute_phrases(rows, 30, 2000)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_search(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t, *_ in docs if i is not None]
    documents, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    texts = defaultdict(set)
    for item, text in items:
        texts[item].update(terms(text))
    found = []
    for item, own in texts.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * documents // words if words else 10
            scores.append((-sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t]), i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(found)


@pytest.mark.parametrize("shard_bytes", [1 << 10, 8 << 20])
def test_search(spark, shard_bytes, monkeypatch):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("aeilnrst") for _ in range(rng.randint(1, 3))) for _ in range(300)]
    pick = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.03)), 299)] for _ in range(n))
    docs = [(i, pick(rng.randint(1, 80)), "en") for i in range(700)]
    docs += [(700, None, "en"), (701, "--", "en"), (702, "été-Ünter42", "en"), (None, "no id", "en"), docs[5], (703, pick(9000), None)]
    items = [(i, pick(12)) for i in range(25)] + [(30, None), (31, "?!"), (32, "unseen9"), (33, "ÉTÉ été ünter42 Ünter42"), (1, "aa aa"), (34, docs[8][1])]
    monkeypatch.setattr(lexical, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical, "QUERY_BYTES", 200)
    monkeypatch.setattr(lexical, "BLOCK", 8)
    got = lexical.search(spark.createDataFrame(clashing(docs), DOCS).coalesce(2), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute_search(docs, items, 10)


def brute_links(rows, cosine):
    usable = {k: np.array(v) / np.linalg.norm(v) for k, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    linked = {k: [j for j, w in usable.items() if j != k and rows[j][2] == rows[k][2] and len(w) == len(v) and w @ v >= cosine] for k, v in usable.items()}
    found = []
    for k, (own, *_) in enumerate(rows):
        reached, waiting = {k}, [k]
        while waiting:
            new = set(linked.get(waiting.pop(), ())) - reached
            reached |= new
            waiting += new
        component = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
        found.append((own, len(linked.get(k, ())), component, own == component))
    return sorted(found, key=str)


@pytest.mark.parametrize("cell_rows", [10, 60, 8000])
def test_near_vectors(spark, cell_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 5))
    made = [(i, (centres[i % 12] + rng.normal(size=5) * 0.1 * (i % 3)).tolist(), None if i % 50 == 0 else int(i % 7 == 0)) for i in range(400)]
    made += [(400 + i, made[1][1], 0) for i in range(40)]
    made += [(500, None, 1), (501, [], 1), (502, [0.0] * 5, 1), (503, [float("nan")] + [1.0] * 4, 1), (504, [None] + [1.0] * 4, 1), (505, [1.0, 2.0], 1), (506, [2.0, 4.0], 1)]
    made += [made[1], (None, made[2][1], made[2][2]), (None, [9.0, -9.0, 9.0, -9.0, 0.1], 1), (507, [1e200] * 5, 1), (508, [3e200] * 5, 1)]
    vectors = spark.createDataFrame(made, "vec_id long, embedding array<double>, label int").withColumn("node", metric_join.F.lit("clash"))
    got = metric_join.near_vectors(vectors, cell_rows=cell_rows).collect()
    assert sorted(map(tuple, got), key=str) == brute_links([(i, [x / 1e200 if abs(x or 0) > 1e100 else x for x in v] if v else v, label) for i, v, label in made], 0.98)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert collocations.phrases(docs).count() == lexical.search(docs, items).count() == lexical.search(docs, items.limit(0)).count() == 0
    assert metric_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
