"""Corpus operators against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re

import pytest
from tokenizers import Tokenizer

from carelake.llm import encoding, exact_dedup, nearest, packing, passages, repeats, sharding, similar, toxicity, url_filter
from carelake.llm.tokens import default_vocabulary

SCHEMA = "doc_id long, text string, uid string, key int"


def word(rng):
    return "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(1, 6)))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random words, shared passages, near copies, repeats, nulls and blanks."""
    rng = random.Random(5)
    shared = " ".join(word(rng) for _ in range(120))
    base = [word(rng) for _ in range(200)]
    texts = [None, "", "  \t", "it's <|endoftext|>  éà 日本 12½\n", "a" * 700, "x y " * 200, "one two three"]
    texts += [" ".join(word(rng) for _ in range(rng.randint(1, 150))) for _ in range(8)]
    texts += [" ".join([word(rng), shared, word(rng)]) for _ in range(3)]
    for k in range(4):
        near = list(base)
        near[k * 40] = "changed"
        texts.append(" ".join(near))
    texts += [texts[8], texts[8].replace(" ", "  ", 1)]
    return [(i, t, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_encoding_and_packing_give_the_library_s_ids(docs, rows):
    library = Tokenizer.from_file(default_vocabulary())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    decoded = {r.doc_id: (r.ids, r.text) for r in encoding.decode(encoding.encode(docs)).collect()}
    assert decoded == {i: (ids[i], t or "") for i, t, *_ in rows}
    packed = packing.pack(docs, longest=64).orderBy("doc_id", "start").collect()
    assert len({r.sequence_id for r in packed}) == len(packed) and all(r.length & (r.length - 1) == 0 and r.length <= 64 for r in packed)
    joined = {}
    for r in packed:
        joined[r.doc_id] = joined.get(r.doc_id, b"") + bytes(r.ids)
    assert joined == {i: b"".join(x.to_bytes(4, "little") for x in [*own, 0]) for i, own in ids.items()}


def test_exact_groups(docs, rows):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()}
    for i, text in normal.items():
        group = [j for j, other in normal.items() if other == text]
        assert got[i] == (min(group), len(group), i == min(group))


def test_repeated_bytes_are_removed(docs, rows):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    starts = {}
    for text in data.values():
        for k in range(len(text) - 199):
            starts[text[k : k + 200]] = starts.get(text[k : k + 200], 0) + 1
    for r in repeats.remove_repeats(docs).collect():
        text = data[r.doc_id]
        covered = {b for k in range(len(text) - 199) if starts[text[k : k + 200]] > 1 for b in range(k, k + 200)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in covered)
        assert sum(s.to - s["from"] for s in r.spans) == len(covered)


def test_earlier_passages_are_removed(docs, rows):
    first = {}
    for i, t, *_ in rows:
        own = words(t)
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    texts = {i: words(t) for i, t, *_ in rows}
    for r in passages.remove_earlier_passages(docs).collect():
        own = texts[r.doc_id]
        covered = {w for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < r.doc_id for w in range(k, k + 50)}
        assert (r.kept, r.n_words, r.n_removed) == (" ".join(w for k, w in enumerate(own) if k not in covered), len(own), len(covered))


def test_rows_repeated_many_times(spark):
    """Made-up texts: two rows that each stand in the table hundreds of times, one without a doc_id, next to near copies of them."""
    rng = random.Random(9)
    own = [word(rng) for _ in range(150)]
    text, near = " ".join(own), " ".join([*own[:100], "other", *own[101:]])
    rows = [(5, text)] * 700 + [(None, near)] * 700 + [(6, near), (7, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, bytes(r.kept), len(r.spans)) for r in repeats.remove_repeats(docs).collect()]
    assert len(left) == 1402 and set(left) == {(5, b"", 1), (None, b"", 1), (6, b"", 1), (7, b"short", 0)}
    kept = [(r.doc_id, r.n_words, r.n_removed) for r in passages.remove_earlier_passages(docs).collect()]
    assert len(kept) == 1402 and set(kept) == {(5, 150, 0), (None, 150, 150), (6, 150, 100), (7, 1, 0)}


def test_similar_documents(docs, rows):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in ((i, words(t)) for i, t, *_ in rows)}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar.components(docs).collect()} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_shards_are_even_and_gapless(docs, rows):
    placed = sharding.shard_by_bytes(docs, 3).orderBy("doc_id").collect()
    assert [r.shard for r in placed] == sorted(r.shard for r in placed)
    for shard in range(3):
        own = [r for r in placed if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in placed) / 3) <= max(r["size"] for r in placed)


def test_nearest_vectors(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.uniform(-2, 2) for _ in range(6)]) for i in range(900)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    got = nearest.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), nearest.F.col("vec_id") % 300 == 0, 7).collect()
    whole = {i: [int(64 * x // 1) for x in v] for i, v in vectors[:900]}
    for q in (0, 300, 600):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        assert [(r.rank, r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]


def test_nearest_of_large_vectors_over_shards(spark, monkeypatch):
    """Scores beyond the exact range of doubles, in several shards, with a row that is there twice."""
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    rng = random.Random(4)
    vectors = [(i, [float(-rng.randrange(10**9)) if i % 3 else float(-rng.randrange(9)) for _ in range(4)]) for i in range(300)]
    vectors.append(vectors[7])
    got = nearest.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), nearest.F.col("vec_id") % 20 == 0, 5, scale=1).collect()
    for q in range(0, 300, 20):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q][1], v)), i) for i, v in vectors if i != q)[:5]
        assert sorted((-r.score, r.vec_id) for r in got if r.query_id == q) == scores


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "http://A.Example.org/es/1?x", "http://example.org/en/12", "http://b.com/de/3", "http://b.com/es/3#y", "http://notorg/", "http://x.org?q"]
    labels = [("http://spam.net/buy/%d" % i, 1) for i in range(30)] + [("http://spam.net/news/%d" % i, 0) for i in range(30)]
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    pages = spark.createDataFrame(list(enumerate(urls + ["http://spam.net/buy/777", "http://spam.net/news/5"])), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, spark.createDataFrame(labels, "url string, bad int")).collect()}
    assert [got[i].rule for i in range(8)] == [None, None, "example.org/es/", "example.org/en/1", "com/de/", None, None, None]
    assert (got[2].host, got[2].path, got[0].host, got[7].path) == ("a.example.org", "/es/1", "", "")
    assert (got[8].verdict, got[9].verdict) == ("block", "allow")


def test_templates_of_hosts_without_labels_and_deep_paths(spark):
    """Every segment counts, and a host that no label names goes by the template on others. Urls are made up for the test."""
    deep = "/".join("abcdefghijkl")
    labels = [(f"http://{h}.org/{deep}/{end}/{i}", int(end == "buy")) for h in "xy" for end in ("buy", "news") for i in range(20)]
    urls = [f"http://new.net/{deep}/buy/9", f"http://new.net/{deep}/news/9", f"http://x.org/{deep}/buy/77", None, "http://long.net" + "/s" * 3000]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    got = url_filter.judge_urls(pages, [], spark.createDataFrame(labels, "url string, bad int")).collect()
    assert sorted((r.page_id, r.verdict) for r in got)[:4] == [(0, "block"), (0, "block"), (1, "allow"), (2, "block")]
    assert len(got) == 6
    assert url_filter.judge_urls(pages.limit(0), []).count() == 0


def test_toxicity_on_held_out_texts(spark):
    """Insults are made up for the test: a few invented words."""
    rng = random.Random(3)
    text = lambda bad: " ".join(rng.choice(["zorg", "blarp", "quonk"]) if bad and rng.random() < 0.15 else word(rng) for _ in range(60))
    made = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in made] + [(None, None), (1000, "")], "doc_id long, text string")
    scored = toxicity.score(docs, spark.createDataFrame([(i, y) for i, _, y in made if i < 450], "doc_id long, toxic int")).collect()
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored if r.doc_id is not None and 450 <= r.doc_id < 600)
    assert right >= 145 and all(r.toxicity < 0.5 for r in scored if not r.text)


def test_toxic_phrase_of_ordinary_words(spark):
    """The phrase is made up for the test: two words that all texts use, next to each other in toxic ones."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(5)) for _ in range(40)]

    def text(bad):
        own = [rng.choice(vocabulary) for _ in range(60)]
        for k in range(0, 60, 20) if bad else ():
            own[k : k + 2] = vocabulary[:2]
        return " ".join(own)

    made = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in made], "doc_id long, text string")
    scored = toxicity.score(docs, spark.createDataFrame([(i, y) for i, _, y in made if i < 450], "doc_id long, toxic int"))
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored.where("doc_id >= 450").collect()) >= 140


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert encoding.encode(none).count() == packing.pack(none).count() == exact_dedup.duplicate_groups(none).count() == 0
    assert sharding.shard_by_bytes(none, 3).count() == similar.components(none).count() == 0
    assert repeats.remove_repeats(none).count() == passages.remove_earlier_passages(none).count() == 0
