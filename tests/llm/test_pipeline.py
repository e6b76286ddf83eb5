"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import random

import corpus_pipeline


def test_one_row_of_each_text_stays(spark):
    """Texts are made up for the test: random words, long enough to count as repeated passages."""
    rng = random.Random(6)
    a, b, c, d = (" ".join("".join(rng.choices("aeiounrst", k=5)) for _ in range(80)) for _ in range(4))
    rows = [(5, a, "x"), (7, a, "x"), (7, b, "x"), (None, c, "x"), (None, c, "x"), (9, d, "x"), (9, d, "x"), (None, d, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    expected = {(5, a, "x"), (7, b, "x"), (None, c, "x"), (9, d, "x")}
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        found = [tuple(r) for r in kept.collect()]
        assert len(found) == 4 and set(found) == expected
        assert {tuple(r) for r in corpus_pipeline.cut_repeats(spark, kept, "").collect()} == expected


def test_stages_leave_no_tables_behind(spark, tmp_path):
    """A written result lets the next stage delete what the stage before it has stored; one still to be computed does not."""
    docs = spark.createDataFrame([(i, f"made-up text {i % 3}") for i in range(6)], "doc_id long, text string")
    left = corpus_pipeline._LEFT
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    first = set(left)
    near = corpus_pipeline.drop_near_copies(spark, kept, "")
    assert first & set(left) and near.count() == 3
    near.write.parquet(str(tmp_path / "near"))
    corpus_pipeline.cut_repeats(spark, spark.read.parquet(str(tmp_path / "near")), "")
    assert not first & set(left)
