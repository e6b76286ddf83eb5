"""What the corpus operators hold in memory stays near the size of their data."""

import tracemalloc

import numpy as np

from carelake.llm import jobs, repeats
from carelake.llm.anchors import stretches
from carelake.llm.tokens import Coder, default_vocabulary


def peak(function, *args):
    """The result of ``function`` and the most bytes that it held at a time."""
    tracemalloc.start()
    try:
        return function(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_overlapping_stretches_take_little_more_than_their_bytes():
    data = np.random.default_rng(1).integers(0, 256, 1 << 20, np.uint8)
    starts = np.arange(0, len(data) - 400, 70)
    found, most = peak(stretches, data, starts, starts + 336)
    assert all(found[i].as_py() == data[starts[i] : starts[i] + 336].tobytes() for i in (0, 7, len(starts) - 1))
    assert most < 3 * 336 * len(starts)


def test_padded_rows_take_little_more_than_their_bytes():
    data = np.random.default_rng(2).integers(1, 256, 1 << 20, np.uint8)
    starts = np.arange(60_000) * 17
    sizes = np.arange(60_000) % 201
    for step in (1, -1):
        rows, most = peak(repeats.padded, data, starts + 200, sizes, 200, step)
        for i in (0, 5, 199, 59_999):
            at = starts[i] + 200 + step * np.arange(sizes[i])
            assert rows[i].tolist() == data[at].tolist() + [0] * (200 - sizes[i])
        assert most < 5 * rows.nbytes


def test_decoding_builds_no_encoder():
    coder = Coder(default_vocabulary())
    ids = np.array(coder.whole.encode("some made-up text").ids)
    fresh = Coder(default_vocabulary())
    assert fresh.decode(ids, np.array([0, len(ids)])) == ["some made-up text"]
    assert not {"bpe", "whole"} & set(vars(fresh))


def test_digests_run_one_python_step_at_a_time(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a made-up text"), (2, None), (None, "another")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = jobs.token_digests(spark, str(tmp_path))
    assert digests._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.n_tokens > 0 for r in digests.collect()} == {1: True, 2: False, None: True}
