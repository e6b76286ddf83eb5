"""Long CSV files cut at records, against the csv module on texts made up for the tests."""

import csv
import datetime as dt
import io
import random

from carelake.sources.landed import parse_landed
from carelake.sources.records import CLOSING, PLAIN, QUOTED, START, csv_reader

LANDED = dt.datetime(2025, 1, 6, 2)


def test_states_within_and_after_quotes():
    read_on = csv_reader()
    assert read_on(b'a,"b\n', START)[1] == QUOTED
    assert read_on(b'a,"b"', START)[1] == CLOSING
    assert read_on(b'"x', CLOSING)[1] == QUOTED
    assert read_on(b'a"b', START)[1] == PLAIN
    assert read_on(b'a"\nb', QUOTED, to_record=True) == (3, START)
    assert read_on(b'a""\nb', QUOTED, to_record=True)[0] == -1


def expected(text):
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not records:
        return []
    return [(i + 1, records[0], r) for i, r in enumerate(records[1:])] or [(0, records[0], None)]


def test_many_tasks_read_what_one_would(spark):
    rng = random.Random(4)
    marks = ['"', '"', ",", ",", "\n", "\r\n", "\r", "a", "é", "日本", " ", '""', ',"', '",', '"\n']
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 120))) for _ in range(150)]
    texts += ["", "\n\n", "only,header\n" + "\n" * 40, "h1,h2\n" + '"' + "long\n" * 30 + '",x\n1,2\n', "\n" * 30 + "a,b\n" + "1,2\n" * 20, "no,end,of,line,at,all"]
    landed = spark.createDataFrame([(str(i), "t", LANDED, t) for i, t in enumerate(texts)] + [("none", "t", LANDED, None)], "path string, tab string, landed_at timestamp, content string")
    want = {(str(i), *map(repr, r)) for i, t in enumerate(texts) for r in expected(t)}
    for piece in (7, 1 << 20):
        got = parse_landed(landed, piece).collect()
        assert len(got) == len(want)
        assert {(r.path, repr(r.record_no), repr(r.header), repr(r.fields)) for r in got} == want
        assert {(r.tab, r.landed_at) for r in got} == {("t", LANDED)}
