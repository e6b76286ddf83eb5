"""Cuts long CSV texts where records start, so that many tasks can parse one file.

A line break ends a record only outside quotes, and whether a byte lies inside
quotes depends on all before it. So each piece of a file is read for every
state that the text before may have left; following the states from piece to
piece then takes one small row for each.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where a reader is: at the start of a field, within a plain one, within
# quotes, or just after a quote that either ends the field or is doubled.
START, PLAIN, QUOTED, CLOSING = range(4)

_QUOTE = ord('"')
_FIELD_ENDS = b",\r\n"
_OPENING = re.compile(rb'[,\r\n]"')
_BREAK_OR_OPENING = re.compile(rb'[\r\n]|,"')


def csv_reader() -> Callable[..., tuple[int, int]]:
    """The function that follows a text's quotes: (position, state) after reading bytes in a state."""

    # Defined here, like those of cut_at_records, so that it is shipped to the Python workers by value.
    def read_on(data: bytes, state: int, to_record: bool = False) -> tuple[int, int]:
        """(position, state) after reading ``data``; with ``to_record``, only up to the first start of a record (-1 if none)."""
        pattern = _BREAK_OR_OPENING if to_record else _OPENING
        at = 0
        while at < len(data):
            if state == QUOTED:
                at = data.find(b'"', at) + 1
                if at == 0:
                    break
                state = CLOSING
            elif state == CLOSING and data[at] == _QUOTE:
                state, at = QUOTED, at + 1
            elif state == START and data[at] == _QUOTE:
                state, at = QUOTED, at + 1
            else:
                found = pattern.search(data, at)
                if found is None:
                    state = START if data[-1] in _FIELD_ENDS else PLAIN
                    break
                at = found.end()
                if to_record and found.group() in (b"\r", b"\n"):
                    return at, START
                state = QUOTED
        return (-1 if to_record else len(data)), state

    return read_on


def cut_at_records(files: DataFrame, piece: int) -> DataFrame:
    """Sections of whole records of each file, about ``piece`` bytes long.

    ``files`` has path (unique), tab, landed_us and content. Each section has
    them too, content being its own text, with header (the file's first record;
    NULL in the section that starts with it), before (data records in earlier
    sections) and whole (the file has no other record than its header).
    Sections of blank lines alone are left out. A record longer than a piece
    stays in one section.
    """
    read_on = csv_reader()

    def read_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            states = range(4)
            ends = [[read_on(data, s)[1] for s in states] for data in pdf["data"]]
            cuts = [[read_on(data, s, to_record=True)[0] for s in states] for data in pdf["data"]]
            yield pd.DataFrame({"path": pdf["path"], "piece": pdf["piece"], "ends": ends, "cuts": cuts})

    def follow_states(pdf: pd.DataFrame) -> pd.DataFrame:
        """For each piece of a file: where its first record starts, and the piece in which the record before that began."""
        pdf = pdf.sort_values("piece")
        state, owner, rows = START, 0, []
        for path, piece, ends, cuts in zip(pdf["path"], pdf["piece"], pdf["ends"], pdf["cuts"]):
            cut = 0 if piece == 0 else int(cuts[state])
            rows.append((path, piece, cut, owner))
            owner = piece if cut >= 0 else owner
            state = ends[state]
        return pd.DataFrame(rows, columns=["path", "piece", "cut", "owner"])

    def count_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for pdf in batches:
            rows = []
            for path, section, content in zip(pdf["path"], pdf["section"], pdf["content"]):
                first, n = None, 0
                for record in csv.reader(io.StringIO(content, newline="")):
                    if record:
                        first, n = first or record, n + 1
                rows.append((path, section, n, first))
            yield pd.DataFrame(rows, columns=["path", "section", "n", "first"])

    texts = files.select("path", "tab", "landed_us", F.col("content").cast("binary").alias("bytes"))
    last = F.floor((F.length("bytes") - 1) / piece).cast("int")
    numbered = texts.where(F.length("bytes") > 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    data = F.substring("bytes", F.col("piece") * piece + 1, F.lit(piece))
    pieces = numbered.select("path", "tab", "landed_us", "piece", data.alias("data")).repartition("path", "piece")

    read = pieces.select("path", "piece", "data").mapInPandas(read_pieces, "path string, piece int, ends array<int>, cuts array<int>")
    cuts = read.groupBy("path").applyInPandas(follow_states, "path string, piece int, cut int, owner int")
    # The text up to a piece's first record belongs to the record before it.
    head = F.when(F.col("cut") < 0, F.col("data")).otherwise(F.expr("substring(data, 1, cut)"))
    body = F.when(F.col("cut") >= 0, F.expr("substring(data, cut + 1)"))
    parts = F.array(F.struct(F.col("owner").alias("section"), head.alias("part")), F.struct(F.col("piece").alias("section"), body.alias("part")))
    split = pieces.join(cuts, ["path", "piece"]).select("path", "tab", "landed_us", "piece", F.inline(parts))
    # array_join takes strings only, so the bytes are joined as hex digits.
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("piece", "part"))), lambda p: F.hex(p["part"]))
    sections = (
        split.where(F.length("part") > 0)
        .groupBy("path", "section")
        .agg(F.first("tab").alias("tab"), F.first("landed_us").alias("landed_us"), F.decode(F.unhex(F.array_join(in_order, "")), "UTF-8").alias("content"))
    )

    counts = sections.select("path", "section", "content").mapInPandas(count_records, "path string, section int, n long, first array<string>")
    file = "PARTITION BY path ORDER BY section"
    placed = counts.where("n > 0").select(
        "path",
        "section",
        F.expr(f"sum(n) OVER ({file} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)").alias("earlier"),
        F.expr(f"first(first) OVER ({file})").alias("names"),
        (F.expr("sum(n) OVER (PARTITION BY path)") == 1).alias("whole"),
    )
    return sections.join(placed, ["path", "section"]).select(
        "path",
        "tab",
        "landed_us",
        "content",
        F.when(F.col("earlier").isNotNull(), F.col("names")).alias("header"),
        F.coalesce(F.col("earlier") - 1, F.lit(0)).alias("before"),
        "whole",
    )
