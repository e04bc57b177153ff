"""The line-to-record parser against the brute-force model on random and odd input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tally.sources.records import (
    field_count,
    first_record_lines,
    mark_first_record,
    multi_line_records,
    single_line_records,
    split_fields,
)
from tests.conftest import as_bag
from tests.csv_model import parse_file

SCHEMA = "file_name string, line_no bigint, text string"

# Deliberately awkward lines: quotes in odd places, carriage returns, blanks.
ODD_FILES = {
    "plain.csv": ["a,b,c", "d,e,f"],
    "quoted_break.csv": ['a,"two', 'lines",c', "x,y,z"],
    "crlf.csv": ['h1,h2,h3\r', 'a,"b\r', 'c",d\r', '\r', 'e,f,g\r'],
    "empty_inside.csv": ['a,"', "", '",c'],
    "doubled.csv": ['a,"say ""hi""",c', '"",,""'],
    "stray.csv": ['a,b"c,d', 'a,"b"c,d'],
    "unterminated.csv": ["a,b,c", 'x,"never closed', "more text", "and more"],
    "blank_only.csv": ["", "", ""],
    "spaces.csv": ["   ", " a , b ,c "],
    "quote_only.csv": ['"', '"'],
}


def _rows(files: dict[str, list[str]]):
    return [(name, i + 1, t) for name, lines in files.items() for i, t in enumerate(lines)]


def _model(files):
    out = []
    for name, lines in files.items():
        text = "".join(t + "\n" for t in lines)
        out += [(name, ln, raw, len(vals)) for ln, raw, vals in parse_file(text)]
    return out


def _random_files(seed: int, n_files: int):
    rng = random.Random(seed)
    alphabet = ["a", "b", ",", ",", '"', '"', " ", "\r", "xy"]
    files = {}
    for f in range(n_files):
        lines = []
        for _ in range(rng.randint(1, 12)):
            lines.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))))
        files[f"f{f:03d}.csv"] = lines
    return files


@pytest.mark.parametrize("block_lines", [1, 2, 3, 1 << 20])
def test_multi_line_records_match_model(spark, block_lines):
    files = {**ODD_FILES, **_random_files(7, 150)}
    lines = spark.createDataFrame(_rows(files), SCHEMA)
    recs = multi_line_records(lines, block_lines=block_lines)
    got = recs.select("file_name", "line_no", "record", field_count(F.col("record"))).collect()
    assert as_bag(got) == as_bag(_model(files))


def test_values_match_model(spark):
    files = {**ODD_FILES, **_random_files(11, 100)}
    lines = spark.createDataFrame(_rows(files), SCHEMA)
    names = ["c0", "c1", "c2"]
    got = split_fields(multi_line_records(lines, block_lines=2), names, keep=["file_name", "line_no"])
    want = []
    for name, lines_ in files.items():
        text = "".join(t + "\n" for t in lines_)
        for ln, raw, vals in parse_file(text):
            if len(vals) == 3:
                want.append((name, ln, *vals, 3, None))
            else:
                want.append((name, ln, None, None, None, len(vals), raw))
    assert as_bag(got.collect()) == as_bag(want)


def test_single_line_records_skip_only_empty_lines(spark):
    lines = spark.createDataFrame(_rows({"f.csv": ["a,b", "", "  ", 'x,"y']}), SCHEMA)
    got = single_line_records(lines, text_col="text").select("line_no", "record").collect()
    assert [tuple(r) for r in sorted(got)] == [(1, "a,b"), (3, "  "), (4, 'x,"y')]


def test_first_record_is_header_even_after_blank_lines(spark):
    files = {"h.csv": ["", "\r", "name,value", "a,1"], "none.csv": ["", ""]}
    lines = spark.createDataFrame(_rows(files), SCHEMA)
    recs = multi_line_records(lines, block_lines=1)
    marked = mark_first_record(recs, first_record_lines(lines, "text"))
    got = sorted((r.file_name, r.line_no, r.is_header) for r in marked.collect())
    assert got == [("h.csv", 3, True), ("h.csv", 4, False)]


def test_only_records_with_a_quote_meet_the_pattern(spark):
    records = spark.createDataFrame([("a,b,,",), ('"a,b",c',), ('a"b,c"',), ("",), (None,)], "record string")
    counted = records.select(field_count(F.col("record")).alias("n"))
    assert [r.n for r in counted.collect()] == [4, 2, 2, 1, None]
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.find("WHEN Contains(record") < plan.find("regexp_replace")
