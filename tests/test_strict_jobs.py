"""Strict loads stop before anything is published; declared datasets are loaded as declared.

All files and lines are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from tally import jobs
from tally.plans import enrolment_reports as reports
from tally.sources.layouts import ENROLMENT_FEED

GOOD = "20150101,r,a,S,d,s,1,M,30,{},1,1,1"


def feed(spark, *lines):
    rows = [("a.csv", i + 1, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_a_malformed_line_stops_the_job_before_any_report(spark, tmp_path):
    out = str(tmp_path / "out")
    jobs.strict_load(feed(spark, GOOD.format(1)), ENROLMENT_FEED, f"{out}/tallies")
    lines = feed(spark, GOOD.format(2), "", "too,few", "also,too,few")
    with pytest.raises(jobs.MalformedRecord, match="a.csv, line 3: too,few"):
        jobs.strict_report_suite(lines, out)
    assert os.listdir(out) == ["tallies"]
    assert [r.generated for r in spark.read.parquet(f"{out}/tallies").collect()] == ["1"]


def test_a_strict_load_writes_its_columns_only_and_sorts_nothing(spark, tmp_path):
    path = str(tmp_path / "tallies")
    assert jobs.strict_load(feed(spark, GOOD.format(1), GOOD.format(2)), ENROLMENT_FEED, path).count() == 2
    assert spark.read.parquet(path).columns == list(ENROLMENT_FEED.columns)


def test_a_failing_group_leaves_the_later_ones_unrun(spark, tmp_path, monkeypatch):
    def fail(_):
        raise RuntimeError("no profile")

    monkeypatch.setattr(reports, "schema_profile", fail)
    with pytest.raises(RuntimeError, match="no profile"):
        jobs.strict_report_suite(feed(spark, GOOD.format(2)), str(tmp_path))
    assert {f for f in os.listdir(tmp_path) if f.startswith("group_")} == {"group_1"}


FILES = {
    "crlf/a.csv": "h1,h2\r\n1,one\r\n\r\nx,two\r\n",
    "crlf/b.csv": "h\n3,\"a \"\"b\"\"\"\n",
    "strict/a.csv": "1,2\n3\n",
    "tabs/a.tsv": "1.005\tx\n",
}
SPECS = [
    ("typed", "crlf/*.csv", "permissive", ",", True, False, "n - int, word - string", "typed/good", "typed/bad"),
    ("dropped", "crlf/*.csv", "DROPMALFORMED", ",", True, False, "n - int, word - string", "dropped/good", None),
    ("strict", "strict/*.csv", "FAILFAST", ",", False, False, "a - string, b - string", "strict/good", "strict/bad"),
    ("tabs", "tabs/*.tsv", "FAILFAST", "\t", False, False, "a-b - decimal(5,2), c - string", "tabs/good", None),
    ("absent", "none/*.csv", "FAILFAST", ",", False, False, "a - string", "absent/good", None),
    ("unknown", "crlf/*.csv", "LENIENT", ",", True, False, "a - string", "unknown/good", None),
]


def test_declared_datasets(spark, tmp_path):
    for name, text in FILES.items():
        os.makedirs((tmp_path / "in" / name).parent, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    schema = ("dataset string, file_glob string, mode string, delimiter string, header boolean, "
              "multi_line boolean, schema_text string, good_path string, bad_path string")
    specs, out = spark.createDataFrame(SPECS, schema), str(tmp_path / "out")

    def run():
        return {r.dataset: tuple(r)[1:] for r in jobs.ingest_declared(spark, specs, str(tmp_path / "in"), out).collect()}

    def table(path):
        return sorted(map(tuple, spark.read.parquet(f"{out}/{path}").collect()), key=repr)

    expected = {
        "typed": ("published", 3, 2, 1),
        "dropped": ("published", 2, 2, 0),
        "strict": ("aborted", None, None, None),
        "tabs": ("published", 1, 1, 0),
        "absent": ("no_files", None, None, None),
        "unknown": ("invalid", None, None, None),
    }
    assert run() == expected
    # A carriage return before a line feed is no part of the last field, nor a record of its own.
    assert table("typed/good") == [(1, "one", None), (3, 'a "b"', None)]
    assert table("typed/bad") == [(None, None, "x,two")]
    assert not os.path.exists(f"{out}/strict/good") and os.listdir(f"{out}/dropped") == ["good"]
    assert str(table("tabs/good")[0][0]) == "1.01"

    (tmp_path / "in/strict/a.csv").write_text("1,2\n")
    assert run()["strict"] == ("published", 1, 1, 0)
    (tmp_path / "in/strict/a.csv").write_text("1\n")
    assert run()["strict"][0] == "aborted" and table("strict/good") == [("1", "2", None)]
    archives = [f for f in os.listdir(f"{out}/typed") if f.startswith("good_")]
    assert len(archives) == 2
