"""Reports from shared totals equal the reports computed one by one, for a table and for each file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.plans import enrolment_reports as reports
from tally.plans.file_reports import strict_report_runs
from tally.plans.shared_totals import SUITE_GROUPINGS, suite_reports, totals_by
from tally.sources.layouts import ENROLMENT_FEED, parse_lines
from tests.conftest import as_bag


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_rows_as_the_single_reports(spark, data_root, folder):
    tallies = spark.read.parquet(f"{data_root}/{folder}/enrolments.parquet")
    totals = totals_by(tallies, SUITE_GROUPINGS).cache()
    for name, report in suite_reports(totals).items():
        expected = getattr(reports, name)(tallies)
        assert report.columns == expected.columns
        rows, want = report.collect(), expected.collect()
        assert as_bag(rows) == as_bag(want), name
        if name.startswith(("top_", "generated_")):
            assert [r[0] for r in rows] == [r[0] for r in want]


def test_no_rows(spark, data_root):
    none = spark.read.parquet(f"{data_root}/sf0.001/enrolments.parquet").limit(0)
    found = {n: r.collect() for n, r in suite_reports(totals_by(none, SUITE_GROUPINGS)).items()}
    assert {n: list(map(tuple, rows)) for n, rows in found.items() if rows} == {
        "row_count": [(0,)], "state_count": [(0,)], "pincode_count": [(0,)],
        "rejected_in_states": [(None,)], "acceptance_rate": [(None,)],
    }


def one_file(lines, name):
    """The figures of one file from the single reports."""
    records = parse_lines(lines.where(F.col("file_name") == name), ENROLMENT_FEED).cache()
    if records.where("corrupt_record IS NOT NULL").count():
        return (name, False, *[None] * 7)

    def first_column(report):
        return [r[0] for r in getattr(reports, report)(records).collect()]

    names = ("row_count", "state_count", "top_states_by_generated", "top_districts_by_enrolments",
             "pincode_count", "top_states_by_male_share", "acceptance_rate")
    return (name, True, *[v if n.startswith("top") else v[0] for n in names for v in [first_column(n)]])


def test_each_file_as_if_alone(spark, data_root):
    # Made-up files: one malformed, one empty, one with NULL places and unusable counts.
    def line(state, district, generated, rejected, gender="M", pincode="1"):
        return f"20150101,r,a,{state},{district},s,{pincode},{gender},30,{generated},{rejected},1,1"

    made = {
        "bad.csv": [line("A", "x", 1, 1), "too,few"],
        "empty.csv": ["", ""],
        "nulls.csv": [line("", "", 5, 1), line("", "", 7, "x", "F"), line("B", "y", 5, 5, pincode=""), line("A", "y", "", 2), ""],
        "ties.csv": [line(s, s, 3, 0, pincode=s) for s in "DCBA"],
    }
    rows = [(f, i + 1, t) for f, lines in made.items() for i, t in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    delivered = spark.read.parquet(f"{data_root}/sf0.001/enrolment_lines.parquet").select(*lines.columns)
    clean = [r.file_name for r in delivered.select("file_name").distinct().orderBy("file_name").limit(3).collect()]
    lines = lines.unionByName(delivered.where(F.col("file_name").isin(clean))).cache()
    got = {r.file_name: tuple(r) for r in strict_report_runs(lines).collect()}
    assert got["bad.csv"] == ("bad.csv", False, *[None] * 7)
    assert got["empty.csv"] == ("empty.csv", True, 0, 0, [], [], 0, [], None)
    assert got["nulls.csv"][4] == [None, "B", "A"]
    assert as_bag(got.values()) == as_bag([one_file(lines, name) for name in [*made, *clean]])
