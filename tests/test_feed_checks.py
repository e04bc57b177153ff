"""Re-delivery, lateness and late-line checks, and descriptor validation."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tally.plans import feed_checks as fc
from tests.conftest import as_bag
from tests.oracle import duckdb_rows

LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_resent_detection_matches_whole_text_comparison(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = spark.read.parquet(os.path.join(base, "enrolment_lines.parquet"))
    got = fc.resent_file_detection(lines).collect()
    assert as_bag(got) == as_bag(duckdb_rows(base, fc.RESENT_FILE_DETECTION_SQL))


def test_resent_detection_small_cases(spark):
    t0 = dt.datetime(2015, 1, 2, 6, 0)
    later = dt.datetime(2015, 1, 5, 6, 0)
    rows = []
    for name, when in (("enrol_20150101_a.csv", t0), ("enrol_20150101_a_resent.csv", later),
                       ("enrol_20150101_b.csv", later), ("enrol_20150101_c.csv", later)):
        rows += [(name, 1, "x,1", when), (name, 2, "y,2", when), (name, 3, "x,1", when)]
    # The same lines in another order are different content.
    rows += [("enrol_20150101_d.csv", 1, "y,2", later), ("enrol_20150101_d.csv", 2, "x,1", later),
             ("enrol_20150101_d.csv", 3, "x,1", later)]
    # A file that is a prefix of another is different content.
    rows += [("enrol_20150101_e.csv", 1, "x,1", later), ("enrol_20150101_e.csv", 2, "y,2", later)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    got = sorted(tuple(r) for r in fc.resent_file_detection(lines).collect())
    assert got == [
        ("enrol_20150101_a_resent.csv", "enrol_20150101_a.csv", 3),
        ("enrol_20150101_b.csv", "enrol_20150101_a.csv", 3),
        ("enrol_20150101_c.csv", "enrol_20150101_a.csv", 3),
    ]


def test_deduplicated_ingest_loads_each_content_once(spark):
    first, later = dt.datetime(2015, 1, 2, 6, 0), dt.datetime(2015, 1, 5, 6, 0)
    one, two = "20150101,R,A,S,D,SD,411001,F,30,1,0,0,0", '20150101,R,"A, B",S,D,,411001,M,30,2,0,0,0'
    contents = {
        "enrol_20150101_a.csv": (first, [one, two, one, "too,few"]),
        # Sent again under another name; nothing of it is loaded.
        "enrol_20150101_a_resent.csv": (later, [one, two, one, "too,few"]),
        # Shares a line with the first file, but is another file.
        "enrol_20150102_b.csv": (later, [one, ""]),
    }
    rows = [(name, i + 1, line, when) for name, (when, lines) in contents.items() for i, line in enumerate(lines)]
    got = fc.deduplicated_feed_ingest(spark.createDataFrame(rows, LINES_SCHEMA))
    once = tuple(one.split(","))
    quoted = ("20150101", "R", "A, B", "S", "D", None, "411001", "M", "30", "2", "0", "0", "0")
    assert as_bag(got.collect()) == as_bag([once, once, once, quoted])


def test_completeness_of_each_kind_of_delivery(spark):
    when = dt.datetime(2015, 1, 2)
    received = {"whole": 2, "cut": 1, "longer": 3, "unannounced": 1, "withdrawn": 1, "corrected": 2}
    rows = [(name, i + 1, "", when) for name, n in received.items() for i in range(n)]
    announced = [("whole", 2, 1), ("cut", 4, 1), ("longer", 2, 1), ("lost", 5, 1), ("empty", 0, 1),
                 ("withdrawn", 1, 1), ("withdrawn", None, 2), ("corrected", 2, 3), ("corrected", 9, 2)]
    manifests = spark.createDataFrame(
        [(name, n, when + dt.timedelta(hours=h)) for name, n, h in announced],
        "file_name string, n_lines bigint, sent_at timestamp")
    got = fc.feed_file_completeness(spark.createDataFrame(rows, LINES_SCHEMA), manifests)
    assert {tuple(r) for r in got.collect()} == {
        ("whole", 2, 2, 0, "complete"),
        ("cut", 4, 1, 3, "truncated"),
        ("longer", 2, 3, -1, "surplus"),
        ("lost", 5, 0, 5, "not_received"),
        ("empty", 0, 0, 0, "complete"),
        ("unannounced", None, 1, None, "undeclared"),
        ("withdrawn", None, 1, None, "undeclared"),
        ("corrected", 2, 2, 0, "complete"),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_lateness_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = spark.read.parquet(os.path.join(base, "enrolment_lines.parquet"))
    got = fc.feed_arrival_lateness(lines).collect()
    assert as_bag(got) == as_bag(duckdb_rows(base, fc.FEED_ARRIVAL_LATENESS_SQL))


def test_late_tally_lines_small(spark):
    when = dt.datetime(2015, 3, 2, 8, 0)
    good = ",R,A,S,D,SD,411001,F,30,1,0,0,0"
    rows = [
        ("enrol_20150301_x.csv", 1, "20150301" + good, when),
        ("enrol_20150301_x.csv", 2, "20150220" + good, when),
        ("enrol_20150301_x.csv", 3, "20150230" + good, when),  # not a calendar date
        ("enrol_20150301_x.csv", 4, "20150220,too,few", when),
        ("enrol_20150301_x.csv", 5, "", when),
    ]
    got = [tuple(r) for r in fc.late_tally_lines(spark.createDataFrame(rows, LINES_SCHEMA)).collect()]
    assert got == [("enrol_20150301_x.csv", 2, dt.date(2015, 2, 20), dt.date(2015, 3, 1), 9)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_share_by_file_day_matches_model(spark, data_root, folder):
    import collections

    from tests.csv_model import model_records

    lines = spark.read.parquet(os.path.join(data_root, folder, "enrolment_lines.parquet"))
    per_day = collections.defaultdict(lambda: [set(), 0, 0])
    for fname, _, _, vals in model_records(lines.toPandas(), "line", multi_line=False, header=False):
        day = dt.datetime.strptime(fname.split("_")[1], "%Y%m%d").date()
        d = per_day[day]
        d[0].add(fname)
        d[1] += 1
        d[2] += len(vals) != 13
    want = [(day, len(f), n, b, b * 100.0 / n) for day, (f, n, b) in per_day.items()]
    assert as_bag(fc.quarantine_share_by_file_day(lines).collect()) == as_bag(want)
