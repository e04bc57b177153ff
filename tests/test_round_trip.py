"""Exact round trips through the CSV writer and the line-based reader."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tally.jobs import quarantine_ingest
from tally.sources.layouts import ENROLMENT_FEED


def test_ingest_without_bad_records_still_publishes_a_bad_table(spark, tmp_path):
    when = dt.datetime(2015, 1, 2, 6, 0)
    rows = [("enrol_20150101_a.csv", i, f"20150101,R,A,S,D,SD,411001,F,30,{i},0,0,0", when) for i in range(1, 4)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")
    report = quarantine_ingest(lines, ENROLMENT_FEED, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert (report.loaded, report.good, report.bad) == (3, 3, 0)
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert bad.count() == 0 and "corrupt_record" in bad.columns
