"""Streaming jobs on small hand-built deliveries, stopped and restarted between them.

All file contents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from tally.plans.feed_ingest import dropmalformed_load
from tally.sources.layouts import ENROLMENT_FEED, SURVEY
from tally.streaming import feeds
from tests.conftest import as_bag

HEADER = "Year,Industry_aggregation_NZSIOC,Industry_code_NZSIOC,Industry_name_NZSIOC,Units,Variable_code,Variable_name,Variable_category,Value,Industry_code_ANZSIC06"
SURVEY_FILES = {
    "survey_2016_a.csv": [HEADER, "2016,L1,AA,Farming,Dollars,V1,Income,Perf,1,G", '2016,L1,BB,"Two\r', 'lines",Dollars,V1,Income,Perf,"1,234",G', "2016,short"],
    "survey_2017_b.csv": ["year,x,y,z,u,v,w,c,value,k\r", "2017,L2,CC,Retail,Dollars,V2,Costs,Perf,C,G\r", "\r", "2017,L2,DD,Too,long,a,b,c,d,e,f\r"],
    "survey_2018_c.csv": [HEADER],
}


def _feed_line(day: str, state: str, generated: str) -> str:
    return f"{day},R,A,{state},D,SD,400001,F,30,{generated},1,0,0"


FEED_FILES = {
    "enrol_20150101_a.csv": [_feed_line("20150101", "S1", "5"), _feed_line("20150101", "S2", "x"), "bad,line"],
    "enrol_20150105_b.csv": [_feed_line("20150105", "S1", "7"), "", _feed_line("20141231", "S2", "2")],
    "enrol_20150120_c.csv": [_feed_line("20150120", "S1", "1")],
    "enrol_20150121_d.csv": [_feed_line("20150120", "S2", "3")],
    "enrol_20150122_e.csv": [_feed_line("20150104", "S1", "4")],
}


def _write_csv(folder, name, lines, when):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write("".join(t + "\n" for t in lines))
    os.utime(path, (when, when))


# Arrival time of each feed delivery: noon of its file day, the last one late.
ARRIVALS = {
    "enrol_20150101_a.csv": dt.datetime(2015, 1, 1, 12),
    "enrol_20150105_b.csv": dt.datetime(2015, 1, 5, 12),
    "enrol_20150120_c.csv": dt.datetime(2015, 1, 20, 12),
    "enrol_20150121_d.csv": dt.datetime(2015, 1, 21, 12),
    "enrol_20150122_e.csv": dt.datetime(2015, 1, 22, 12),
}


def _write_lines(folder, name, lines, when, received=None):
    path = os.path.join(folder, name.replace(".csv", ".parquet"))
    stamp = received or ARRIVALS[name]
    pd.DataFrame({
        "file_name": name, "line_no": range(1, len(lines) + 1), "line": lines,
        "received_at": [stamp] * len(lines),
    }).astype({"line_no": "int64"}).to_parquet(path, index=False, coerce_timestamps="us")
    os.utime(path, (when, when))


def _lines_frame(spark, files, text_col):
    rows = [(n, i + 1, t, dt.datetime(2016, 1, 1)) for n, ls in files.items() for i, t in enumerate(ls)]
    return spark.createDataFrame(rows, f"file_name string, line_no bigint, {text_col} string, received_at timestamp")


@pytest.fixture()
def work(tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    return str(tmp_path), str(landing)


def test_csv_survey_stream_restarts_to_the_batch_result(spark, work):
    root, landing = work
    names = sorted(SURVEY_FILES)
    for run, batch in enumerate((names[:1], names[1:])):
        for i, name in enumerate(batch):
            _write_csv(landing, name, SURVEY_FILES[name], 1_500_000_000 + 100 * run + i)
        q = feeds.start_csv_quarantine_stream(spark, landing, SURVEY, f"{root}/good", f"{root}/bad",
                                              f"{root}/cp", files_per_batch=1)
        q.awaitTermination()
        assert q.exception() is None
    good = feeds.read_ingested(spark, f"{root}/good").drop("corrupt_record")
    want = dropmalformed_load(_lines_frame(spark, SURVEY_FILES, "text"), SURVEY)
    assert as_bag(good.collect()) == as_bag(want.collect())
    bad = feeds.read_ingested(spark, f"{root}/bad").select("corrupt_record")
    assert sorted(r[0] for r in bad.collect()) == ["2016,short", "2017,L2,DD,Too,long,a,b,c,d,e,f"]


def test_running_totals_and_watermark(spark, work):
    root, landing = work
    names = sorted(FEED_FILES)
    for run, batch in enumerate((names[:2], names[2:])):
        for i, name in enumerate(batch):
            _write_lines(landing, name, FEED_FILES[name], 1_500_000_000 + 100 * run + i)
        for start in (
            lambda: feeds.start_state_totals_stream(spark, landing, f"{root}/states", f"{root}/cp1", 1),
            lambda: feeds.start_daily_totals_stream(spark, landing, f"{root}/days", f"{root}/cp2", 1),
            lambda: feeds.start_watermarked_daily_totals(spark, landing, f"{root}/final", f"{root}/cp3",
                                                         allowed_lateness=dt.timedelta(days=3),
                                                         files_per_batch=1),
        ):
            q = start()
            q.awaitTermination()
            assert q.exception() is None
    states = {r["state"]: tuple(r)[1:] for r in feeds.read_latest_totals(spark, f"{root}/states").collect()}
    assert states == {"S1": (4, 17, 4), "S2": (3, 5, 3)}
    days = {r["tally_day"]: r["n_records"] for r in feeds.read_latest_totals(spark, f"{root}/days").collect()}
    assert days == {dt.date(2015, 1, 1): 2, dt.date(2015, 1, 5): 1, dt.date(2014, 12, 31): 1,
                    dt.date(2015, 1, 20): 2, dt.date(2015, 1, 4): 1}
    final = {r["tally_day"]: tuple(r)[1:] for r in feeds.read_ingested(spark, f"{root}/final").collect()}
    # A day closes three days after it ends, in arrival time. The 2014-12-31 line
    # arrived on 2015-01-05 and the 2015-01-04 line on 2015-01-22, both after
    # their day closed, so they are dropped; 2015-01-20 is still open when the
    # last delivery (2015-01-22 noon) arrives, so it is not final yet.
    assert final == {dt.date(2015, 1, 1): (2, 5, 2), dt.date(2015, 1, 5): (1, 7, 1)}


def test_running_totals_keep_few_state_stores(spark, work):
    """However many partitions the session shuffles into; its own setting stays as it was."""
    root, landing = work
    name, setting = min(FEED_FILES), "spark.sql.shuffle.partitions"
    _write_lines(landing, name, FEED_FILES[name], 1_500_000_000)
    before = spark.conf.get(setting)
    spark.conf.set(setting, 20)
    try:
        query = feeds.start_daily_totals_stream(spark, landing, f"{root}/days", f"{root}/cp")
        assert spark.conf.get(setting) == "20"
        query.awaitTermination()
    finally:
        spark.conf.set(setting, before)
    assert query.exception() is None
    stores = [s for s in os.listdir(f"{root}/cp/state/0") if s.isdigit()]
    assert len(stores) == feeds.TOTALS_PARTITIONS < 20
    assert feeds.read_latest_totals(spark, f"{root}/days").first()["n_records"] == 2


@pytest.mark.parametrize("files_per_batch", [1, 2, 10])
def test_closed_days_do_not_depend_on_batches(spark, work, files_per_batch):
    """Files with equal arrival times, and files that land out of order while their day is open."""
    root, landing = work
    same, later = dt.datetime(2015, 1, 3), dt.datetime(2015, 1, 4)
    deliveries = [(f"{i}.csv", same if i < 5 else later - dt.timedelta(hours=i)) for i in range(10)]
    deliveries.append(("last.csv", dt.datetime(2015, 2, 1)))
    for run, part in enumerate((deliveries[:6], deliveries[6:])):
        for i, (name, received) in enumerate(part):
            _write_lines(landing, name, [_feed_line("20150101", "S1", "5")], 1_500_000_000 + 100 * run + i, received)
        query = feeds.start_watermarked_daily_totals(
            spark, landing, f"{root}/final", f"{root}/cp", dt.timedelta(days=3), files_per_batch)
        query.awaitTermination()
        assert query.exception() is None
    got = feeds.read_ingested(spark, f"{root}/final").collect()
    assert [(r.tally_day, r.n_records) for r in got] == [(dt.date(2015, 1, 1), 10)]


def test_closed_days_leave_the_running_totals(spark, work):
    """One file a batch for ten days: each batch keeps its open days only, and no day is closed twice."""
    root, landing = work
    first = dt.datetime(2015, 1, 1, 12)
    for i in range(10):
        received = first + dt.timedelta(days=i)
        lines = [_feed_line(f"{received:%Y%m%d}", "S1", "5"), _feed_line("20150101", "S1", "7")]
        # The sixth file holds no valid record; the last but one arrives out of order.
        lines = ["short"] if i == 5 else lines
        received -= dt.timedelta(days=6 if i == 8 else 0)
        _write_lines(landing, f"{i}.csv", lines, 1_500_000_000 + i, received)
    query = feeds.start_watermarked_daily_totals(
        spark, landing, f"{root}/final", f"{root}/cp", dt.timedelta(days=1), files_per_batch=1)
    query.awaitTermination()
    assert query.exception() is None
    final = {r.tally_day.day: (r.n_records, r.total_generated) for r in feeds.read_ingested(spark, f"{root}/final").collect()}
    # 1 January closes as 3 January begins, and the lines of 1 and 2 January came by then.
    assert final == {1: (3, 19), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 7: (1, 5), 8: (1, 5)}
    assert feeds.read_ingested(spark, f"{root}/final").count() == len(final)
    # The last batch saw the days open before it, its own day and another late line.
    last = spark.read.parquet(f"{root}/cp-open-days/{feeds.BATCH_COLUMN}=9").where("tally_day IS NOT NULL")
    assert sorted(r.tally_day.day for r in last.collect()) == [1, 7, 8, 9, 10]


def test_a_batch_that_is_run_again_replaces_all_its_rows(spark, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    write = feeds._batch_writer(ENROLMENT_FEED, good, bad)
    rows = [("a.csv", 1, _feed_line("20150101", "S1", "5")), ("a.csv", 2, "bad,line")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    write(lines, 3)
    assert feeds.read_ingested(spark, bad).count() == 1
    write(lines.where("line_no = 1"), 3)
    assert feeds.read_ingested(spark, good).count() == 1
    assert feeds.read_ingested(spark, bad).count() == 0
