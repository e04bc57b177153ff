"""A publish of two tables that is stopped anywhere leaves a matching pair after recovery."""

import os

import pytest
from pyspark.sql import functions as F

from tally.sinks import parquet as sink


@pytest.fixture()
def tables(spark, tmp_path):
    paths = (str(tmp_path / "bad"), str(tmp_path / "good"))

    def rows(version, n):
        return spark.range(n).select(F.lit(version).alias("version"), "id", (F.col("id") % 3 == 0).alias("odd"))

    def found():
        return [sorted({r.version for r in spark.read.parquet(p).collect()}) for p in paths]

    return paths, rows, found


def test_stopped_before_both_tables_are_complete(spark, tables):
    paths, rows, found = tables
    sink.publish_split(rows("first", 9), "odd", *paths)
    sink.stage_pair(rows("second", 9), "odd", paths[1])
    assert not sink.recover_pair(spark, *paths)
    assert found() == [["first"], ["first"]]
    sink.publish_split(rows("third", 9), "odd", *paths)
    assert found() == [["third"], ["third"]]


@pytest.mark.parametrize("stop", ["before the first rename", "an old table is gone", "between the tables", "after both"])
def test_stopped_while_switching(spark, tables, stop):
    paths, rows, found = tables
    sink.publish_split(rows("first", 9), "odd", *paths)
    pair = sink.complete_pair(spark, sink.stage_pair(rows("second", 9), "odd", paths[1]), paths[1])
    if stop == "an old table is gone":
        sink.archive_existing(spark, paths[0])
    elif stop != "before the first rename":
        sink.install(spark, pair.side(True), paths[0])
        assert found() == [["second"], ["first"]]
        if stop == "after both":
            sink.install(spark, pair.side(False), paths[1])
    assert sink.recover_pair(spark, *paths)
    assert found() == [["second"], ["second"]]
    assert not sink.recover_pair(spark, *paths)
    archives = [f for f in os.listdir(os.path.dirname(paths[0])) if f.startswith(("bad_", "good_"))]
    assert len(archives) == 2
    # The next publish recovers by itself.
    sink.complete_pair(spark, sink.stage_pair(rows("third", 9), "odd", paths[1]), paths[1])
    sink.publish_split(rows("fourth", 0), "odd", *paths)
    assert found() == [[], []]
    assert len([f for f in os.listdir(os.path.dirname(paths[0])) if f.startswith(("bad_", "good_"))]) == 6


def test_a_pair_can_be_dropped(spark, tables):
    paths, rows, found = tables
    sink.publish_split(rows("first", 9), "odd", *paths)
    pair = sink.stage_pair(rows("second", 9), "odd", paths[1], {"odd": F.count_if("odd")})
    assert pair.counts == {"odd": 3}
    sink.discard_pair(spark, pair)
    assert found() == [["first"], ["first"]] and len(os.listdir(os.path.dirname(paths[0]))) == 2
