"""Exports and publishes replace earlier output by archiving it, never by deleting it."""

from __future__ import annotations

import glob
import os

from tally.jobs import report_suite
from tally.sinks.csv_export import export_csv
from tally.sources.tables import ENROLMENT_COLUMNS


def _parts(folder):
    return [p for p in glob.glob(os.path.join(folder, "part-*")) if not p.endswith(".crc")]


def test_export_is_one_headerless_file_and_archives_the_previous(spark, tmp_path):
    path = str(tmp_path / "export")
    rows = [("a, b", 'say "hi"', " padded "), (None, "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    export_csv(df, path)
    assert len(_parts(path)) == 1
    text = open(_parts(path)[0]).read()
    # NULL is an empty field, empty text is "", and blanks are kept as written.
    assert text == '"a, b","say ""hi""", padded \n,"",x\n'
    second = export_csv(df.limit(1), path)
    assert second.archived_to and os.path.isdir(second.archived_to)
    assert len(_parts(path)) == 1 and len(_parts(second.archived_to)) == 1


def test_report_suite_exports_and_rows(spark, tmp_path, data_root):
    tally = spark.read.parquet(os.path.join(data_root, "sf0.001", "enrolments.parquet"))
    out = str(tmp_path / "suite")
    rows = report_suite(tally, out)
    reports = {r["report"] for r in rows.select("report").distinct().collect()}
    assert len(reports) == 16
    exported = spark.read.csv(os.path.join(out, "top_rows_per_agency_text"))
    assert len(exported.columns) == len(ENROLMENT_COLUMNS) + 1
    per_agency = exported.groupBy("_c2").count().collect()
    assert max(r["count"] for r in per_agency) <= 25
    assert spark.read.csv(os.path.join(out, "rows_per_registrar")).count() == \
        tally.select("registrar").distinct().count()


def test_partitioned_publish_prunes_on_read(spark, tmp_path):
    from tally.sinks.parquet import publish_parquet

    path = str(tmp_path / "by_state")
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "state string, n int")
    result = publish_parquet(df, path, partition_by=("state",))
    assert result.counts == {"rows": 3}
    assert sorted(p for p in os.listdir(path) if p.startswith("state=")) == ["state=A", "state=B"]
    back = spark.read.parquet(path).where("state = 'B'")
    assert "PartitionFilters: [isnotnull(state" in back._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in back.select("n", "state").collect()] == [(3, "B")]
