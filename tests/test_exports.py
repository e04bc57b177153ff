import os

import pytest

from tally.functions import parse_count
from tally.plans import enrolment_reports as reports


@pytest.mark.parametrize("name", ["top_rows_per_agency_text", "rows_per_registrar"])
def test_reports_replace_their_csv_export(spark, data_root, scratch_dir, name):
    folder = f"{scratch_dir}/{name}"
    for _ in range(2):
        rows = getattr(reports, f"{name}_at")(spark, f"{data_root}/sf0.001", scratch_dir)
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(files) == 1
        read = spark.read.schema(rows.schema).option("escape", '"').option("multiLine", True).csv(folder)
        assert read.count() == rows.count()
    assert len([f for f in os.listdir(scratch_dir) if f.startswith(f"{name}_")]) == 1


def test_counts_at_the_edges(spark):
    texts = {"\x007": None, "\u00a07\u00a0": 7, " +7\n": 7, "7\x01": None, "-": None, "": None, "٧": None, "12": 12}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_count("t").alias("n"))
    assert {r.t: r.n for r in rows.collect()} == texts
