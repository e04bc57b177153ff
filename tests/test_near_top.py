"""Only rows that can be among the top rows of their group are sorted."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.operators import near_top
from tally.plans import enrolment_reports as r
from tally.sources.tables import ENROLMENT_COLUMNS


def test_rows_from_the_nth_greatest_value_up_are_kept(spark):
    rows = [("a", "9"), ("a", "8"), ("a", "8"), ("a", "10"), ("a", None), (None, "1"), (None, None), ("b", None)]
    df = spark.createDataFrame(rows, "agency string, generated string")
    kept = near_top(df, ["agency"], F.col("generated"), 2).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [*rows[:3], *rows[5:]]))


def test_top_rows_are_cut_before_they_are_sorted(spark):
    df = spark.createDataFrame([("1",) * len(ENROLMENT_COLUMNS)], ", ".join(f"{c} string" for c in ENROLMENT_COLUMNS))
    for report in (r.top_rows_per_agency, r.top_rows_per_agency_text):
        plan = report(df)._jdf.queryExecution().optimizedPlan().toString()
        # The window over whole rows stands above the join that cuts them.
        assert "_least" in plan and plan.index("WindowGroupLimit") < plan.index("Join")
