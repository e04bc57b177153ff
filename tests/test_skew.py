"""Results do not change with partitioning, also when one key holds most rows.

The tally rows are made up for the test: one agency and one state hold most
of them, with ties at the cut-offs and NULL keys.
"""

from __future__ import annotations

import pytest

from tally.plans import enrolment_breakdowns as b
from tally.plans import enrolment_reports as r
from tally.sources.tables import ENROLMENT_COLUMNS
from tests.conftest import as_bag


def _rows():
    rows = []
    for i in range(600):
        rows.append(("20150101", "R1", "HOT", "Big", f"D{i % 7}", f"S{i % 13}", str(400000 + i % 50),
                     "M" if i % 3 else "F", str(i % 95), str(i % 11), str(i % 2), "0", "0"))
    for i in range(40):
        agency = None if i % 10 == 0 else f"A{i % 4}"
        rows.append(("20150102", None, agency, None if i % 9 == 0 else "Small", "D1", None, None,
                     "F", "x" if i % 5 == 0 else "40", "5", None if i % 6 == 0 else "1", "0", "0"))
    return rows


REPORTS = [
    r.top_rows_per_agency, r.top_rows_per_agency_text, r.drilldown_female_generated,
    r.top_states_by_male_share, r.agencies_per_state, b.top_pincodes_per_state,
    b.top_agencies_per_state, b.agency_scorecard, b.state_scorecard,
]


@pytest.mark.parametrize("report", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_partitioning_does_not_change_results(spark, report):
    schema = ", ".join(f"{c} string" for c in ENROLMENT_COLUMNS)
    df = spark.createDataFrame(_rows(), schema)
    one = report(df.repartition(1)).collect()
    many = report(df.repartition(16, "district")).collect()
    assert as_bag(one) == as_bag(many)


def test_hot_agency_keeps_exactly_n_rows(spark):
    schema = ", ".join(f"{c} string" for c in ENROLMENT_COLUMNS)
    df = spark.createDataFrame(_rows(), schema).repartition(16)
    counts = {row["private_agency"]: row["count"] for row in
              r.top_rows_per_agency(df).groupBy("private_agency").count().collect()}
    assert counts["HOT"] == 25
    assert counts[None] == 4
