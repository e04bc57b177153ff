import os

import pytest

from tally.plans import enrolment_breakdowns as breakdowns
from tally.plans import feed_checks
from tests.conftest import as_bag
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_their_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    for run, sql in (
        (feed_checks.feed_file_completeness_at, feed_checks.FEED_FILE_COMPLETENESS_SQL),
        (breakdowns.agency_rejection_ratio_at, breakdowns.AGENCY_REJECTION_RATIO_SQL),
    ):
        got = run(spark, base).collect()
        assert got and as_bag(got) == as_bag(duckdb_rows(base, sql))
