"""Scorecards, breakdowns and quality checks against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tally.plans import enrolment_breakdowns as b
from tally.plans import enrolment_quality as q
from tests.conftest import as_bag
from tests.oracle import duckdb_rows

CASES = [
    (b.state_scorecard, b.STATE_SCORECARD_SQL),
    (b.district_scorecard, b.DISTRICT_SCORECARD_SQL),
    (b.agency_scorecard, b.AGENCY_SCORECARD_SQL),
    (b.registrar_scorecard, b.REGISTRAR_SCORECARD_SQL),
    (b.acceptance_by_state_gender, b.ACCEPTANCE_BY_STATE_GENDER_SQL),
    (b.acceptance_by_age_bucket_gender, b.ACCEPTANCE_BY_AGE_BUCKET_GENDER_SQL),
    (b.acceptance_by_age_bucket_per_state, b.ACCEPTANCE_BY_AGE_BUCKET_PER_STATE_SQL),
    (b.low_acceptance_districts, b.LOW_ACCEPTANCE_DISTRICTS_SQL),
    (b.monthly_state_totals, b.MONTHLY_STATE_TOTALS_SQL),
    (b.daily_totals, b.DAILY_TOTALS_SQL),
    (b.top_pincodes_per_state, b.TOP_PINCODES_PER_STATE_SQL),
    (b.top_agencies_per_state, b.TOP_AGENCIES_PER_STATE_SQL),
    (b.top_districts_by_enrolments_in_state, b.TOP_DISTRICTS_BY_ENROLMENTS_IN_STATE_SQL),
    (b.sub_districts_per_state_district, b.SUB_DISTRICTS_PER_STATE_DISTRICT_SQL),
    (b.geography_dimension, b.GEOGRAPHY_DIMENSION_SQL),
    (q.value_quality_profile, q.VALUE_QUALITY_PROFILE_SQL),
    (q.duplicate_tally_rows, q.DUPLICATE_TALLY_ROWS_SQL),
    (q.deduplicated_enrolments, q.DEDUPLICATED_ENROLMENTS_SQL),
    (q.district_name_collisions, q.DISTRICT_NAME_COLLISIONS_SQL),
    (q.pincode_state_conflicts, q.PINCODE_STATE_CONFLICTS_SQL),
    (q.sub_district_parent_conflicts, q.SUB_DISTRICT_PARENT_CONFLICTS_SQL),
    (q.state_name_variants, q.STATE_NAME_VARIANTS_SQL),
    (q.invalid_tally_dates, q.INVALID_TALLY_DATES_SQL),
    (q.measure_parse_failures_by_state, q.MEASURE_PARSE_FAILURES_BY_STATE_SQL),
    (q.typed_enrolments, q.TYPED_ENROLMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, report, sql):
    base = os.path.join(data_root, folder)
    got = report(spark.read.parquet(os.path.join(base, "enrolments.parquet"))).collect()
    want = duckdb_rows(base, sql)
    assert as_bag(got) == as_bag(want)
