"""Each enrolment report against its reference SQL, on the sf0.01 tables and the dirty copy."""

from __future__ import annotations

import os

import pytest

from tally.plans import enrolment_reports as r
from tests.conftest import as_bag
from tests.oracle import duckdb_rows

CASES = [
    (r.row_count, r.ROW_COUNT_SQL),
    (r.schema_profile, r.SCHEMA_PROFILE_SQL),
    (r.top_rows_per_agency_text, r.TOP_ROWS_PER_AGENCY_TEXT_SQL),
    (r.top_rows_per_agency, r.TOP_ROWS_PER_AGENCY_SQL),
    (r.rows_per_registrar, r.ROWS_PER_REGISTRAR_SQL),
    (r.state_count, r.STATE_COUNT_SQL),
    (r.districts_per_state, r.DISTRICTS_PER_STATE_SQL),
    (r.sub_districts_per_district, r.SUB_DISTRICTS_PER_DISTRICT_SQL),
    (r.agencies_per_state, r.AGENCIES_PER_STATE_SQL),
    (r.pincode_count, r.PINCODE_COUNT_SQL),
    (r.generated_per_state, r.GENERATED_PER_STATE_SQL),
    (r.top_states_by_generated, r.TOP_STATES_BY_GENERATED_SQL),
    (r.top_districts_by_enrolments, r.TOP_DISTRICTS_BY_ENROLMENTS_SQL),
    (r.rejected_in_states, r.REJECTED_IN_STATES_SQL),
    (r.top_states_by_male_share, r.TOP_STATES_BY_MALE_SHARE_SQL),
    (r.drilldown_female_generated, r.DRILLDOWN_FEMALE_GENERATED_SQL),
    (r.drilldown_female_rejected, r.DRILLDOWN_FEMALE_REJECTED_SQL),
    (r.acceptance_rate, r.ACCEPTANCE_RATE_SQL),
    (r.acceptance_by_age_bucket, r.ACCEPTANCE_BY_AGE_BUCKET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, report, sql):
    base = os.path.join(data_root, folder)
    got = report(spark.read.parquet(os.path.join(base, "enrolments.parquet"))).collect()
    want = duckdb_rows(base, sql)
    assert as_bag(got) == as_bag(want)
