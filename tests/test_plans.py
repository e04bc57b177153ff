"""Physical plans: the shapes the reports rely on to scale."""

from __future__ import annotations

import os

import pytest

from tally.plans import enrolment_breakdowns as b
from tally.plans import enrolment_quality as q
from tally.plans import enrolment_reports as r
from tally.plans.place_names import conformed_enrolments
from tally.plans.place_repair import missing_places_filled


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tally(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "enrolments.parquet"))


def test_top_n_per_group_limits_before_the_shuffle(tally):
    plan = physical(r.top_rows_per_agency(tally))
    assert plan.count("WindowGroupLimit") >= 2  # partial (map side) and final


def test_top_k_is_take_ordered(tally):
    for report in (r.top_states_by_generated, r.top_districts_by_enrolments, r.top_states_by_male_share):
        assert "TakeOrderedAndProject" in physical(report(tally))


def test_drilldown_is_one_plan_with_a_bounded_broadcast(tally):
    plan = physical(r.drilldown_female_generated(tally))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(tally):
    plan = physical(r.top_states_by_generated(tally))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("registrar" not in s and "email_id" not in s for s in schema)


def test_no_python_evaluation_in_reports(tally):
    reports = [r.drilldown_female_rejected, r.acceptance_by_age_bucket, r.schema_profile,
               b.state_scorecard, b.low_acceptance_districts, q.value_quality_profile,
               q.state_name_variants, b.monthly_state_totals]
    for report in reports:
        plan = physical(report(tally))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, report.__name__


def test_filters_reach_the_scan(tally):
    plan = physical(r.rejected_in_states(tally))
    assert "PushedFilters: [In(state" in plan or "PushedFilters: [IsNotNull(state), In(state" in plan


def test_only_rows_to_respell_are_shuffled(tally):
    plan = physical(conformed_enrolments(tally))
    for kind in ("LeftAnti", "LeftSemi"):
        # The rows come straight from the scan to the join that tells them apart.
        rows = plan.split(f"{kind}, BuildRight", 1)[1].split("FileScan", 1)[0]
        assert "Exchange" not in rows


def test_spellings_are_worked_out_once(tally):
    assert "partial_count" not in physical(missing_places_filled(conformed_enrolments(tally)))


def test_complete_places_are_not_looked_up(tally):
    plan = physical(missing_places_filled(tally))
    complete = plan.split("Union", 1)[1].split("FileScan", 1)[0]
    assert "Exchange" not in complete and "Join" not in complete


def test_rejection_ratio_parses_counts_once(tally):
    plan = physical(b.agency_rejection_ratio(tally))
    assert "+- Filter " not in plan.rsplit("partial_sum", 1)[1]


def test_multi_line_parse_shuffles_lines_by_block_and_records_once(spark, data_root):
    import re

    from tally.sources.records import multi_line_records

    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "survey_lines.parquet"))
    plan = physical(multi_line_records(lines))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_block = [e for e in exchanges if "file_name" in e and "block" in e]
    by_record = [e for e in exchanges if "record_line" in e]
    # The line text and a narrow copy of the quote flags are shuffled by (file, block);
    # lines are shuffled once more by record, after map-side assembly.
    assert len(by_block) == 2
    assert len(by_record) == 1
    assert "SortAggregate" in plan or "ObjectHashAggregate" in plan


def test_no_cross_joins_anywhere(spark, data_root):
    import inspect

    from tally.plans import enrolment_estimates, feed_checks, feed_ingest

    base = os.path.join(data_root, "sf0.01")
    tables = {
        "enrolments": spark.read.parquet(os.path.join(base, "enrolments.parquet")),
        "enrolment_lines": spark.read.parquet(os.path.join(base, "enrolment_lines.parquet")),
        "survey_lines": spark.read.parquet(os.path.join(base, "survey_lines.parquet")),
        "lines": spark.read.parquet(os.path.join(base, "enrolment_lines.parquet")),
    }
    checked = 0
    for module in (r, b, q, enrolment_estimates, feed_checks, feed_ingest):
        for name, fn in vars(module).items():
            if name.startswith("_") or name.endswith("_at") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if not params or params[0] not in tables:
                continue
            args = [tables[p] for p in params if p in tables]
            if len(args) != sum(1 for p in params if inspect.signature(fn).parameters[p].default is inspect._empty):
                continue
            plan = physical(fn(*args))
            assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
            checked += 1
    assert checked >= 59
