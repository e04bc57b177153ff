"""Feed loading checked against a brute-force Python model of the quoting rules."""

from __future__ import annotations

import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from tally.jobs import quarantine_ingest
from tally.plans import feed_ingest as fi
from tally.sources.layouts import ENROLMENT_FEED, SURVEY, SURVEY_TYPED
from tally.sources.tables import ENROLMENT_COLUMNS
from tests.conftest import as_bag
from tests.csv_model import model_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feeds(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    enrol = spark.read.parquet(os.path.join(base, "enrolment_lines.parquet"))
    survey = spark.read.parquet(os.path.join(base, "survey_lines.parquet"))
    model = {
        "enrol": model_records(enrol.toPandas(), "line", multi_line=False, header=False),
        "survey": model_records(survey.toPandas(), "text", multi_line=True, header=True),
    }
    return enrol, survey, model


def test_dropmalformed_loads_match_model(feeds):
    enrol, survey, model = feeds
    want_e = [tuple(v) for _, _, _, v in model["enrol"] if len(v) == 13]
    want_s = [tuple(v) for _, _, _, v in model["survey"] if len(v) == 10]
    assert as_bag(fi.dropmalformed_load(enrol, ENROLMENT_FEED).collect()) == as_bag(want_e)
    assert as_bag(fi.dropmalformed_load(survey, SURVEY).collect()) == as_bag(want_s)


def test_dropmalformed_rows_independent_of_projection(feeds):
    enrol, survey, _ = feeds
    for lines, layout, column in ((survey, SURVEY, "Value"), (enrol, ENROLMENT_FEED, "state")):
        full = fi.dropmalformed_load(lines, layout)
        n = full.count()
        assert full.select(column).count() == n
        assert full.select(column).where(F.col(column).isNull()).count() + full.where(F.col(column).isNotNull()).count() == n


def test_quarantined_records_match_model(feeds):
    enrol, survey, model = feeds
    want_e = [(raw,) for _, _, raw, v in model["enrol"] if len(v) != 13]
    want_s = [(raw,) for _, _, raw, v in model["survey"] if len(v) != 10]
    assert as_bag(fi.quarantined_records(enrol, ENROLMENT_FEED).collect()) == as_bag(want_e)
    assert as_bag(fi.quarantined_records(survey, SURVEY).collect()) == as_bag(want_s)


def _per_file(records, expected, files):
    counts = collections.defaultdict(lambda: [0, 0, None])
    for fname, ln, _, v in records:
        c = counts[fname]
        c[0] += 1
        if len(v) != expected:
            c[1] += 1
            c[2] = ln if c[2] is None else min(c[2], ln)
    return {f: counts[f] for f in files}


def test_strict_load_check_matches_model(feeds):
    enrol, survey, model = feeds
    for lines, layout, recs, n in ((enrol, ENROLMENT_FEED, model["enrol"], 13), (survey, SURVEY, model["survey"], 10)):
        files = [r[0] for r in lines.select("file_name").distinct().collect()]
        per = _per_file(recs, n, files)
        want = [(f, c[0], c[1] == 0, c[2]) for f, c in per.items()]
        got = fi.strict_load_check(lines, layout).collect()
        assert as_bag(got) == as_bag(want)


def test_reconciliation_and_reasons_match_model(feeds):
    enrol, survey, model = feeds
    want = []
    reasons = collections.Counter()
    for name, lines, recs, n in (("enrolment_feed", enrol, model["enrol"], 13), ("enterprise_survey", survey, model["survey"], 10)):
        files = [r[0] for r in lines.select("file_name").distinct().collect()]
        for f, c in _per_file(recs, n, files).items():
            want.append((name, f, c[0], c[0] - c[1], c[1]))
        for _, _, _, v in recs:
            if len(v) != n:
                reasons[(name, "too_few_fields" if len(v) < n else "too_many_fields", len(v))] += 1
    assert as_bag(fi.ingest_count_reconciliation(enrol, survey).collect()) == as_bag(want)
    got = fi.quarantine_reason_breakdown(enrol, survey).collect()
    assert as_bag(got) == as_bag([(*k, v) for k, v in reasons.items()])


def test_typed_survey_ingest_quarantines_values_of_the_wrong_type(feeds, tmp_path):
    _, survey, model = feeds
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    quarantine_ingest(survey, SURVEY_TYPED, good, bad)

    def typed(v):
        """The record's values, or None if the year or the value isn't of its type."""
        year, value = v[0], v[8]
        if year is not None and not (re.fullmatch(r"[+-]?[0-9]+", year) and -(2**31) <= int(year) < 2**31):
            return None
        if value is not None and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
            return None
        return (year and int(year), *v[1:8], value and float(value), v[9], None)

    records = [(raw, typed(v) if len(v) == 10 else None) for _, _, raw, v in model["survey"]]
    spark = survey.sparkSession
    assert as_bag(spark.read.parquet(good).collect()) == as_bag([v for _, v in records if v])
    rejected = spark.read.parquet(bad).select("corrupt_record").collect()
    assert as_bag(rejected) == as_bag([(raw,) for raw, v in records if not v])
    assert len(rejected) > sum(len(v) != 10 for *_, v in model["survey"])


def test_header_drift_matches_model(feeds):
    _, survey, _ = feeds
    headers = {}
    for name, line_no, _, fields in model_records(survey.toPandas(), "text", multi_line=True, header=False):
        headers[name] = min(headers.get(name, (line_no, fields)), (line_no, fields), key=lambda h: h[0])
    declared = list(SURVEY.columns)
    want = [
        (name, len(h), list(h) == declared, [(f or "").lower() for f in h] == [c.lower() for c in declared])
        for name, (_, h) in headers.items()
    ]
    assert as_bag(fi.survey_header_drift(survey).collect()) == as_bag(want)


def test_value_classes_match_model(feeds):
    _, survey, model = feeds

    def value_class(value):
        if value is None or value in ("C", "S"):
            return {None: "empty", "C": "confidential", "S": "suppressed"}[value]
        whole, point, fraction = value.removeprefix("-").partition(".")
        groups = whole.split(",")
        digits = all(re.fullmatch("[0-9]+", part) for part in groups + [fraction] * bool(point))
        if digits and len(groups) == 1:
            return "number"
        grouped = digits and len(groups[0]) <= 3 and all(len(g) == 3 for g in groups[1:])
        return "grouped_number" if grouped else "other"

    want = collections.Counter((v[5], value_class(v[8])) for *_, v in model["survey"] if len(v) == 10)
    assert as_bag(fi.survey_value_classes(survey).collect()) == as_bag([(*k, n) for k, n in want.items()])


def test_header_rows_in_feed_match_model(feeds):
    enrol, _, model = feeds
    want = [
        (name, line_no)
        for name, line_no, _, v in model["enrol"]
        if len(v) == 13 and [(v[i] or "").strip().lower() for i in (0, 3)] == ["date", "state"]
    ]
    assert as_bag(fi.header_rows_in_feed(enrol).collect()) == as_bag(want)


def test_quarantine_ingest_publishes_and_archives(spark, feeds, tmp_path):
    enrol, _, model = feeds
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    first = quarantine_ingest(enrol, ENROLMENT_FEED, good, bad)
    n_good = sum(1 for *_, v in model["enrol"] if len(v) == 13)
    assert (first.loaded, first.good, first.bad) == (len(model["enrol"]), n_good, len(model["enrol"]) - n_good)
    assert first.good_table.archived_to is None
    g = spark.read.parquet(good)
    assert g.columns == [*ENROLMENT_COLUMNS, "corrupt_record"]
    assert g.count() == first.good and g.where("corrupt_record is not null").count() == 0
    assert spark.read.parquet(bad).where("corrupt_record is null").count() == 0
    second = quarantine_ingest(enrol, ENROLMENT_FEED, good, bad)
    assert second.good_table.archived_to is not None and second.good_table.archived_to.startswith(good + "_")
    assert spark.read.parquet(second.good_table.archived_to).count() == first.good
    assert spark.read.parquet(good).count() == first.good


def test_failed_write_keeps_previous_table(spark, tmp_path):
    from tally.sinks.parquet import publish_parquet

    path = str(tmp_path / "t")
    publish_parquet(spark.range(5), path)
    # A division by zero under ANSI mode fails the write after the plan starts.
    failing = spark.range(5).select((F.col("id") / F.lit(0)).alias("x"))
    with pytest.raises(Exception):
        publish_parquet(failing, path)
    assert spark.read.parquet(path).count() == 5
    assert not [p for p in os.listdir(tmp_path) if "_staging" in p]
