"""Standing survey figures and their yearly change against a plain Python statement of both."""

import collections
import datetime as dt
import re

import pytest

from tally.plans.survey_figures import survey_current_values, survey_revisions, survey_yearly_change
from tally.sources.layouts import SURVEY
from tests.conftest import as_bag
from tests.csv_model import model_records


def made_lines(spark, files):
    """Survey lines made up for the test: {file: (day of arrival, [(year, units, variable, value)])}."""
    rows = []
    for name, (day, records) in files.items():
        texts = [",".join(SURVEY.columns)]
        texts += [f'{y},T,AA,Industry,{u},{v},Name,Kind,"{x}",G' if x else f"{y},T,AA,Industry,{u},{v},Name,Kind,,G"
                  for y, u, v, x in records]
        arrived = dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)
        rows += [(name, i, text, arrived) for i, text in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, text string, received_at timestamp")


def test_the_latest_delivery_stands(spark):
    lines = made_lines(spark, {
        "b.csv": (1, [("2018", "u", "V1", "5"), ("2018", "u", "V2", "7"), ("2019", "u", "V2", "0")]),
        "a.csv": (2, [("2018", "w", "V1", "1,234.5"), ("2018", "x", "V1", "-10"), ("2018", "u", "V2", "C")]),
        "c.csv": (2, [("2019", "u", "V1", "+1,000"), ("2020", "u", "V2", "4"), ("2021", "u", "V1", "3"),
                      ("2021", "u", "V2", "")]),
    })
    assert as_bag(survey_current_values(lines).collect()) == as_bag([
        ("2018", "AA", "V1", "x", "number", -10.0, 3, 3),
        ("2018", "AA", "V2", "u", "confidential", None, 2, 2),
        ("2019", "AA", "V1", "u", "grouped_number", 1000.0, 1, 1),
        ("2019", "AA", "V2", "u", "number", 0.0, 1, 1),
        ("2020", "AA", "V2", "u", "number", 4.0, 1, 1),
        ("2021", "AA", "V1", "u", "number", 3.0, 1, 1),
        ("2021", "AA", "V2", "u", "empty", None, 1, 1),
    ])
    assert as_bag(survey_yearly_change(lines).collect()) == as_bag([
        ("AA", "V1", 2018, -10.0, None, None, None),
        ("AA", "V1", 2019, 1000.0, -10.0, 1010.0, 10100.0),
        ("AA", "V1", 2021, 3.0, None, None, None),
        ("AA", "V2", 2019, 0.0, None, None, None),
        ("AA", "V2", 2020, 4.0, 0.0, 4.0, None),
    ])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_delivered_files(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/survey_lines.parquet")
    table = lines.toPandas()
    arrived = dict(zip(table.file_name, table.received_at))
    found = collections.defaultdict(list)
    for name, line_no, _, fields in model_records(table, "text", multi_line=True, header=True):
        if len(fields) == len(SURVEY.columns):
            row = dict(zip(SURVEY.columns, fields))
            key = (row["Year"], row["Industry_code_NZSIOC"], row["Variable_code"])
            found[key].append((arrived[name], name, line_no, row["Units"], row["Value"]))
    expected = []
    for key, records in found.items():
        *_, units, value = max(records, key=lambda r: r[:3])
        number = value and re.fullmatch(r"-?\d+(\.\d+)?|[+-]?\d{1,3}(,\d{3})+(\.\d+)?", value, re.ASCII)
        expected.append((*key, units, float(value.replace(",", "")) if number else None,
                         len(records), len({r[4] for r in records})))
    assert as_bag(survey_current_values(lines).drop("value_class").collect()) == as_bag(expected)


def test_revisions_follow_arrivals(spark):
    # Made-up deliveries of one figure and of another that only some files hold.
    def record(code, value):
        return f'2010,a,{code},n,u,V1,v,c,{value},z'

    deliveries = [
        ("b.csv", 1, [record("A", "5"), record("A", "7"), record("B", "")]),
        ("c.csv", 1, [record("A", "7")]),
        ("a.csv", 2, [record("B", ""), "too,few"]),
        ("d.csv", 3, [record("A", "C"), record("B", '"1,000"')]),
        ("e.csv", 4, [record("A", "7"), record("B", '"1,000"')]),
    ]
    rows = [
        (name, i + 1, text, dt.datetime(2011, 1, day))
        for name, day, records in deliveries
        for i, text in enumerate(["Year,header", *records])
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, text string, received_at timestamp")
    got = sorted(tuple(r)[1:2] + tuple(r)[3:] for r in survey_revisions(lines).collect())
    day = [None, *[dt.datetime(2011, 1, d) for d in range(1, 5)]]
    assert got == [
        ("A", 1, "7", day[1], day[3], 2),
        ("A", 2, "C", day[3], day[4], 1),
        ("A", 3, "7", day[4], None, 1),
        ("B", 1, None, day[1], day[3], 2),
        ("B", 2, "1,000", day[3], None, 2),
    ]
