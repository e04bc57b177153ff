"""Reports on a hand-built nine-row tally table whose answers were worked out by hand.

All rows are made up for the test. They cover text against numeric order,
one district name in two states, NULL keys, a NULL and a junk measure and a
zero denominator.
"""

from __future__ import annotations

import pytest

from tally.plans import enrolment_breakdowns as breakdowns
from tally.plans import enrolment_reports as r
from tally.sources.tables import ENROLMENT_COLUMNS

NINE_ROWS = """\
20200101,R1,A1,Maharashtra,Aurangabad,S1,431001,M,5,9,1,0,0
20200101,R1,A1,Maharashtra,Aurangabad,S2,431002,F,25,10,0,1,0
20200102,R1,A1,Maharashtra,Pune,S3,411001,F,29,100,150,1,1
20200102,R2,A2,Bihar,Aurangabad,S4,824101,M,40,30,0,0,0
20200103,R2,A2,Bihar,Patna,S5,800001,F,40,5,15,0,0
20200103,R2,A2,Uttar Pradesh,Agra,S6,Others,M,100,8,2,0,0
20200104,,A3,Uttar Pradesh,Agra,,,M,9,4,,0,0
20200104,R3,,Goa,North Goa,S7,403001,T,,0,0,0,0
20200105,R3,A3,Bihar,Patna,S5,800001,F,61,x,3,0,0
"""


def tally_frame(spark, rows):
    schema = ", ".join(f"{c} string" for c in ENROLMENT_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def nine(spark):
    rows = [tuple(v if v != "" else None for v in line.split(",")) for line in NINE_ROWS.splitlines()]
    return tally_frame(spark, rows)


def as_dict(df, key, value):
    return {row[key]: row[value] for row in df.collect()}


def rounded(d, places=4):
    return {k: (None if v is None else round(v, places)) for k, v in d.items()}


def test_counts_and_profile(nine):
    assert r.row_count(nine).first()["n_rows"] == 9
    profile = [row["n_non_null"] for row in r.schema_profile(nine).orderBy("position").collect()]
    assert profile == [9, 8, 8, 9, 9, 8, 8, 9, 8, 9, 8, 9, 9]
    assert r.schema_profile(nine).first()["data_type"] == "string"
    assert as_dict(r.rows_per_registrar(nine), "registrar", "n_rows") == {"R1": 3, "R2": 3, "R3": 2, None: 0}
    assert r.state_count(nine).first()["n_states"] == 4
    assert r.pincode_count(nine).first()["n_pincodes"] == 8


def test_hierarchy(nine):
    assert as_dict(r.districts_per_state(nine), "state", "n_districts") == {
        "Bihar": 2, "Goa": 1, "Maharashtra": 2, "Uttar Pradesh": 1}
    assert as_dict(r.sub_districts_per_district(nine), "district", "n_sub_districts") == {
        "Agra": 1, "Aurangabad": 3, "North Goa": 1, "Patna": 1, "Pune": 1}
    assert as_dict(r.agencies_per_state(nine), "state", "agencies") == {
        "Bihar": ["A2", "A3"], "Goa": [], "Maharashtra": ["A1"], "Uttar Pradesh": ["A2", "A3"]}


def test_top_rows_text_and_numeric(nine):
    text = as_dict(r.top_rows_per_agency_text(nine, n=1), "private_agency", "generated")
    assert text == {"A1": "9", "A2": "8", "A3": "x", None: "0"}
    numeric = as_dict(r.top_rows_per_agency(nine, n=1), "private_agency", "generated")
    assert numeric == {"A1": "100", "A2": "30", "A3": "4", None: "0"}
    sizes = {row["private_agency"]: row["n"] for row in
             r.top_rows_per_agency(nine, n=2).groupBy("private_agency").count().withColumnRenamed("count", "n").collect()}
    assert sizes == {"A1": 2, "A2": 2, "A3": 2, None: 1}


def test_totals_and_rankings(nine):
    assert [tuple(x) for x in r.generated_per_state(nine).collect()] == [
        ("Maharashtra", 119), ("Bihar", 35), ("Uttar Pradesh", 12), ("Goa", 0)]
    assert [tuple(x) for x in r.top_states_by_generated(nine).collect()] == [
        ("Maharashtra", 119), ("Bihar", 35), ("Uttar Pradesh", 12)]
    assert [tuple(x) for x in r.top_districts_by_enrolments(nine).collect()] == [
        ("Pune", 250), ("Aurangabad", 50), ("Patna", 20)]
    assert r.rejected_in_states(nine, ["Maharashtra", "Uttar Pradesh"]).first()[0] == 153


def test_shares_and_drilldowns(nine):
    male = [(x["state"], round(x["percentage"], 4)) for x in r.top_states_by_male_share(nine).collect()]
    assert male == [("Uttar Pradesh", 120.0), ("Bihar", 60.0), ("Maharashtra", 3.3333)]
    gen = {(x["state"], x["district"]): (round(x["percentage"], 4), x["rownum"])
           for x in r.drilldown_female_generated(nine).collect()}
    assert gen == {("Bihar", "Patna"): (25.0, 1), ("Bihar", "Aurangabad"): (0.0, 2),
                   ("Maharashtra", "Aurangabad"): (50.0, 1), ("Maharashtra", "Pune"): (40.0, 2),
                   ("Uttar Pradesh", "Agra"): (0.0, 1)}
    rej = {(x["state"], x["district"]): (round(x["percentage"], 4), x["rownum"])
           for x in r.drilldown_female_rejected(nine).collect()}
    assert rej == {("Bihar", "Patna"): (90.0, 1), ("Bihar", "Aurangabad"): (0.0, 2),
                   ("Maharashtra", "Pune"): (60.0, 1), ("Maharashtra", "Aurangabad"): (0.0, 2),
                   ("Uttar Pradesh", "Agra"): (0.0, 1)}


def test_acceptance(nine):
    assert round(r.acceptance_rate(nine).first()["percentage"], 4) == 50.3030
    buckets = rounded(as_dict(r.acceptance_by_age_bucket(nine), "age_bucket", "percentage"))
    assert buckets == {0: 130.0, 2: 42.3077, 4: 70.0, 6: None, 9: 80.0, None: None}


def _row(state="S", district="D", gender="M", generated="1", rejected="0", agency="A", age="30"):
    return ("20200101", "R", agency, state, district, "SD", "400001", gender, age, generated, rejected, "0", "0")


def test_fractional_and_large_measures(spark):
    big = str(2**31 + 5)
    df = tally_frame(spark, [_row(generated="1.5"), _row(generated=big), _row(generated=big), _row(generated=" 7")])
    assert r.generated_per_state(df).first()["total_generated"] == 2 * (2**31 + 5) + 7


def test_tie_at_cut_off_breaks_by_key(spark):
    df = tally_frame(spark, [_row(state=s, generated="5") for s in ("B", "A", "D", "C")])
    assert [x["state"] for x in r.top_states_by_generated(df).collect()] == ["A", "B", "C"]
    tied = tally_frame(spark, [_row(generated="5", district=d) for d in ("b", "a")])
    assert [x["district"] for x in r.top_rows_per_agency(tied, n=1).collect()] == ["a"]


def test_apostrophe_and_null_state_in_drilldown(spark):
    rows = [_row(state="Ker'avi", gender="F", district="X"), _row(state="Ker'avi", gender="M"),
            _row(state=None, gender="M", generated="9"), _row(state=None, gender="F", generated="9")]
    df = tally_frame(spark, rows)
    got = r.drilldown_female_generated(df).collect()
    assert {x["state"] for x in got} == {"Ker'avi"}
    assert r.rejected_in_states(df, ["Ker'avi"]).first()[0] == 0


def test_empty_table(spark):
    df = tally_frame(spark, [])
    assert r.row_count(df).first()["n_rows"] == 0
    assert r.state_count(df).first()["n_states"] == 0
    assert r.acceptance_rate(df).first()["percentage"] is None
    assert r.top_states_by_generated(df).count() == 0
    assert r.drilldown_female_generated(df).count() == 0


def test_rejection_ratio_compares_agencies_within_each_group(spark):
    """Made up for the test: two groups of applicants, rejected at 20 % and at 50 % overall."""
    counts = [
        # agency, state, gender, age, generated, rejected
        ("A", "S1", "F", "31", "90", "10"),
        ("B", "S1", "F", "39", "70", "30"),
        ("B", "S2", "F", "31", "5", "5"),
        # Twice the same row counts twice; neither text, a missing count nor one below 0 does.
        ("C", None, "M", "5", "2", "0"),
        ("C", None, "M", "5", "2", "0"),
        ("C", "S1", "F", "31", "x", "9"),
        ("C", "S1", "F", "31", None, "9"),
        ("C", "S1", "F", "31", "9", "-9"),
        (None, "S3", "T", None, "0", "0"),
        # An agency without any usable row is left out.
        ("D", "S1", "F", "31", "x", "1"),
    ]
    rows = [("20200101", "R", a, s, "D", "SD", "1", g, age, gen, rej, "0", "0") for a, s, g, age, gen, rej in counts]
    got = breakdowns.agency_rejection_ratio(tally_frame(spark, rows)).collect()
    assert {r[0]: tuple(r)[1:3] + tuple(v if v is None else round(v, 9) for v in r[3:]) for r in got} == {
        "A": (100, 10, 20.0, 0.5),
        "B": (110, 35, 25.0, 1.4),
        "C": (4, 0, 0.0, None),
        None: (0, 0, 0.0, None),
    }
