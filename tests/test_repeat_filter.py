"""Rows without a copy are told apart before whole rows are compared."""

from __future__ import annotations

from collections import Counter

from tally.plans import enrolment_quality as q
from tally.sources.tables import ENROLMENT_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in ENROLMENT_COLUMNS)


def test_copies_are_found_among_rows_that_occur_once(spark):
    rest = (None,) * (len(ENROLMENT_COLUMNS) - 2)
    # The same values in other columns have the same hash, but are no copies.
    rows = [("a", None, *rest), (None, "a", *rest), (None, None, *rest), (None, None, *rest)]
    rows += [(str(i), "b", *rest) for i in range(500)] + [("7", "b", *rest)] * 2
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    counts = Counter(rows)
    flags = {tuple(r[:-1]): r["may_repeat"] for r in q.with_repeat_flag(df).collect()}
    assert all(flags[row] for row, n in counts.items() if n > 1)
    assert sum(flags.values()) < 10
    found = {tuple(r[:-1]): r["n_copies"] for r in q.duplicate_tally_rows(df).collect()}
    assert found == {row: n for row, n in counts.items() if n > 1}
    assert Counter(map(tuple, q.deduplicated_enrolments(df).collect())) == Counter(set(rows))
