"""Coverage, quality shifts and expected late records against plain Python statements of the rules.

All feed lines and manifest entries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from tally.plans.coverage import feed_coverage_history
from tally.plans.feed_trends import best_periods, expected_late_records, registrar_quality_shifts

LINES = "file_name string, line_no long, line string, received_at timestamp"
START = dt.datetime(2015, 3, 1)


def line(state="S", district="d", pincode="1", agency="a", registrar="r"):
    return f"20150301,{registrar},{agency},{state},{district},s,{pincode},M,30,1,1,1,1"


def at(hours):
    return START + dt.timedelta(hours=hours)


def covered(files, entries, moment):
    """Counting files and their distinct values at a moment, counted anew."""
    names, values = [], [set() for _ in range(4)]
    for name, (received, lines) in files.items():
        sent = sorted((s, n) for f, s, n in entries if f == name and s <= moment)
        if received > moment or (sent and sent[-1][1] is not None and sent[-1][1] > len(lines)):
            continue
        names.append(name)
        for text in lines:
            fields = [f or None for f in text.split(",")]
            if len(fields) != 13 or fields[0] == "date":
                continue
            state, district = fields[3], fields[4]
            for found, value in zip(values, (state, state and district and (state, district), fields[6], fields[2])):
                if value:
                    found.add(value)
    return set(names), [len(v) for v in values]


def test_coverage_equals_a_recount_at_every_moment(spark):
    draw = random.Random(5)
    files, entries = {}, [("never.csv", at(3), 5)]
    for i in range(25):
        lines = [line(draw.choice(["A", "B", "C", ""]), draw.choice(["x", "y", ""]), str(draw.randrange(9)), draw.choice("ab")) for _ in range(draw.randrange(1, 4))]
        lines += draw.choice([[], ["too,few"], ["date,r,z,state,d,s,9,g,a,1,1,1,1"]])
        files[f"f{i}.csv"] = (at(draw.randrange(60)), lines)
        for hour in draw.sample(range(80), draw.randrange(4)):
            entries.append((f"f{i}.csv", at(hour), draw.choice([None, len(lines), len(lines) + 1, len(lines) + 1])))
    rows = [(f, i + 1, t, r) for f, (r, lines) in files.items() for i, t in enumerate(lines)]
    history = feed_coverage_history(
        spark.createDataFrame(rows, LINES), spark.createDataFrame(entries, "file_name string, sent_at timestamp, n_lines long")
    )
    expected, before = [], set()
    for moment in sorted({r for r, _ in files.values()} | {s for _, s, _ in entries}):
        names, counts = covered(files, entries, moment)
        if names != before:
            expected.append((moment, len(names - before), len(before - names), len(names), *counts))
        before = names
    assert sorted(map(tuple, history.collect())) == expected
    assert any(row[2] for row in expected)


def score(n, b, cost):
    return sum(x * math.log(x / n) for x in (b, n - b) if x) - cost


def test_best_periods_against_all_divisions():
    draw = np.random.default_rng(1)
    for _ in range(60):
        days = int(draw.integers(1, 9))
        n = draw.integers(1, 200, days)
        b = draw.binomial(n, draw.choice([0, 0.1, 0.6], days))
        divisions = []
        for k in range(days):
            for cut in itertools.combinations(range(1, days), k):
                edges = [0, *cut, days]
                total = sum(score(n[s:e].sum(), b[s:e].sum(), 5) for s, e in zip(edges, edges[1:]))
                divisions.append((-round(total, 7), k, edges[:-1]))
        assert list(best_periods(n, b, 5)) == min(divisions)[2]


def test_planted_shift_is_found_and_steady_registrars_have_one_period(spark):
    rows = []
    for day in range(20):
        name = f"enrol_{START + dt.timedelta(days=day):%Y%m%d}_x.csv"
        share = 0.3 if 8 <= day < 14 else 0.02
        for i in range(100):
            # The second field keeps its quotes' content, also where the record has a field too many.
            rows.append((name, 3 * i + 1, line(registrar='"r, one"') + (",more" if i < 100 * share else ""), START))
            rows.append((name, 3 * i + 2, line(registrar="steady") if i % 10 else "20150301,steady", START))
            rows.append((name, 3 * i + 3, line(registrar=""), START))
    got = sorted(map(tuple, registrar_quality_shifts(spark.createDataFrame(rows, LINES)).collect()), key=repr)
    day = [(START + dt.timedelta(days=d)).date() for d in range(20)]
    assert got == sorted([
        ("r, one", day[0], day[7], 800, 16, 2.0), ("r, one", day[8], day[13], 600, 180, 30.0),
        ("r, one", day[14], day[19], 600, 12, 2.0), ("steady", day[0], day[19], 2000, 200, 10.0),
        (None, day[0], day[19], 2000, 0, 0.0),
    ], key=repr)


@pytest.mark.parametrize("as_of", [None, START + dt.timedelta(days=9, hours=7)])
def test_expected_records(spark, as_of):
    draw = random.Random(8)
    files = []
    for i in range(80):
        day = draw.randrange(15)
        files.append((day, day * 24 + draw.choice([-5, 3, 20, 30, 50, 80, 130]), draw.randrange(0, 6), i))
    files.append((14, 14 * 24 + 1, 3, 99))
    rows = []
    for day, hour, n, i in files:
        name = f"enrol_{START + dt.timedelta(days=day):%Y%m%d}_{i}.csv"
        rows += [(name, k + 1, f"{i} {k}" if k else "", at(hour)) for k in range(n + 1)]
    copy = [(f.replace(".csv", "_resent.csv"), k, t, r + dt.timedelta(hours=1)) for f, k, t, r in rows if f.endswith("_99.csv")]
    got = expected_late_records(spark.createDataFrame(rows + copy, LINES), as_of).collect()

    end = as_of or START + dt.timedelta(days=15)
    by_day = {}
    for day, hour, n, _ in files:
        if at(hour) < end and n:
            by_day.setdefault(day, []).append((max(0, hour // 24 - day), n))
    age = {d: (end - START - dt.timedelta(days=d)).days - 1 for d in by_day}

    def upto(k, oldest):
        return sum(n for d, entries in by_day.items() if age[d] >= oldest for delay, n in entries if delay <= k)

    growth = [upto(k + 1, k + 1) / upto(k, k + 1) if upto(k, k + 1) else 1 for k in range(40)]
    assert len(got) == len(by_day)
    for r in got:
        day = (r.file_day - START.date()).days
        received = sum(n for _, n in by_day[day])
        expected = received * math.prod(growth[max(0, age[day]):])
        assert (r.age_days, r.n_received) == (age[day], received)
        assert r.n_expected == pytest.approx(expected) and r.complete_pct == pytest.approx(100 * received / expected)
