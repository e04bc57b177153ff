"""Filled-in and misspelt places, and bounds of withheld counts, against plain Python statements.

All tallies are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from tally.plans.disclosure import suppressed_count_bounds
from tally.plans.place_repair import misspelt_place_names, missing_places_filled
from tests.conftest import as_bag

PLACES = "pincode string, state string, district string, sub_district string, n string"


def filled(rows):
    known = defaultdict(set)
    for pincode, *places, _ in rows:
        if None not in places and pincode and len(pincode) == 6 and pincode.isascii() and pincode.isdigit():
            known[pincode].add(tuple(places))
    for pincode, *places, n in rows:
        out = list(places)
        if None in places:
            fits = [k for k in known[pincode] if all(p is None or p.lower() == q.lower() for p, q in zip(places, k))]
            for i in range(3):
                if len({k[i] for k in fits}) == 1:
                    out[i] = fits[0][i]
        yield pincode, *out, n, sum(a is None and b is not None for a, b in zip(places, out))


def test_places_are_filled_from_the_postal_code(spark):
    draw = random.Random(2)
    codes = ["400001", "400002", "40001", "Others", None, "٤٠٠٠٠١"]
    rows = []
    for i in range(400):
        code = draw.choice(codes)
        state = draw.choice(["Goa", "Goa", "Bihar", None])
        rows.append((code, state, draw.choice(["x", "X", None, f"d{code}"]), draw.choice(["p", "q", None]), str(i // 2)))
    rows += [("500000", "A", "b", "c", "1"), ("500000", None, None, None, "2"), ("500000", None, None, None, "2"),
             ("500000", "A", "B", None, "3"), ("500000", "Z", None, None, "4")]
    got = missing_places_filled(spark.createDataFrame(rows, PLACES)).collect()
    assert as_bag(got) == as_bag(list(filled(rows)))
    assert ("500000", "A", "b", "c", "3", 1) in set(map(tuple, got))


def slip(a, b):
    a, b = a.lower(), b.lower()
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) - len(a) == 1
    differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    return len(differ) == 1 or (
        len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    )


def test_misspelt_names_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(6)

    def name():
        return draw.choice(["", "É"]) + "".join(draw.choices("abé", k=draw.randrange(0, 5)))

    rows = [("1", draw.choice(["Goa", "Gao", "Go", "Bihar", None]), draw.choice([name(), "AB", "ba", None]), draw.choice([name(), None]), "1") for _ in range(250)]
    counts = {level: Counter() for level in ("state", "district", "sub_district")}
    for row in rows:
        for depth, level in enumerate(counts, start=2):
            if None not in row[1:depth]:
                counts[level][row[1:depth]] += 1
    expected = []
    for level, names in counts.items():
        for a, b in itertools.combinations(sorted(names), 2):
            if a[:-1] == b[:-1] and slip(a[-1], b[-1]):
                rare, often = (a, b) if names[a] < names[b] else (b, a)
                parents = (*a[:-1], None, None)[:2]
                expected.append((level, *parents, rare[-1], often[-1], names[rare], names[often]))
    assert as_bag(misspelt_place_names(spark.createDataFrame(rows, PLACES)).collect()) == as_bag(expected)
    assert {e[0] for e in expected} == set(counts)


def test_bounds_hold_the_true_counts(spark):
    draw = random.Random(9)
    rows = []
    for district in range(12):
        for sub, gender in itertools.product(["a", "b", "c", None][: 2 + district % 3], ["M", "F", None][: 1 + district % 3]):
            for _ in range(draw.randrange(1, 3)):
                rows.append(("S", f"d{district}" if district else None, sub, gender, draw.choice(["0", "1", "2", "4", "9", "30", "x", "-3"])))
    table = spark.createDataFrame(rows, "state string, district string, sub_district string, gender string, rejected string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in suppressed_count_bounds(table).collect()}

    cells = Counter()
    for *cell, text in rows:
        if text not in ("x", "-3"):
            cells[tuple(cell)] += int(text)
    bounds = {c: (1, 9) for c, n in cells.items() if 1 <= n <= 9}
    changed = True
    while changed:
        changed = False
        # One cell at a time and one total at a time, until nothing closes in any more.
        for cell, part in itertools.product(bounds, (2, 3)):
            others = [c for c in bounds if c != cell and c[:2] == cell[:2] and c[part] == cell[part]]
            withheld = cells[cell] + sum(cells[c] for c in others)
            low = max(bounds[cell][0], withheld - sum(bounds[c][1] for c in others))
            high = min(bounds[cell][1], withheld - sum(bounds[c][0] for c in others))
            changed |= (low, high) != bounds[cell]
            bounds[cell] = (low, high)
    assert got == {c: (cells[c], low, high, low == high) for c, (low, high) in bounds.items()}
    assert all(low <= n <= high for n, low, high, _ in got.values())
    assert {exposed for *_, exposed in got.values()} == {True, False}
