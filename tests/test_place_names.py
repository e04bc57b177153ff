"""Conformed place names against a plain Python statement of the rule."""

import collections
import os
import random

import pytest

from tally.plans import place_names
from tally.plans.place_names import conformed_enrolments
from tally.sources.tables import load_enrolments
from tests.conftest import as_bag

LEVELS = ("state", "district", "sub_district")


def conformed(rows):
    rows = [dict(r) for r in rows]
    for row in rows:
        for c in (*LEVELS, "gender"):
            row[c] = row[c] and row[c].strip()
        row["gender"] = row["gender"] and row["gender"].upper()

    def place(row, depth):
        return tuple(row[c] and row[c].lower() for c in LEVELS[:depth])

    spellings = collections.defaultdict(collections.Counter)
    for row in rows:
        for depth, level in enumerate(LEVELS, start=1):
            spellings[place(row, depth)][row[level]] += 1
    chosen = {k: min(c, key=lambda s: (-c[s], s or "")) for k, c in spellings.items()}
    return [
        tuple((row | {c: chosen[place(row, d)] for d, c in enumerate(LEVELS, start=1)}).values())
        for row in rows
    ]


def test_spelling_is_chosen_within_the_parent(spark):
    # Places made up for the test.
    rows = [("Goa", "NORTH", "x", "m "), ("goa ", "North", "X", "F"), ("Goa", "North", None, None),
            (" GOA", None, "x", "m"), ("Bihar", "NORTH", "x", "t"), ("bihar", "NORTH", "x", "t"),
            (None, "north", "y", "M"), (None, "North", "y", "M"), ("Bihar", "NORTH", "x", "t"), ("", "", "", "")]
    table = spark.createDataFrame(rows, "state string, district string, sub_district string, gender string")
    result = conformed_enrolments(table)
    assert as_bag(result.collect()) == as_bag([
        ("Goa", "North", "X", "M"), ("Goa", "North", "X", "F"), ("Goa", "North", None, None),
        ("Goa", None, "x", "M"), ("Bihar", "NORTH", "x", "T"), ("Bihar", "NORTH", "x", "T"),
        (None, "North", "y", "M"), (None, "North", "y", "M"), ("Bihar", "NORTH", "x", "T"), ("", "", "", "")])
    assert as_bag(conformed_enrolments(result).collect()) == as_bag(result.collect())
    assert conformed_enrolments(table.limit(0)).collect() == []


@pytest.mark.parametrize("hashes", [1, place_names.RESPELT_HASHES])
def test_places_that_share_a_hash_are_told_apart(spark, monkeypatch, hashes):
    monkeypatch.setattr(place_names, "RESPELT_HASHES", hashes)
    # Places made up for the test; many rows come twice.
    draw = random.Random(4)
    names = ["Goa", "Goa", "GOA", " goa\u00a0", "Élan", "ÉLAN", "", " ", None]
    rows = [tuple(draw.choice(names) for _ in range(3)) + (draw.choice(["m", "F ", None]),) for _ in range(300)]
    table = spark.createDataFrame(rows * 2, "state string, district string, sub_district string, gender string")
    expected = conformed([r.asDict() for r in table.collect()])
    assert as_bag(conformed_enrolments(table).collect()) == as_bag(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tally_table(spark, data_root, folder):
    table = load_enrolments(spark, os.path.join(data_root, folder))
    expected = conformed([r.asDict() for r in table.collect()])
    assert as_bag(conformed_enrolments(table).collect()) == as_bag(expected)
