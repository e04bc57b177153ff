"""The count parser against a plain statement of the rule, on random odd text."""

from __future__ import annotations

import random
import re

from tally.functions import age_bucket, parse_count, parse_tally_day

COUNT = re.compile(r"[+-]?[0-9]+")


def count_rule(text):
    if text is None:
        return None
    core = text.strip(" \t\n\x0b\x0c\r")
    if not COUNT.fullmatch(core):
        return None
    value = int(core)
    return value if -(2**63) <= value < 2**63 else None


def _samples():
    rng = random.Random(3)
    pieces = ["0", "7", "12", "+", "-", " ", "\t", ".", "5", "e", "x", "１２", "NA", ",", "9" * 19, "9" * 20]
    out = ["", " ", "+", "-", "1.5", "3e2", " 7", "12 ", "-2", "00", "+0", "9223372036854775807",
           "9223372036854775808", "-9223372036854775808", "-9223372036854775809", None]
    for _ in range(400):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))))
    return out


def test_parse_count_follows_the_rule(spark):
    values = _samples()
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["n"] for r in df.select("v", parse_count("v").alias("n")).collect()}
    assert {v: count_rule(v) for v in values} == got


def test_tally_day_and_age_bucket(spark):
    rows = [("20160229", "5"), ("20150229", "95"), ("2015-03-01", "-1"), ("00000000", None),
            ("201603011", "120"), (" 20160301", "x"), ("20161231", "90")]
    df = spark.createDataFrame(rows, "d string, a string")
    got = [(str(r[0]) if r[0] else None, r[1]) for r in
           df.select(parse_tally_day("d"), age_bucket(parse_count("a"))).collect()]
    assert got == [("2016-02-29", 0), (None, 9), (None, None), (None, None), (None, 9), (None, None),
                   ("2016-12-31", 9)]
