"""Approximate reports checked against exact answers computed by brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tally.functions import parse_count
from tally.plans import enrolment_estimates as e


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tally(request, spark, data_root):
    return spark.read.parquet(os.path.join(data_root, request.param, "enrolments.parquet"))


def test_pincode_count_within_five_percent(tally):
    exact = tally.where(F.col("pincode").isNotNull()).select("pincode").distinct().count()
    est = e.approx_pincode_count(tally).collect()[0]["n_pincodes"]
    assert abs(est - exact) <= 0.05 * exact


def test_districts_per_state_within_five_percent(tally):
    exact = {
        r["state"]: r["n"]
        for r in tally.groupBy("state").agg(F.count_distinct("district").alias("n")).collect()
    }
    est = {r["state"]: r["n_districts"] for r in e.approx_districts_per_state(tally).collect()}
    assert set(est) == set(exact)
    for state, n in exact.items():
        assert abs(est[state] - n) <= 0.05 * n


def test_age_quartiles_rank_within_one_percent(tally):
    ages = tally.select("state", parse_count("age").alias("a")).where(F.col("a") >= 0).toPandas()
    got = {r["state"]: r for r in e.approx_age_quartiles_by_state(tally).collect()}
    groups = dict(tuple(ages.groupby(ages["state"].fillna("\0null"))))
    assert len(got) == len(groups)
    for key, g in groups.items():
        state = None if key == "\0null" else key
        row = got[state]
        values = sorted(g["a"].tolist())
        n = len(values)
        assert row["n_ages"] == n
        slack = math.ceil(0.01 * n)
        for p, q in ((0.25, row["q1"]), (0.5, row["q2"]), (0.75, row["q3"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_agencies_error_bounds(tally):
    w = tally.select("private_agency", F.greatest(parse_count("generated"), F.lit(0)).alias("w"))
    exact = {
        r["private_agency"]: r["t"] or 0
        for r in w.where(F.col("private_agency").isNotNull())
        .groupBy("private_agency").agg(F.sum("w").alias("t")).collect()
    }
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[9]
    rows = e.approx_top_agencies_by_generated(tally).collect()
    assert len(rows) == 10
    assert sorted(r["rownum"] for r in rows) == list(range(1, 11))
    for r in rows:
        assert abs(r["est_generated"] - exact[r["private_agency"]]) <= 0.001 * total
        assert exact[r["private_agency"]] >= kth - 0.001 * total


def test_heavy_hitters_small_capacity_bound(spark):
    from tally.operators.sketches import heavy_hitters

    rows = [("a", 50.0)] * 4 + [("b", 30.0)] * 3 + [(f"x{i}", 1.0) for i in range(200)] + [(None, 9.0)]
    df = spark.createDataFrame(rows, "k string, w double").repartition(4)
    capacity = 9
    est = {r["k"]: r["est"] for r in heavy_hitters(df, "k", "w", capacity).collect()}
    total = 200 + 90 + 200
    for key, true in (("a", 200.0), ("b", 90.0)):
        assert true - total / (capacity + 1) <= est.get(key, 0.0) <= true
