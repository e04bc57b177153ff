"""Approximate reports for tally tables too large for exact distinct counts or sorts.

Each estimate has a stated error bound and does not depend on row order,
repeated rows or partitioning beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import parse_count
from tally.operators.sketches import DEFAULT_CAPACITY, heavy_hitters
from tally.plans.enrolment_reports import over_enrolments

# Relative standard deviation of the HyperLogLog++ distinct counts (5% is five deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Agencies reported by the heavy-hitter ranking.
TOP_AGENCIES = 10


def approx_pincode_count(enrolments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL postal codes (HyperLogLog++)."""
    return enrolments.agg(
        F.approx_count_distinct("pincode", rsd).cast("double").alias("n_pincodes")
    )


def approx_districts_per_state(enrolments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per state (exact set of states), estimated distinct non-NULL districts."""
    return enrolments.groupBy("state").agg(
        F.approx_count_distinct("district", rsd).cast("double").alias("n_districts")
    )


def approx_age_quartiles_by_state(
    enrolments: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per state with a usable age: exact count and approximate quartiles of age.

    Each quartile is an age present in the group; its rank is within
    n / accuracy of the exact rank.
    """
    ages = enrolments.select("state", parse_count("age").alias("age_n")).where(
        F.col("age_n") >= 0
    )
    return (
        ages.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("n_ages"),
            F.percentile_approx("age_n", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        .select(
            "state",
            "n_ages",
            F.col("q")[0].cast("bigint").alias("q1"),
            F.col("q")[1].cast("bigint").alias("q2"),
            F.col("q")[2].cast("bigint").alias("q3"),
        )
    )


def approx_top_agencies_by_generated(
    enrolments: DataFrame, k: int = TOP_AGENCIES, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """The k agencies with the largest estimated cards generated, in one bounded-memory pass.

    Negative counts weigh 0 and the NULL agency is left out. Estimates are
    within total / (capacity + 1) of the truth, so every returned agency's
    true total is at least the exact k-th largest minus that bound.
    """
    weights = enrolments.select(
        "private_agency", F.greatest(parse_count("generated"), F.lit(0)).alias("w")
    )
    estimates = heavy_hitters(weights, "private_agency", "w", capacity)
    top = estimates.orderBy(F.col("est").desc(), F.col("private_agency").asc()).limit(k)
    # The k rows are ranked in one small window; k is a literal bound.
    rank = Window.orderBy(F.col("est").desc(), F.col("private_agency").asc())
    return top.select(
        "private_agency",
        F.col("est").alias("est_generated"),
        F.row_number().over(rank).cast("int").alias("rownum"),
    )


approx_pincode_count_at = over_enrolments(approx_pincode_count)
approx_districts_per_state_at = over_enrolments(approx_districts_per_state)
approx_age_quartiles_by_state_at = over_enrolments(approx_age_quartiles_by_state)
approx_top_agencies_by_generated_at = over_enrolments(approx_top_agencies_by_generated)
