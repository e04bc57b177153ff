"""Totals that several reports share: many groupings of the tally table from one scan.

`totals_by` computes all groupings at once (grouping sets), so the table is read and its
counts are parsed once. `suite_reports` derives the reports that need no whole rows from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import percentage, share_sum
from tally.operators import drilldown, top_k
from tally.plans.enrolment_reports import DEFAULT_REJECTED_STATES, TOP_K, typed_measures

#: The groupings that the report suite needs.
SUITE_GROUPINGS = (
    ("registrar",),
    ("state", "district"),
    ("district", "sub_district"),
    ("state", "private_agency"),
    ("pincode",),
)
MEASURES = ("n_rows", "generated", "rejected", "enrolments", "generated_m", "generated_f")


def totals_by(tallies: DataFrame, groupings: Sequence[Sequence[str]]) -> DataFrame:
    """One row per grouping and combination of its keys, with the sums of MEASURES.

    `grouping` is the grouping's place in `groupings`. Keys outside a grouping are NULL in its
    rows; NULL among its own keys is a value.
    """
    keys = list(dict.fromkeys(k for g in groupings for k in g))
    typed = typed_measures(tallies.select(*{*keys, "gender", "age", "generated", "rejected"}))
    # grouping_id has a bit for each key that a row is not grouped by, the first key's highest.
    masks = {sum(1 << i for i, k in enumerate(reversed(keys)) if k not in g): n for n, g in enumerate(groupings)}
    place = F.create_map(*[F.lit(v).cast("long") for pair in masks.items() for v in pair])
    totals = typed.groupingSets([[F.col(k) for k in g] for g in groupings], *keys).agg(
        F.grouping_id(*keys).alias("grouping"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("gen_n").alias("generated"),
        F.sum("rej_n").alias("rejected"),
        F.sum("enr_n").alias("enrolments"),
        share_sum(F.col("gender") == "M", F.col("gen_n")).alias("generated_m"),
        share_sum(F.col("gender") == "F", F.col("gen_n")).alias("generated_f"),
    )
    return totals.withColumn("grouping", place[F.col("grouping")].cast("int"))


def descending(column: str, key: str) -> list[Column]:
    return [F.col(column).desc_nulls_last(), F.col(key).asc_nulls_last()]


def suite_reports(
    totals: DataFrame, k: int = TOP_K, states: Sequence[str] = DEFAULT_REJECTED_STATES
) -> dict[str, DataFrame]:
    """Fourteen reports by name, from `totals_by` over SUITE_GROUPINGS.

    Each has the rows of its namesake in `tally.plans.enrolment_reports`.
    """
    registrars, districts, sub_districts, agencies, pincodes = (
        totals.where(F.col("grouping") == i).select(*g, *MEASURES) for i, g in enumerate(SUITE_GROUPINGS)
    )
    by_state = districts.groupBy("state").agg(
        F.sum("generated").alias("total_generated"),
        percentage(F.sum("generated_m"), F.sum("enrolments")).alias("percentage"),
    )
    generated, male_share = by_state.select("state", "total_generated"), by_state.select("state", "percentage")
    enrolments = sub_districts.groupBy("district").agg(F.sum("enrolments").alias("total_enrolments"))
    female_share = districts.select(
        "state", "district", percentage(F.col("generated_f"), F.col("enrolments")).alias("percentage")
    )
    by_generated, by_share = descending("total_generated", "state"), descending("percentage", "state")
    return {
        "row_count": pincodes.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")),
        "rows_per_registrar": registrars.select(
            "registrar", F.when(F.col("registrar").isNull(), 0).otherwise(F.col("n_rows")).alias("n_rows")
        ),
        "state_count": by_state.agg(F.count(F.lit(1)).alias("n_states")),
        "districts_per_state": districts.groupBy("state").agg(F.count("district").alias("n_districts")),
        "sub_districts_per_district": sub_districts.groupBy("district").agg(
            F.count("sub_district").alias("n_sub_districts")
        ),
        "agencies_per_state": agencies.groupBy("state").agg(
            F.sort_array(F.collect_list("private_agency")).alias("agencies")
        ),
        "top_states_by_generated": top_k(generated, by_generated, k),
        "top_districts_by_enrolments": top_k(enrolments, descending("total_enrolments", "district"), k),
        "generated_per_state": generated.orderBy(*by_generated),
        "pincode_count": pincodes.agg(F.count(F.lit(1)).alias("n_pincodes")),
        "rejected_in_states": districts.where(F.col("state").isin(list(states))).agg(
            F.sum("rejected").alias("total_rejected")
        ),
        "top_states_by_male_share": top_k(male_share, by_share, k),
        "drilldown_female_generated": drilldown(
            male_share, "state", by_share, k, female_share, descending("percentage", "district"), k
        ).select("state", "district", "percentage", "rownum"),
        "acceptance_rate": pincodes.agg(percentage(F.sum("generated"), F.sum("enrolments")).alias("percentage")),
    }
