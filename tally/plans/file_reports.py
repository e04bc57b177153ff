"""Headline reports of each delivered feed file by itself, behind a strict load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import percentage
from tally.plans.enrolment_reports import TOP_K
from tally.plans.feed_ingest import strict_load_check
from tally.plans.shared_totals import descending, totals_by
from tally.sources.layouts import ENROLMENT_FEED, parse_lines
from tally.sources.tables import load_table


def strict_report_runs(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """Headline figures of each delivered file, as if the report job had run on it alone.

    A file is loaded strictly first: one malformed record keeps all its records away from the
    reports, and its figures are NULL. A file without records loads, with counts of 0 and
    empty lists. All files are reported on in one plan, however many there are.
    """
    gate = strict_load_check(lines, ENROLMENT_FEED).select("file_name", F.col("loads").alias("loaded"))
    passed = lines.join(gate.where("loaded"), "file_name", "left_semi")
    names = ("state", "district", "pincode")
    totals = totals_by(parse_lines(passed, ENROLMENT_FEED), [("file_name", n) for n in names])
    states, districts, pincodes = (F.col("grouping") == i for i in range(3))
    share = percentage(F.col("generated_m"), F.col("enrolments"))
    totals = totals.withColumn("name", F.coalesce(*names)).withColumn("percentage", share)

    group = Window.partitionBy("file_name", "grouping")
    for measure in ("generated", "enrolments", "percentage"):
        totals = totals.withColumn(f"{measure}_place", F.row_number().over(group.orderBy(*descending(measure, "name"))))

    def top(kind: Column, measure: str) -> Column:
        place = F.col(f"{measure}_place")
        chosen = F.collect_list(F.when(kind & (place <= k), F.struct(place.alias("place"), "name")))
        return F.sort_array(chosen)["name"]

    def of_states(measure: str) -> Column:
        return F.sum(F.when(states, F.col(measure)))

    figures = totals.groupBy("file_name").agg(
        of_states("n_rows").alias("n_rows"),
        F.count_if(states).alias("n_states"),
        top(states, "generated").alias("top_states"),
        top(districts, "enrolments").alias("top_districts"),
        F.count_if(pincodes).alias("n_pincodes"),
        top(states, "percentage").alias("top_male_states"),
        percentage(of_states("generated"), of_states("enrolments")).alias("acceptance_pct"),
    )

    def or_none(column: str) -> Column:
        """The figure of a loaded file; nothing counted or listed if it had no records."""
        listed = figures.schema[column].dataType.typeName() == "array"
        empty = F.array().cast("array<string>") if listed else F.lit(0).cast("long")
        return F.when(F.col("loaded"), F.coalesce(column, empty)).alias(column)

    return gate.join(figures, "file_name", "left").select(
        "file_name", "loaded", *[or_none(c) for c in figures.columns[1:-1]], "acceptance_pct"
    )


def strict_report_runs_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return strict_report_runs(load_table(spark, base_dir, "enrolment_lines"))
