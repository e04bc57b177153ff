"""The business survey's figures over all deliveries: how they stand, and how they changed.

A figure is one (Year, Industry_code_NZSIOC, Variable_code). The producer sends files again with
corrected values, so a figure can have several records; the latest delivery counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.feed_ingest import SURVEY_LINES, survey_value_class
from tally.sources.layouts import SURVEY, parse_lines
from tally.sources.records import CORRUPT_COLUMN
from tally.sources.tables import load_table

FIGURE = ("Year", "Industry_code_NZSIOC", "Variable_code")


def survey_current_values(survey_lines: DataFrame) -> DataFrame:
    """One row per figure: its standing value, and how many records and texts it had.

    The standing record is the last one in the file that arrived last (of files that arrived
    together, the one with the greatest name). A confidential, suppressed or empty value stands
    like any other: an earlier number does not come back. Malformed records take no part.
    """
    arrivals = survey_lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    records = parse_lines(survey_lines, SURVEY).where(F.col(CORRUPT_COLUMN).isNull())
    # Grouping by the text first keeps the distinct count free of a second pass over the records.
    texts = (
        records.join(arrivals, "file_name")
        .groupBy(*FIGURE, "Value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.struct("received_at", "file_name", "line_no", "Units", "Value")).alias("last"),
        )
    )
    figures = texts.groupBy(*FIGURE).agg(
        F.max("last").alias("last"),
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_values"),
    )
    value_class = survey_value_class(F.col("last.Value"))
    number = F.regexp_replace("last.Value", ",", "").try_cast("double")
    return figures.select(
        *FIGURE,
        F.col("last.Units").alias("Units"),
        value_class.alias("value_class"),
        F.when(value_class.isin("number", "grouped_number"), number).alias("value"),
        "n_records",
        "n_values",
    )


def survey_yearly_change(survey_lines: DataFrame) -> DataFrame:
    """Each numeric figure beside that of the calendar year before.

    A year without a number is not bridged: the year after it has no previous value. The change
    in percent is NULL when the previous value is 0.
    """
    current = survey_current_values(survey_lines).where(
        F.col("Year").rlike(r"^[0-9]{4}\z") & F.col("value").isNotNull()
    )
    values = current.select(
        F.col("Industry_code_NZSIOC").alias("industry_code"),
        F.col("Variable_code").alias("variable_code"),
        F.col("Year").try_cast("int").alias("year"),
        "value",
    )
    by_year = Window.partitionBy("industry_code", "variable_code").orderBy("year")
    previous = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("value").over(by_year))
    change = F.col("value") - F.col("previous_value")
    percent = F.when(F.col("previous_value") != 0, 100 * change / F.abs("previous_value"))
    return values.withColumn("previous_value", previous).select(
        "*", change.alias("change"), percent.alias("change_pct")
    )


def survey_revisions(survey_lines: DataFrame) -> DataFrame:
    """Each value a figure has had, with the time from which and until which it stood.

    A file gives a figure the value of its last record of it. Files follow each other by arrival,
    then name; those that repeat the standing value belong to its revision. valid_to is NULL for
    the value that stands now.
    """
    arrivals = survey_lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    records = parse_lines(survey_lines, SURVEY).where(F.col(CORRUPT_COLUMN).isNull())
    given = records.groupBy(*FIGURE, "file_name").agg(F.max_by("Value", "line_no").alias("Value"))
    figure = Window.partitionBy(*FIGURE)
    by_arrival = figure.orderBy("received_at", "file_name")
    changed = F.row_number().over(by_arrival) == 1
    changed = changed | ~F.col("Value").eqNullSafe(F.lag("Value").over(by_arrival))
    revisions = (
        given.join(arrivals, "file_name")
        .withColumn("changed", changed.cast("int"))
        .withColumn("revision", F.sum("changed").over(by_arrival).cast("int"))
        .groupBy(*FIGURE, "revision", "Value")
        .agg(F.min("received_at").alias("valid_from"), F.count(F.lit(1)).alias("n_files"))
    )
    valid_to = F.lead("valid_from").over(figure.orderBy("revision"))
    return revisions.select(*FIGURE, "revision", "Value", "valid_from", valid_to.alias("valid_to"), "n_files")


def survey_revisions_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_revisions(load_table(spark, base_dir, SURVEY_LINES))


def survey_current_values_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_current_values(load_table(spark, base_dir, SURVEY_LINES))


def survey_yearly_change_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_yearly_change(load_table(spark, base_dir, SURVEY_LINES))
