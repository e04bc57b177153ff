"""Loading the delivered feed files: quarantine, strict and dropping loads and their checks.

Two feeds arrive as raw lines: the daily enrolment feed (headerless, one
record per line, thirteen fields) and the annual business survey (a header
per file, ten fields, quoted fields that may span lines). Every query here
parses them with `tally.sources.layouts`, so all agree on what a record is
and which records are malformed:

* the quarantine ingests publish good and bad tables (`tally.jobs`);
* the dropping loads keep only well-formed records, whatever a consumer
  later projects, because malformation is decided by an explicit field
  count and not by what the CSV reader happened to parse;
* the strict-load checks say, per file, whether a load that aborts on the
  first malformed record would succeed and where it would stop;
* reconciliation and reason breakdowns account for every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import strip_white_space
from tally.jobs import quarantine_ingest
from tally.session import run_dir
from tally.sources.layouts import (
    ENROLMENT_FEED,
    SURVEY,
    SURVEY_TYPED,
    Layout,
    parse_lines,
    parse_records,
    records_of,
)
from tally.sources.records import CORRUPT_COLUMN
from tally.sources.tables import load_table

ENROLMENT_LINES = "enrolment_lines"
SURVEY_LINES = "survey_lines"

# Survey Value classes, in the order they are tested.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"


def dropmalformed_load(lines: DataFrame, layout: Layout) -> DataFrame:
    """Well-formed records only, the declared columns; malformed records leave no trace."""
    return parse_lines(lines, layout).where(F.col(CORRUPT_COLUMN).isNull()).select(*layout.columns)


def strict_load_check(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per file: records after any header, whether a strict load succeeds, its first bad line.

    Files without any record still get a row (0 records, loads true).
    """
    parsed = parse_lines(lines, layout)
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    )
    files = lines.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        F.col("first_bad_line").isNull().alias("loads"),
        F.col("first_bad_line").cast("bigint").alias("first_bad_line"),
    )


def quarantined_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """The raw text of every malformed record, repeated records kept."""
    return (
        parse_lines(lines, layout)
        .where(F.col(CORRUPT_COLUMN).isNotNull())
        .select(CORRUPT_COLUMN)
    )


def file_counts(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per file: records loaded (headers excluded), good and bad; every file gets a row."""
    parsed = parse_lines(lines, layout)
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_loaded"),
        F.count_if(~bad).alias("n_good"),
        F.count_if(bad).alias("n_bad"),
    )
    files = lines.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").select(
        F.lit(layout.dataset).alias("dataset"),
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_loaded", "n_good", "n_bad")],
    )


def ingest_count_reconciliation(enrolment_lines: DataFrame, survey_lines: DataFrame) -> DataFrame:
    """Loaded, good and bad records per file for both feeds."""
    return file_counts(enrolment_lines, ENROLMENT_FEED).unionByName(
        file_counts(survey_lines, SURVEY)
    )


def reason_breakdown(lines: DataFrame, layout: Layout) -> DataFrame:
    """Malformed records by reason (too few or too many fields) and field count."""
    expected = len(layout.columns)
    bad = parse_lines(lines, layout).where(F.col(CORRUPT_COLUMN).isNotNull())
    return bad.groupBy(
        F.lit(layout.dataset).alias("dataset"),
        F.when(F.col("n_fields") < expected, "too_few_fields")
        .otherwise("too_many_fields")
        .alias("reason"),
        F.col("n_fields").cast("int").alias("n_fields"),
    ).agg(F.count(F.lit(1)).alias("n_records"))


def quarantine_reason_breakdown(enrolment_lines: DataFrame, survey_lines: DataFrame) -> DataFrame:
    """Malformed records of both feeds counted by what is wrong with them."""
    return reason_breakdown(enrolment_lines, ENROLMENT_FEED).unionByName(
        reason_breakdown(survey_lines, SURVEY)
    )


def survey_header_drift(survey_lines: DataFrame, layout: Layout = SURVEY) -> DataFrame:
    """Per file: the header's field count and whether its names match the declared ones.

    Fields bind by position, so a drifting header is harmless to the load but
    a sign that the producer changed something.
    """
    headers = records_of(survey_lines, layout).where(F.col("is_header"))
    fields = parse_records(headers, layout, keep=("file_name",))
    complete = F.col("n_fields") == len(layout.columns)
    exact = F.lit(True)
    folded = F.lit(True)
    for name in layout.columns:
        exact = exact & F.coalesce(F.col(name) == F.lit(name), F.lit(False))
        folded = folded & F.coalesce(F.lower(F.col(name)) == F.lit(name.lower()), F.lit(False))
    return fields.select(
        "file_name",
        F.col("n_fields").cast("int").alias("n_header_fields"),
        (complete & exact).alias("exact_match"),
        (complete & folded).alias("case_match"),
    )


def survey_value_class(value: Column) -> Column:
    """What a survey Value field holds: a number, a marker, nothing, or something else."""
    return (
        F.when(value.isNull(), "empty")
        .when(value.rlike(PLAIN_NUMBER), "number")
        .when(value.rlike(GROUPED_NUMBER), "grouped_number")
        .when(value == "C", "confidential")
        .when(value == "S", "suppressed")
        .otherwise("other")
    )


def survey_value_classes(survey_lines: DataFrame) -> DataFrame:
    """Well-formed survey records per (Variable_code, class of the Value field)."""
    good = dropmalformed_load(survey_lines, SURVEY)
    value_class = survey_value_class(F.col("Value"))
    return good.groupBy("Variable_code", value_class.alias("value_class")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def is_header_row() -> Column:
    """True for a parsed feed line that holds column names instead of values."""

    def named(c: str) -> Column:
        return F.lower(strip_white_space(c)).eqNullSafe(F.lit(c))

    return named("date") & named("state")


def header_rows_in_feed(enrolment_lines: DataFrame) -> DataFrame:
    """Well-formed lines of headerless feed files that are really a header line."""
    parsed = parse_lines(enrolment_lines, ENROLMENT_FEED).where(F.col(CORRUPT_COLUMN).isNull())
    return parsed.where(is_header_row()).select("file_name", "line_no")


# ---------------------------------------------------------------- runners over a base folder


def _lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return load_table(spark, base_dir, name)


def _ingest(spark: SparkSession, base_dir: str, table: str, layout: Layout, name: str):
    out = run_dir(spark, name)
    report = quarantine_ingest(_lines(spark, base_dir, table), layout, f"{out}/good", f"{out}/bad")
    return report


def enrolment_feed_quarantine_ingest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the enrolment feed's good and bad tables; returns the good table."""
    report = _ingest(spark, base_dir, ENROLMENT_LINES, ENROLMENT_FEED, "enrolment_feed")
    return spark.read.parquet(report.good_table.path)


def enrolment_feed_quarantined_records_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the enrolment feed's tables; returns the raw text of the bad table."""
    report = _ingest(spark, base_dir, ENROLMENT_LINES, ENROLMENT_FEED, "enrolment_feed")
    return spark.read.parquet(report.bad_table.path).select(CORRUPT_COLUMN)


def survey_quarantine_ingest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the survey's good and bad tables; returns the good table."""
    report = _ingest(spark, base_dir, SURVEY_LINES, SURVEY, "enterprise_survey")
    return spark.read.parquet(report.good_table.path)


def survey_typed_quarantine_ingest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the survey with Year as int and Value as double; returns the good table."""
    report = _ingest(spark, base_dir, SURVEY_LINES, SURVEY_TYPED, "enterprise_survey_typed")
    return spark.read.parquet(report.good_table.path)


def survey_quarantined_records_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the survey's tables; returns the raw text of the bad table."""
    report = _ingest(spark, base_dir, SURVEY_LINES, SURVEY, "enterprise_survey")
    return spark.read.parquet(report.bad_table.path).select(CORRUPT_COLUMN)


def enrolment_feed_dropmalformed_load_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return dropmalformed_load(_lines(spark, base_dir, ENROLMENT_LINES), ENROLMENT_FEED)


def survey_dropmalformed_load_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return dropmalformed_load(_lines(spark, base_dir, SURVEY_LINES), SURVEY)


def enrolment_feed_strict_load_check_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return strict_load_check(_lines(spark, base_dir, ENROLMENT_LINES), ENROLMENT_FEED)


def survey_strict_load_check_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return strict_load_check(_lines(spark, base_dir, SURVEY_LINES), SURVEY)


def ingest_count_reconciliation_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_count_reconciliation(
        _lines(spark, base_dir, ENROLMENT_LINES), _lines(spark, base_dir, SURVEY_LINES)
    )


def quarantine_reason_breakdown_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_reason_breakdown(
        _lines(spark, base_dir, ENROLMENT_LINES), _lines(spark, base_dir, SURVEY_LINES)
    )


def survey_header_drift_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_header_drift(_lines(spark, base_dir, SURVEY_LINES))


def survey_value_classes_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_value_classes(_lines(spark, base_dir, SURVEY_LINES))


def header_rows_in_feed_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return header_rows_in_feed(_lines(spark, base_dir, ENROLMENT_LINES))
