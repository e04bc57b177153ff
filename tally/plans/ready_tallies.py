"""The tally table that reports can trust, built from the delivered feed lines.

Cut-off files, repeated deliveries, header lines and malformed lines stay out, and each line left
out is kept in a second table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.enrolment_quality import typed_enrolments
from tally.plans.feed_checks import feed_file_completeness, resent_file_detection
from tally.plans.feed_ingest import is_header_row
from tally.session import run_dir
from tally.sinks.parquet import PublishResult, publish_split
from tally.sources.layouts import ENROLMENT_FEED, parse_records, records_of
from tally.sources.records import CORRUPT_COLUMN
from tally.sources.tables import load_table

PLACE = ("file_name", "line_no")


def files_left_out(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """(file_name, file_reason) of truncated files, and of copies among the files that remain.

    Truncated files go first, so a complete redelivery takes the place of a truncated original.
    """
    status = feed_file_completeness(lines, manifests)
    truncated = status.where("status = 'truncated'").select("file_name")
    copies = resent_file_detection(lines.join(truncated, "file_name", "left_anti")).select("file_name")
    return truncated.withColumn("file_reason", F.lit("truncated_file")).unionByName(
        copies.withColumn("file_reason", F.lit("resent_file"))
    )


def sorted_tallies(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every non-empty feed line, typed, with `omitted_because` (NULL for lines that reports use).

    `omitted_text` holds the text of the omitted lines. A value that can't be typed is NULL and
    its line stays.
    """
    records = records_of(lines, ENROLMENT_FEED).withColumn("text", F.col("record"))
    parsed = parse_records(records, ENROLMENT_FEED, keep=(*PLACE, "text"))
    reason = F.coalesce(
        F.col("file_reason"),
        F.when(F.col(CORRUPT_COLUMN).isNotNull(), "malformed_line").when(is_header_row(), "header_line"),
    )
    judged = parsed.join(files_left_out(lines, manifests), "file_name", "left").withColumn(
        "omitted_because", reason
    )
    text = F.when(F.col("omitted_because").isNotNull(), F.col("text"))
    typed = typed_enrolments(
        judged.withColumn("omitted_text", text), keep=(*PLACE, "omitted_because", "omitted_text")
    )
    return typed.drop("raw_date", "raw_generated", "raw_rejected")


def publish_ready_tallies(
    lines: DataFrame, manifests: DataFrame, ready_path: str, omitted_path: str
) -> tuple[PublishResult, PublishResult]:
    """Writes the lines for reports and the omitted lines as two tables, in one pass.

    Both results carry the counts `kept` and `omitted`, which add up to all non-empty lines.
    Earlier tables are archived.
    """
    omitted = F.col("omitted_because").isNotNull()
    counts = {"kept": F.count_if(~omitted), "omitted": F.count_if(omitted)}
    flagged = sorted_tallies(lines, manifests).withColumn("_omitted", omitted)
    left_out, ready = publish_split(flagged, "_omitted", omitted_path, ready_path, counts)
    return ready, left_out


def report_ready_tallies_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the trusted tally table and its omitted lines; returns the trusted table."""
    out = run_dir(spark, "report_ready_tallies")
    lines = load_table(spark, base_dir, "enrolment_lines")
    manifests = load_table(spark, base_dir, "feed_manifests")
    ready, _ = publish_ready_tallies(lines, manifests, f"{out}/ready", f"{out}/omitted")
    table = spark.read.parquet(ready.path).drop("omitted_because", "omitted_text")
    rest = [c for c in table.columns if c not in PLACE]
    return table.select(*PLACE, *rest)
