"""Delivery checks on the enrolment feed: re-delivered files, lateness and late lines.

Re-delivered files are found without comparing every pair of files: each
file gets an order-independent fingerprint (its line count and two XORs of
64-bit hashes of (line number, text)), files are grouped by fingerprint, and
every file is verified line by line against the first-ranked file of its
group only. The verification is an equi-join on (original, line number,
text), so the work is linear in the lines of candidate files even when one
file was delivered a thousand times. Two files are reported as copies only
when every line matches; a fingerprint collision between different contents
is caught by that check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import parse_tally_day
from tally.sources.layouts import ENROLMENT_FEED, parse_lines
from tally.sources.records import CORRUPT_COLUMN
from tally.sources.tables import ENROLMENT_COLUMNS, load_table

# The tally day of a feed file, written after 'enrol_' in its name.
FILE_DAY_PATTERN = r"enrol_([0-9]{8})"


def file_day(file_name: str = "file_name"):
    return parse_tally_day(F.regexp_extract(F.col(file_name), FILE_DAY_PATTERN, 1))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: n_lines, two content fingerprints and the arrival time."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("fp1"),
        F.bit_xor(F.xxhash64(F.lit("content"), "line", "line_no")).alias("fp2"),
        F.min("received_at").alias("received_at"),
    )


def resent_file_detection(lines: DataFrame) -> DataFrame:
    """Files whose content repeats a file received earlier, with that first file."""
    files = file_fingerprints(lines)
    rank = F.struct("received_at", "file_name")
    firsts = files.groupBy("n_lines", "fp1", "fp2").agg(
        F.min_by("file_name", rank).alias("original_file_name")
    )
    candidates = (
        files.join(firsts, ["n_lines", "fp1", "fp2"])
        .where(F.col("file_name") != F.col("original_file_name"))
        .select("file_name", "original_file_name", "n_lines")
    )
    copy_lines = lines.select("file_name", "line_no", "line").join(candidates, "file_name")
    # Only files that something repeats are compared; the text of all others stays where it is.
    originals = candidates.select("original_file_name").distinct()
    original_lines = lines.select(
        F.col("file_name").alias("original_file_name"), "line_no", "line"
    ).join(originals, "original_file_name", "left_semi")
    matched = copy_lines.join(original_lines, ["original_file_name", "line_no", "line"])
    return (
        matched.groupBy("file_name", "original_file_name", "n_lines")
        .agg(F.count(F.lit(1)).alias("n_matched"))
        .where(F.col("n_matched") == F.col("n_lines"))
        .select("file_name", "original_file_name", "n_lines")
    )


def deduplicated_feed_ingest(lines: DataFrame) -> DataFrame:
    """Well-formed feed records, each delivered file content counted once."""
    resent = resent_file_detection(lines).select("file_name")
    kept = lines.join(resent, "file_name", "left_anti")
    return (
        parse_lines(kept, ENROLMENT_FEED)
        .where(F.col(CORRUPT_COLUMN).isNull())
        .select(*ENROLMENT_COLUMNS)
    )


def feed_arrival_lateness(lines: DataFrame) -> DataFrame:
    """Per file: its tally day, arrival time and hours from the day's start (UTC) to arrival."""
    per_file = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    day = file_day()
    micros_late = F.unix_micros("received_at") - F.unix_date(day).cast("bigint") * F.lit(86_400_000_000)
    return per_file.select(
        "file_name",
        day.alias("file_day"),
        "received_at",
        (micros_late.cast("double") / F.lit(3_600_000_000.0)).alias("lateness_hours"),
    )


def late_tally_lines(lines: DataFrame) -> DataFrame:
    """Well-formed feed lines whose tally day precedes the day of the file carrying them."""
    parsed = parse_lines(lines, ENROLMENT_FEED).where(F.col(CORRUPT_COLUMN).isNull())
    dated = parsed.select(
        "file_name",
        "line_no",
        parse_tally_day("date").alias("tally_day"),
        file_day().alias("file_day"),
    )
    return dated.where(F.col("tally_day") < F.col("file_day")).withColumn(
        "days_late", F.datediff("file_day", "tally_day").cast("int")
    )


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "enrolment_lines")


def resent_file_detection_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return resent_file_detection(_feed(spark, base_dir))


def deduplicated_feed_ingest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return deduplicated_feed_ingest(_feed(spark, base_dir))


def feed_arrival_lateness_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_arrival_lateness(_feed(spark, base_dir))


def late_tally_lines_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_tally_lines(_feed(spark, base_dir))


# Reference queries: copies found by comparing whole file texts (fine for small tables).
RESENT_FILE_DETECTION_SQL = """
WITH content AS (
  SELECT file_name, min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS n_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM enrolment_lines GROUP BY file_name),
ranked AS (
  SELECT file_name, n_lines,
         first_value(file_name) OVER (PARTITION BY text, n_lines ORDER BY received_at, file_name) AS original_file_name
  FROM content)
SELECT file_name, original_file_name, n_lines FROM ranked WHERE file_name <> original_file_name"""

FEED_ARRIVAL_LATENESS_SQL = """
WITH f AS (SELECT file_name, min(received_at) AS received_at FROM enrolment_lines GROUP BY file_name)
SELECT file_name,
       CAST(strptime(regexp_extract(file_name, 'enrol_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_day,
       received_at,
       (epoch_us(received_at) - epoch_us(CAST(strptime(regexp_extract(file_name, 'enrol_([0-9]{8})', 1), '%Y%m%d') AS TIMESTAMPTZ)))
         / 3600000000.0 AS lateness_hours
FROM f"""


def quarantine_share_by_file_day(lines: DataFrame) -> DataFrame:
    """Per file day: files delivered, records, malformed records and their share in percent.

    A rising share points at the day a producer started sending bad rows.
    Re-delivered files count as delivered; a file whose name carries no valid
    day falls in the NULL day.
    """
    parsed = parse_lines(lines, ENROLMENT_FEED)
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    return parsed.groupBy(file_day().alias("file_day")).agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(bad).alias("n_bad"),
        (F.count_if(bad).cast("double") * 100.0 / F.count(F.lit(1))).alias("bad_pct"),
    )


def quarantine_share_by_file_day_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_share_by_file_day(_feed(spark, base_dir))


def feed_file_completeness(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Lines received against the count announced for each file, to catch cut and lost deliveries.

    A file's latest manifest entry counts. missing_lines is negative when more lines arrived
    than were announced.
    """
    received = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("received_lines"))
    announced = manifests.groupBy("file_name").agg(F.max_by("n_lines", "sent_at").alias("announced_lines"))
    both = received.unionByName(announced, allowMissingColumns=True).groupBy("file_name").agg(
        F.max("announced_lines").alias("announced_lines"),
        F.coalesce(F.max("received_lines"), F.lit(0)).cast("bigint").alias("received_lines"),
    )
    missing = F.col("announced_lines") - F.col("received_lines")
    status = (
        F.when(missing.isNull(), "undeclared")
        .when(missing == 0, "complete")
        .when(F.col("received_lines") == 0, "not_received")
        .when(missing > 0, "truncated")
        .otherwise("surplus")
    )
    return both.withColumn("missing_lines", missing).withColumn("status", status)


def feed_file_completeness_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_file_completeness(_feed(spark, base_dir), load_table(spark, base_dir, "feed_manifests"))


FEED_FILE_COMPLETENESS_SQL = """
WITH latest AS (
  SELECT file_name, n_lines FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY sent_at DESC) AS nth FROM feed_manifests)
  WHERE nth = 1),
received AS (SELECT file_name, count(*) AS n FROM enrolment_lines GROUP BY file_name),
counts AS (
  SELECT coalesce(l.file_name, r.file_name) AS file_name, l.n_lines AS announced_lines,
         CAST(coalesce(r.n, 0) AS BIGINT) AS received_lines
  FROM latest l FULL JOIN received r ON l.file_name = r.file_name)
SELECT *, announced_lines - received_lines AS missing_lines,
       CASE WHEN announced_lines IS NULL THEN 'undeclared'
            WHEN announced_lines = received_lines THEN 'complete'
            WHEN received_lines = 0 THEN 'not_received'
            WHEN received_lines < announced_lines THEN 'truncated' ELSE 'surplus' END AS status
FROM counts"""
