"""How much of the country the feed covers, kept current while files come and go.

Distinct counts can't be lowered by subtraction, so each distinct value carries the number of
files it occurs in. A file that arrives adds one to its values, a withdrawn one takes one
away, and a value is covered while its number is above zero. The work is in proportion to the
values of the files that change, and a history costs one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.feed_ingest import is_header_row
from tally.sources.layouts import ENROLMENT_FEED, parse_lines
from tally.sources.records import CORRUPT_COLUMN
from tally.sources.tables import load_table

COUNTS = ("n_states", "n_districts", "n_pincodes", "n_agencies")


def file_changes(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """(file_name, changed_at, step): when a file begins (1) and ceases (-1) to count.

    A file counts from its arrival on, except while the latest manifest entry sent so far
    announces more lines than it has.
    """
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("received_lines"), F.min("received_at").alias("received_at")
    )
    # Each file once without an entry: that is how it stands before the first one.
    entries = files.join(manifests.select("file_name", "sent_at", "n_lines"), "file_name").unionByName(
        files, allowMissingColumns=True
    )
    moment = F.greatest("received_at", "sent_at").alias("changed_at")
    latest = entries.groupBy("file_name", "received_lines", moment).agg(
        F.max(F.struct("sent_at", "n_lines")).alias("entry")
    )
    counts = F.coalesce(F.col("entry.n_lines") <= F.col("received_lines"), F.lit(True))
    before = F.lag("counts", 1, False).over(Window.partitionBy("file_name").orderBy("changed_at"))
    return (
        latest.withColumn("counts", counts)
        .withColumn("step", F.col("counts").cast("int") - before.cast("int"))
        .where("step != 0")
        .select("file_name", "changed_at", "step")
    )


def covered_values(lines: DataFrame) -> DataFrame:
    """(file_name, count, value, within): each distinct value in each file, by the count it belongs to."""
    records = parse_lines(lines, ENROLMENT_FEED).where(F.col(CORRUPT_COLUMN).isNull() & ~is_header_row())
    values = (("state", None), ("district", "state"), ("pincode", None), ("private_agency", None))

    def entry(count: str, value: str, within: str | None) -> Column:
        outer = F.col(within) if within else F.lit("")
        return F.struct(F.lit(count).alias("count"), F.col(value).alias("value"), outer.alias("within"))

    listed = F.array(*[entry(c, *v) for c, v in zip(COUNTS, values)])
    found = records.select("file_name", F.inline(listed))
    return found.where("value IS NOT NULL AND within IS NOT NULL").distinct()


def running_totals(df: DataFrame, moment: str, columns: Sequence[str]) -> DataFrame:
    """`df` with each of `columns` replaced by its sum up to the row's moment.

    Sums run inside each day and across the days' totals, so no task orders all moments.
    """
    day = F.to_date(moment)
    inside = Window.partitionBy("_day").orderBy(moment)
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(day.alias("_day")).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    days = days.select("_day", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    sums = {c: F.sum(c).over(inside) for c in columns}
    joined = df.withColumn("_day", day).withColumns(sums).join(days, "_day")
    return joined.withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).select(*df.columns)


def feed_coverage_history(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """The feed's coverage after each moment at which its counting files changed.

    n_added and n_withdrawn files changed then. n_files count from then on, and their well-formed
    records name n_states, n_districts (of a state), n_pincodes and n_agencies.
    """
    changes = file_changes(lines, manifests)
    steps = (
        covered_values(lines)
        .join(changes, "file_name")
        .groupBy("count", "value", "within", "changed_at")
        .agg(F.sum("step").alias("step"))
    )
    holders = F.sum("step").over(Window.partitionBy("count", "value", "within").orderBy("changed_at"))
    turned = steps.withColumn("holders", holders).withColumn(
        "turn", (F.col("holders") > 0).cast("int") - (F.col("holders") > F.col("step")).cast("int")
    )
    turns = turned.groupBy("changed_at").agg(
        *[F.sum(F.when(F.col("count") == c, F.col("turn")).otherwise(0)).alias(c) for c in COUNTS]
    )
    moments = changes.groupBy("changed_at").agg(
        F.count_if(F.col("step") > 0).alias("n_added"),
        F.count_if(F.col("step") < 0).alias("n_withdrawn"),
        F.sum("step").alias("n_files"),
    )
    history = moments.join(turns, "changed_at", "left").na.fill(0, list(COUNTS))
    return running_totals(history, "changed_at", ("n_files", *COUNTS))


def feed_coverage_history_at(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = load_table(spark, base_dir, "enrolment_lines")
    return feed_coverage_history(lines, load_table(spark, base_dir, "feed_manifests"))
