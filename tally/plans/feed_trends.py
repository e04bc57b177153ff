"""What the feed's past says: when a registrar's quality changed, and how many records are still to come."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.feed_checks import file_day, resent_file_detection
from tally.plans.feed_ingest import is_header_row
from tally.sources.layouts import ENROLMENT_FEED, parse_records, records_of
from tally.sources.records import CORRUPT_COLUMN
from tally.sources.tables import load_table

#: What a further period must gain in log likelihood to be told apart.
PERIOD_COST = 15.0


def best_periods(records: np.ndarray, bad: np.ndarray, cost: float) -> list[int]:
    """Where periods of a steady share of bad records begin, in a row of days.

    A period scores the log likelihood of its bad records at its own share, less `cost`. The
    division with the greatest sum holds; of equal ones the one with fewer periods, then
    the one whose periods end earlier. The best division of the days from each one on is found
    from the last day back.
    """
    days = len(records)
    n, b = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (records, bad))
    best, periods, after = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)

    def share_log(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, whole, 1))

    for start in range(days - 1, -1, -1):
        total, wrong = n[start + 1 :] - n[start], b[start + 1 :] - b[start]
        scores = share_log(wrong, total) + share_log(total - wrong, total) - cost + best[start + 1 :]
        top = scores.max()
        # Sums of the same terms in another order differ in their last digits.
        equal = np.flatnonzero(scores >= top - 1e-11 * max(1.0, n[-1]))
        end = start + 1 + min(equal, key=lambda i: (periods[start + 1 + i], i))
        best[start], periods[start], after[start] = top, periods[end] + 1, end
    starts, start = [], 0
    while start < days:
        starts.append(start)
        start = after[start]
    return starts


def registrar_days(lines: DataFrame) -> DataFrame:
    """(registrar, day, n_records, n_bad): records of each registrar by the day of their file.

    The registrar is the second field, also of a malformed record. Header lines and files
    without a day in their name are left out.
    """
    records = records_of(lines, ENROLMENT_FEED).withColumn("text", F.col("record"))
    parsed = parse_records(records, ENROLMENT_FEED, keep=("file_name", "text"))
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    second = F.from_csv("text", "first string, second string", {"escape": '"'})["second"]
    kept = parsed.where(bad | ~is_header_row()).select(
        F.when(bad, second).otherwise(F.col("registrar")).alias("registrar"), file_day().alias("day"), bad.alias("bad")
    )
    return kept.where("day IS NOT NULL").groupBy("registrar", "day").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("bad").alias("n_bad")
    )


def registrar_quality_shifts(lines: DataFrame, cost: float = PERIOD_COST) -> DataFrame:
    """Periods in which a registrar's share of malformed records stayed the same.

    Each later period of a registrar begins on a day on which its share changed; a steady
    registrar has one. Records are summed by day first, so a registrar's group holds a row per day.
    """

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = best_periods(days.n_records.to_numpy(), days.n_bad.to_numpy(), cost)
        period = np.searchsorted(starts, np.arange(len(days)), side="right")
        found = days.groupby(period).agg(
            from_day=("day", "first"), to_day=("day", "last"), n_records=("n_records", "sum"), n_bad=("n_bad", "sum")
        )
        found.insert(0, "registrar", days.registrar[0])
        return found.assign(bad_pct=100.0 * found.n_bad / found.n_records)

    schema = "registrar string, from_day date, to_day date, n_records bigint, n_bad bigint, bad_pct double"
    return registrar_days(lines).groupBy("registrar").applyInPandas(divide, schema)


def expected_late_records(lines: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Records received for each day up to as_of, and how many to expect once late files are in.

    growth k is how much a day's records grew, over all days old enough to tell, from k days
    after the day to k + 1. A day's records are multiplied by the growth still ahead of it. as_of
    is by default the end (UTC) of the latest day; files sent again don't count.
    """
    day_start = F.unix_date(file_day()) * 86_400
    files = lines.groupBy("file_name").agg(
        F.min(F.unix_seconds("received_at")).alias("received"), F.count_if(F.col("line") != "").alias("n")
    )
    files = files.select("*", file_day().alias("file_day"), day_start.alias("start"))
    end = files.agg((F.max("start") + 86_400).alias("end"))
    if as_of is not None:
        end = end.select(F.lit(int(as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc).timestamp())).alias("end"))
    copies = resent_file_detection(lines).select("file_name")
    counted = files.join(copies, "file_name", "left_anti").join(F.broadcast(end)).where("received < end AND n > 0")
    by_delay = counted.groupBy(
        "file_day",
        (F.floor((F.col("end") - F.col("start")) / 86_400) - 1).cast("int").alias("age_days"),
        F.greatest(F.floor((F.col("received") - F.col("start")) / 86_400), F.lit(0)).cast("int").alias("delay"),
    ).agg(F.sum("n").alias("n"))

    # A day's records count in each growth from their delay on until the day's age: they enter at one k and leave at another.
    old_enough = by_delay.where("age_days > 0")
    enter, leave = F.col("delay"), F.col("age_days")

    def step(k, amount, later):
        return F.struct(k.cast("int").alias("k"), amount.alias("by_k"), later.alias("by_next"))

    none, n = F.lit(0).cast("long"), F.col("n")
    steps = old_enough.where("delay <= age_days").select(F.inline(F.array(
        step(F.least(enter, leave), n, none), step(leave, -n, none),
        step(F.greatest(enter - 1, F.lit(0)), none, n), step(leave, none, -n),
    )))
    every_k = by_delay.agg(F.max("age_days").alias("last")).select(F.explode(F.sequence(F.lit(0), F.greatest("last", F.lit(0)))).alias("k"))
    sums = every_k.join(steps, "k", "left").groupBy("k").agg(F.sum("by_k").alias("by_k"), F.sum("by_next").alias("by_next"))
    # One row per day of age: a calendar's length, whatever the number of records.
    upto, onward = Window.orderBy("k"), Window.orderBy(F.desc("k"))
    running = sums.select("k", *[F.coalesce(F.sum(c).over(upto), none).alias(c) for c in ("by_k", "by_next")])
    growth = F.when(F.col("by_k") > 0, F.col("by_next") / F.col("by_k")).otherwise(1.0)
    ahead = running.select("k", F.exp(F.sum(F.ln(growth)).over(onward)).alias("ahead"))

    received = by_delay.groupBy("file_day", "age_days").agg(F.sum("n").alias("n_received"))
    received = received.withColumn("k", F.greatest("age_days", F.lit(0)))
    factor = F.greatest(F.coalesce("ahead", F.lit(1.0)), F.lit(1.0))
    return received.join(ahead, "k", "left").select(
        "file_day", "age_days", "n_received", (F.col("n_received") * factor).alias("n_expected"),
        (100.0 / factor).alias("complete_pct"),
    )


def registrar_quality_shifts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return registrar_quality_shifts(load_table(spark, base_dir, "enrolment_lines"))


def expected_late_records_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return expected_late_records(load_table(spark, base_dir, "enrolment_lines"))
