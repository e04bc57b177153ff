"""How well withheld small counts are protected in published district tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import parse_count
from tally.plans.place_names import conformed_enrolments
from tally.sources.tables import load_enrolments

#: Counts from 1 to this one are withheld.
LARGEST_WITHHELD = 9


def narrowed(counts: np.ndarray, lines: list[np.ndarray], largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of withheld counts that follow from the totals of their lines.

    Each array in `lines` gives every count's line in one direction of the table. A total fixes
    the sum of the withheld counts in its line, so each of them is what the others leave.
    Bounds only ever close in, so this ends.
    """
    low, high = np.ones(len(counts), np.int64), np.full(len(counts), largest, np.int64)
    while True:
        before = (high - low).sum()
        for line in lines:
            total, lows, highs = (np.bincount(line, x).astype(np.int64)[line] for x in (counts, low, high))
            low, high = np.maximum(low, total - (highs - high)), np.minimum(high, total - (lows - low))
        if (high - low).sum() == before:
            return low, high


def suppressed_count_bounds(conformed: DataFrame, largest: int = LARGEST_WITHHELD) -> DataFrame:
    """Each withheld count of rejected applications with the bounds that readers can work out.

    A district's table has a count per sub-district and gender, and the totals of both. Counts from
    1 to `largest` are withheld, totals never. exposed marks counts that the totals give away.
    NULL is a value; unusable and negative counts are left out.
    """
    rejected = parse_count("rejected")
    cells = (
        conformed.where(rejected >= 0)
        .groupBy("state", "district", "sub_district", "gender")
        .agg(F.sum(rejected).alias("n_rejected"))
        # Known counts cancel out of their totals, so only withheld ones matter.
        .where(F.col("n_rejected").between(1, largest))
    )

    def bound(table: pd.DataFrame) -> pd.DataFrame:
        lines = [pd.factorize(table[c], use_na_sentinel=False)[0] for c in ("sub_district", "gender")]
        low, high = narrowed(table.n_rejected.to_numpy(), lines, largest)
        return table.assign(lower_bound=low, upper_bound=high, exposed=low == high)

    schema = (
        "state string, district string, sub_district string, gender string, n_rejected bigint, "
        "lower_bound bigint, upper_bound bigint, exposed boolean"
    )
    return cells.groupBy("state", "district").applyInPandas(bound, schema)


def suppressed_count_bounds_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppressed_count_bounds(conformed_enrolments(load_enrolments(spark, base_dir)))
