"""Counting operators with the NULL rules the reports rely on.

* `count_column_per_key` counts the key column itself, so a NULL key reports 0.
* `distinct_count_with_null` counts distinct values and lets NULL be one value.
* `count_distinct` (Spark's own) ignores NULL and is used directly elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_column_per_key(df: DataFrame, key: str, out: str = "n_rows") -> DataFrame:
    """Rows per distinct key value; the NULL group counts its NULL keys, so 0."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias(out))


def distinct_count_with_null(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row: the number of distinct values of column, NULL counted as a value.

    Planned as a two-phase hash aggregate (map-side de-duplication, then a
    shuffle on the value), followed by a global count of the survivors.
    """
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(out))


def distinct_members(df: DataFrame, key: str, member: str, out: str) -> DataFrame:
    """Per key, the sorted array of distinct non-NULL member values (empty, never NULL).

    The array is bounded by the member dimension (for example agencies per
    state), not by the number of rows; partial sets are built map-side.
    """
    return df.groupBy(key).agg(
        F.sort_array(F.collect_set(F.col(member))).alias(out)
    )
