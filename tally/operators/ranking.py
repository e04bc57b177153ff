"""Global top-k and top-N per group.

Both keep the cut-off a literal so that Catalyst plans them as
TakeOrderedAndProject (top-k) and WindowGroupLimit (top-N per group). The
latter trims every group to N rows on the map side, before the shuffle, so a
group holding a third of the table ships at most N rows per input partition.
It sorts its input for that; `near_top` first leaves out the rows of a large
table that cannot be among the N.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of df in the given order (a total order keeps it deterministic)."""
    if k < 0:
        raise ValueError("k must be at least 0")
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    partition: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rownum",
) -> DataFrame:
    """At most n rows per group with their 1-based position in `order`.

    Every group yields exactly min(n, group size) rows; NULL keys form one
    group. The position column is an int.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    window = Window.partitionBy(*partition).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= F.lit(n))
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def near_top(df: DataFrame, partition: Sequence[str], value: Column, n: int) -> DataFrame:
    """The rows of df that can be among the n with the greatest `value` of their group, NULL last.

    These are the rows from the group's n-th greatest value up, with all its ties. The cut-offs
    come from counts of the values, so no whole row is sorted or shuffled for them; they are
    broadcast, one per group, so use this where groups are few against the rows.
    """
    keys = [f"_key_{i}" for i in range(len(partition))]
    counts = df.groupBy(*[F.col(p).alias(k) for p, k in zip(partition, keys)], value.alias("_value")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    down = Window.partitionBy(*keys).orderBy(F.col("_value").desc_nulls_last())
    enough = counts.withColumn("_enough", F.sum("_rows").over(down) >= n)
    # NULL, so without a cut-off, for groups that have fewer than n values.
    least = enough.groupBy(*keys).agg(F.max(F.when(F.col("_enough"), F.col("_value"))).alias("_least"))
    same = reduce(Column.__and__, [F.col(p).eqNullSafe(F.col(k)) for p, k in zip(partition, keys)])
    near = df.join(F.broadcast(least), same).where(F.col("_least").isNull() | (value >= F.col("_least")))
    return near.select(*[F.col(f"`{c}`") for c in df.columns])
