"""Bounded-memory summaries: distinct counts, quantiles and weighted heavy hitters.

Distinct counts use Spark's HyperLogLog++ (`approx_count_distinct`) and
quantiles its Greenwald-Khanna summary (`percentile_approx`); both are
mergeable aggregates with map-side partial states.

Heavy hitters use the weighted Misra-Gries summary, which Spark lacks. Each
partition keeps at most `capacity` counters while streaming its Arrow batches
(`mapInPandas`); summaries are merged by adding counters per key in an
ordinary shuffle aggregate. Each estimate undercounts its key by at most
T / (capacity + 1), T being the total weight (mergeable summaries, Agarwal et
al., 2012), so capacity = 1999 bounds the error by 0.05% of T.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters per partition summary: error at most total weight / (capacity + 1).
DEFAULT_CAPACITY = 1999


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="float64")
    for batch in batches:
        if batch.empty:
            continue
        sums = batch.groupby("key", sort=False)["weight"].sum()
        counters = counters.add(sums, fill_value=0.0)
        if len(counters) > capacity:
            # Decrement every counter by the (capacity + 1)-th largest and drop the non-positive.
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    if len(counters):
        yield pd.DataFrame({"key": counters.index.astype(str), "est": counters.to_numpy(dtype="float64")})


def heavy_hitters(
    df: DataFrame, key: str, weight: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """(key, est) with est the merged Misra-Gries estimate of each surviving key's weight.

    Rows with a NULL key or a NULL weight are ignored; weights must be >= 0.
    At most capacity rows per input partition cross the shuffle.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    items = df.select(
        F.col(key).cast("string").alias("key"), F.col(weight).cast("double").alias("weight")
    ).where(F.col("key").isNotNull() & F.col("weight").isNotNull() & (F.col("weight") > 0))
    partials = items.mapInPandas(
        lambda it: _misra_gries(it, capacity), schema="key string, est double"
    )
    return partials.groupBy("key").agg(F.sum("est").alias("est")).withColumnRenamed("key", key)
