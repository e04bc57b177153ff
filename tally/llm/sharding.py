"""Packs documents into shards that are equally full in bytes, words and rows at once.

Vector bin packing: a group of equal texts is a vector of its sizes, each a share of the
total, and goes to the shard whose remaining room has the highest dot product with it.
Groups are placed from large to small. Those too small to matter one by one are placed in
bundles, so that the list to place depends on the number of shards and never on the data; a group
larger than a good part of a shard is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.common import WORD, saved
from tally.sources.tables import load_table

#: Groups above 1/ALONE of a shard in any size are placed by themselves, others in BUNDLES a shard.
ALONE, BUNDLES = 64, 256
#: Groups above 1/SPLIT of a shard in any size are split, into parts of 1/PARTS of a shard.
SPLIT, PARTS = 2, 16
#: About this many rows of a shard are numbered together.
NUMBERED = 200_000


def placed(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, a row of shares of the totals, in the order given."""
    room = np.full((shards, items.shape[1]), 1 / shards)
    homes = np.empty(len(items), np.int64)
    for i, item in enumerate(items):
        homes[i] = np.argmax(room @ item)
        room[homes[i]] -= item
    return homes


def packed(rows: DataFrame, group: str, sizes: Sequence[str], shards: int = 16) -> DataFrame:
    """`rows` with shard (0 to `shards` - 1) and slot (from 0 without gaps, in each shard).

    Shards are made equally full in the numeric columns `sizes` and in rows; a NULL or negative size
    counts as 0. Rows of equal `group` (NULL is a value) share a shard, unless together they
    exceed half of one: then they are split by a hash of the whole row, so rows that are
    equal in every column still stay together. The result doesn't depend on the order of rows.
    Columns of `rows` named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    spark = rows.sparkSession
    columns = [F.col(f"`{c}`") for c in rows.columns]
    names = [f"size_{i}" for i in range(len(sizes) + 1)]
    amounts = [F.greatest(F.coalesce(F.col(f"`{c}`"), F.lit(0)), F.lit(0)).cast("double") for c in sizes]
    table = saved(
        rows.select(
            F.struct(*columns).alias("row"),
            F.xxhash64(F.lit(1), f"`{group}`").alias("group"),
            F.xxhash64(F.lit(2), *columns).alias("draw"),
            *[a.alias(n) for a, n in zip([*amounts, F.lit(1.0)], names)],
        )
    )
    totals = table.agg(*[F.sum(n).alias(n) for n in names]).first()
    full = {n: (totals[n] or 1.0) / shards for n in names}

    def filled() -> Column:
        """The part of a shard that the sizes of a row fill: the largest of them."""
        return reduce(F.greatest, [F.col(n) / full[n] for n in names[1:]], F.col(names[0]) / full[names[0]])

    sums = [F.sum(n).alias(n) for n in names]
    parts = F.when(filled() > 1 / SPLIT, F.ceil(filled() * PARTS)).otherwise(1)
    # At most ALONE groups a shard and size can be that large, whatever the data.
    alone = table.groupBy("group").agg(*sums).where(filled() > 1 / ALONE)
    alone = alone.select("group", F.col("group").alias("alone"), parts.alias("parts"))
    bundle = F.pmod("group", F.lit(BUNDLES * shards))
    part = F.when(F.col("alone").isNull(), bundle).otherwise(F.pmod("draw", "parts"))
    table = table.join(F.broadcast(alone), "group", "left").withColumn("part", part)

    items = table.groupBy("alone", "part").agg(*sums).orderBy(filled().desc(), "alone", "part").collect()
    shares = np.array([[item[n] / full[n] / shards for n in names] for item in items]).reshape(-1, len(names))
    homes = [(item.alone, item.part, int(shard)) for item, shard in zip(items, placed(shares, shards))]
    homes = spark.createDataFrame(homes, "home long, home_part long, shard int")
    same = F.col("alone").eqNullSafe(F.col("home")) & (F.col("part") == F.col("home_part"))
    table = table.join(F.broadcast(homes), same).select("row", "draw", "shard")

    # Rows are numbered stretch by stretch, each starting where the counts of those before it end.
    stretches = 1 + int((totals[names[-1]] or 0) / shards / NUMBERED)
    table = table.withColumn("stretch", F.pmod("draw", F.lit(stretches)))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = table.groupBy("shard", "stretch").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("draw"))
    numbered = table.withColumn("place", place).join(starts, ["shard", "stretch"])
    return numbered.select("row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def measured(docs: DataFrame) -> DataFrame:
    """The sizes of `docs` (doc_id, text): doc_id, size (UTF-8 bytes and 1), words, text_crc32.

    A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )


def document_shards_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of every document, in 16 shards of nearly equal bytes, words and rows."""
    sizes = measured(load_table(spark, base_dir, "documents"))
    return packed(sizes, "text_hash", ["size", "words"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
