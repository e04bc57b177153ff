"""Mixing sources to target weights, in words, over equally mixed output shards.

A source larger than its target gives some of its documents, a smaller one is passed
over several times. Each pass takes documents in a seeded random order. Documents are taken
whole: the last pass ends before or after the one that reaches the target, whichever is nearer.

Output shards get exact quotas of each source's blocks from a splitting tree: a node's
block places are put in random order and cut in half, which makes the sources' counts
in a half multivariate hypergeometric. The quotas are then filled with disjoint blocks
of the source in permuted order, and each shard is shuffled by itself.

Everything is DataFrame operations; only tables of one row per source and block are
ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.common import WORD, saved
from tally.sources.tables import load_table

#: A document's place in its source's random order is a number of KEY_BITS bits; its first
#: bits are the document's block.
KEY_BITS = 60
#: Words that an output shard holds at most, about, once there are more than 16 shards.
SHARD_WORDS = 500_000_000
RESULTS = ("size", "source_size", "target", "taken", "parts")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 64 - KEY_BITS)


def targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Each source's share of all words: `sizes` (source, source_size) with `target`.

    Sources in code-point order, NULL last, take the weights in turn. No target exceeds
    `most` times its source's size; what is cut off goes to the others by weight. Once
    sources are ordered by how soon they reach that limit, the limited ones come first.
    """
    every = Window.partitionBy()
    order = every.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    soonest = every.orderBy("limit_at", F.asc_nulls_last("source"))
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (
        sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("limit_at", F.col("limit") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(every))
        .withColumn("weights", F.sum("weight").over(every))
    )

    def level(limits: Column, weights_out: Column) -> Column:
        left = F.greatest(F.col("weights") - F.coalesce(weights_out, F.lit(0.0)), F.lit(1e-9))
        return (F.col("words") - F.coalesce(limits, F.lit(0.0))) / left

    limited = weighed.withColumn(
        "limited", F.col("limit_at") <= level(F.sum("limit").over(before), F.sum("weight").over(before))
    )
    cut = [F.sum(F.when(F.col("limited"), F.col(c))).over(every) for c in ("limit", "weight")]
    target = F.when(F.col("limited"), F.col("limit")).otherwise(F.col("weight") * level(*cut))
    return limited.select("source", "source_size", target.alias("target"))


def same(left: DataFrame, right: DataFrame, columns: tuple[str, ...], how: str = "inner") -> DataFrame:
    """A join on columns that may be NULL, keeping one copy of them."""
    renamed = right.select(*[F.col(c).alias(f"_{c}" if c in columns else c) for c in right.columns])
    on = reduce(Column.__and__, [left[c].eqNullSafe(renamed[f"_{c}"]) for c in columns])
    return left.join(renamed, on, how).drop(*[f"_{c}" for c in columns])


def cuts(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """`plan` with the place at which the last pass ends: cut, left (words wanted there), tied (words there).

    The place is found by its bits, 12 at a time: words are summed by those bits, and the
    running sum tells which value holds the last word. So no step orders more than 4096 rows
    of a source.
    """
    found = plan.withColumn("cut", F.lit(0).cast("long")).withColumn("left", F.col("rest"))
    for shift in (48, 36, 24, 12, 0):
        here = same(sized, found.where("rest > 0").select("source", "cut", "left"), ("source",))
        sums = (
            here.where(F.shiftright("key", shift + 12) == F.col("cut"))
            .groupBy("source", "left", F.shiftright("key", shift).alias("cut"))
            .agg(F.sum("size").alias("tied"))
        )
        running = F.sum("tied").over(Window.partitionBy("source").orderBy("cut"))
        ends = (
            sums.withColumn("before", running - F.col("tied"))
            .where("before < left AND left <= before + tied")
            .select("source", "cut", (F.col("left") - F.col("before")).alias("left"), "tied")
        )
        found = same(plan, ends, ("source",), "left")
    return found


def shard_quotas(places: DataFrame, levels: int, seed: int) -> DataFrame:
    """(source, nth) places with `shard`, from a splitting tree of 2 ** levels leaves."""
    tree = places.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "nth"), "source", "nth")
        late = F.row_number().over(order) * 2 > F.count("*").over(node) + F.col("shard") % 2
        tree = tree.withColumn("shard", F.col("shard") * 2 + late.cast("int"))
    return tree


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """`docs` with what the mix takes of each document.

    size is the text's words, source_size and target are its source's, taken is the words
    taken, repeats counted: a multiple of size. parts lists each time the document is taken: pass, words,
    shard and order within the shard. There are 16 shards, or the power of 2 that
    leaves them `shard_words` words or fewer. Only the columns in `keep` come along, by default all:
    a mix that needs no texts moves none. NULL texts have no words; NULL
    is a source of its own. Rows that share doc_id and text are taken together. Columns
    of `docs` named like a result are replaced.
    """
    docs = docs.drop(*RESULTS)
    keep = docs.columns if keep is None else keep
    key = place(seed)
    sized = saved(docs.select("source", key.alias("key"), word_count("text").alias("size")))
    plan = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-12), F.lit(0))
    plan = plan.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    )
    plan = saved(cuts(sized, saved(plan)))

    words = plan.agg(F.sum("source_size")).first()[0] or 0
    levels = max(4, (-(-words // shard_words) - 1).bit_length())
    block_bits = levels + 4
    block = F.shiftright("key", KEY_BITS - block_bits).cast("int")
    blocks = sized.groupBy("source", block.alias("block")).agg(F.sum("size").alias("block_size"))
    blocks = same(blocks, plan, ("source",))
    last = F.shiftright("cut", KEY_BITS - block_bits)
    drawn = (
        blocks.where("block_size > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), "passes")))
        .where((F.col("pass") < F.col("passes")) | (F.col("block") <= last))
        .select("source", "block", "pass")
    )
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block", "pass"), "block", "pass")
    drawn = saved(drawn.withColumn("nth", F.row_number().over(permuted)))
    quotas = shard_quotas(drawn.select("source", "nth"), levels, seed)
    by_shard = Window.partitionBy("source").orderBy("shard", "nth")
    quotas = quotas.select("source", "shard", F.row_number().over(by_shard).alias("nth"))
    homes = same(drawn, quotas, ("source", "nth")).groupBy("source", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("pass", "shard"))).alias("shards")
    )
    blocks = same(blocks.drop("block_size"), homes, ("source", "block"), "left")

    # Columns of `docs` travel in a struct, so that none can clash with the plan's.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        "source",
        key.alias("key"),
        word_count("text").alias("size"),
    ).withColumn("block", block)
    nearer_with = F.col("left") * 2 >= F.col("tied")
    in_last = (F.col("key") < F.col("cut")) | ((F.col("key") == F.col("cut")) & nearer_with)

    def part(number: Column) -> Column:
        return F.struct(
            number.alias("pass"),
            F.when((number < F.col("passes")) | in_last, F.col("size")).otherwise(0).cast("long").alias("words"),
            F.col("shards")[number].alias("shard"),
            F.xxhash64(F.lit(seed), F.col("key"), number).alias("order"),
        )

    parts = F.filter(
        F.transform(F.sequence(F.lit(0).cast("long"), "passes"), part), lambda p: p["words"] > 0
    )
    mixed = same(rows, blocks, ("source", "block")).withColumn("parts", parts)
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return mixed.select("row.*", "size", "source_size", "target", taken.alias("taken"), "parts")


def mixture(mixed: DataFrame) -> DataFrame:
    """The documents as the mix has them: a row each time one is taken, shards in random order.

    A shard is written by several tasks, each with a stretch of its order.
    """
    taken = mixed.withColumn("part", F.explode("parts"))
    stretch = F.shiftright("part.order", 60)
    shuffled = taken.repartition(F.col("part.shard"), stretch)
    return shuffled.sortWithinPartitions("part.shard", "part.order").drop(*RESULTS, "part")


def mixed_documents_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources, weighing 1, 2 and 3 in turn, takes of every document."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mix(docs, keep=["doc_id"]).select("doc_id", "size", "source_size", "target", "taken", "parts")
