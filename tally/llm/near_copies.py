"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is its set of five-word shingles, hashed once; its sketch is the k smallest
hashes. Inverted lists of the retained values bring together documents that may be alike:

1. Documents with the same set form one class, and only one of them goes on.
2. Lists of the 16 smallest values show which classes share enough of them to have any
   near copy. Most have none and stop here, having moved 16 numbers each.
3. For the others, lists of the 256 smallest values are shortened by the prefix rule: two
   sets that must share all but a few values also share one of their few rarest. A passage
   that thousands of unrelated documents quote is never among the rarest.
4. Documents that these short lists connect are a family. The members' retained values give
   the overlaps of all its members at once, as one matrix; where a set is larger than its
   sketch, the union sketch of a pair estimates its similarity, and pairs near the threshold
   or above it are decided on the full sets. A family too large for one task is compared in
   blocks, and most of it only once. Only links that join something new leave a task, never all pairs.

A link at the threshold escapes steps 2 and 3 with a chance below one in a hundred million.
"""

from __future__ import annotations

from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.common import saved, shingles_of, with_columns
from tally.sources.tables import load_table

FEW, K = 16, 256
#: The chance at which a link at the threshold may escape the comparison of FEW values.
ESCAPE = 1e-8
#: Members of a large family that each of its blocks is compared with.
SEEN = 16


def with_lowest(df: DataFrame, key: str, value: str) -> DataFrame:
    """`df` with the lowest `value` of each `key` as low.

    Lowest values are found before the shuffle and joined back, so a key with very many rows
    is split over tasks, which a window wouldn't allow.
    """
    return df.join(df.groupBy(key).agg(F.min(value).alias("low")), key)


def components(links: DataFrame) -> DataFrame:
    """(id, root) for each id in `links` (a, b): the smallest id that links lead to.

    Alternates two steps until nothing changes: each id hands its smallest neighbour to its
    larger ones, then to its smaller ones.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = with_lowest(links.union(links.select("b", "a")), "a", "b").withColumn("low", F.least("a", "low"))
        down = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        joined = with_lowest(down, "a", "b").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = saved(joined.where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def linked_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first one that links lead to.

    Two sets are linked if they share at least `percent` of their union.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    sketches = [s[:K] for s in sets]
    owner = np.repeat(np.arange(count), np.minimum(sizes, K))
    _, value, many = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    column = np.cumsum(many > 1) - 1
    common = many[value] > 1
    owner, column = owner[common], column[value[common]]
    overlap = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        lists = np.zeros((count, 4096), np.float32)
        lists[owner[here], column[here] - start] = 1
        overlap += lists @ lists.T

    whole = sizes <= K
    union = sizes[:, None] + sizes[None] - overlap
    linked = (100 * overlap >= percent * union) & whole[:, None] & whole[None]
    root = np.arange(count)
    while True:
        low = np.minimum(root, np.where(linked, root[None], count).min(axis=1))
        if (low == root).all():
            break
        root = low

    small, large = np.minimum(sizes[:, None], sizes[None]), np.maximum(sizes[:, None], sizes[None])
    open_pairs = (overlap >= np.minimum(small, K) - missing(K, percent)) & (100 * small >= percent * large)
    open_pairs &= ~(whole[:, None] & whole[None]) & (root[:, None] != root[None])
    a, b = np.nonzero(np.triu(open_pairs, 1))
    for i in np.argsort(-overlap[a, b], kind="stable"):
        x, y = a[i], b[i]
        if root[x] != root[y] and alike(sets[x], sets[y], percent):
            root[root == max(root[x], root[y])] = min(root[x], root[y])
    return root


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share `percent` of their union: by their union sketch if that is clear."""
    lowest = np.union1d(a[:K], b[:K])[:K]
    both = np.isin(lowest, a[:K], assume_unique=True) & np.isin(lowest, b[:K], assume_unique=True)
    if both.mean() < percent / 100 - 3 / np.sqrt(len(lowest)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def missing(size: int, percent: int) -> int:
    """How many of a sketch's values a linked set may lack: the mean and six standard deviations."""
    share = percent / 100
    return int(size * (1 - share) + 6 * np.sqrt(size * share * (1 - share)))


def blocks_for(rows: int, size: int, chosen: str = "true"):
    """How many blocks of at most about `rows` members and `size` bytes the `chosen` members fill."""
    by_rows = F.ceil(F.count_if(F.expr(chosen)) / rows)
    by_size = F.ceil(F.coalesce(F.sum(F.when(F.expr(chosen), F.col("bytes"))), F.lit(0)) / size)
    return F.greatest(by_rows, by_size).cast("int")


def links_in(families: DataFrame, sets: DataFrame, percent: int, rows: int, size: int) -> DataFrame:
    """Links (a, b) that connect the members of each family (id, root) as their sets do.

    A family of more than `rows` members or `size` bytes is split into blocks. Each block is
    compared in itself and with a few members that all blocks see, which joins most copies of one
    text at once. Members of the largest group so found needn't be compared with each other
    again, only with those outside of it.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        first = linked_members([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        joined = first != np.arange(len(first))
        return pa.table({"a": ids[joined], "b": ids[first[joined]]})

    def compared(dealt: DataFrame) -> DataFrame:
        """Links among the members that are dealt to the same x and y."""
        members = dealt.join(sets.select("id", "shingles"), "id")
        return saved(members.groupBy("root", "x", "y").applyInArrow(compare, "a long, b long"))

    members = families.join(sets.select("id", F.length("shingles").alias("bytes")), "id")
    members = saved(members.join(members.groupBy("root").agg(blocks_for(rows, size).alias("blocks")), "root"))
    own = F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))).cast("int")
    large = members.where("blocks > 1")
    seen = large.groupBy("root", "blocks", F.pmod(F.hash("id"), F.lit(SEEN))).agg(F.min("id").alias("id"))
    seen = seen.select("id", "root", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x"))
    dealt = members.select("id", "root", own.alias("x")).union(seen).distinct()
    links = compared(dealt.withColumn("y", F.col("x")))
    if large.isEmpty():
        return links

    found = components(links).withColumnRenamed("root", "group")
    grouped = large.join(found, "id", "left").select("id", "root", "bytes", F.coalesce("group", "id").alias("group"))
    largest = grouped.groupBy("root", "group").count().groupBy("root").agg(F.max(F.struct("count", "group")).alias("top"))
    outside = F.col("group") != F.col("top.group")
    parted = grouped.join(largest, "root").withColumn("outside", outside)
    room = parted.groupBy("root").agg(
        blocks_for(rows, size, "outside").alias("others"), blocks_for(rows, size, "NOT outside").alias("inner")
    )
    # Blocks of those outside come first; each is compared with every other block.
    parted = parted.join(room.where("others > 0"), "root")
    block = F.when(F.col("outside"), F.pmod(F.xxhash64("id"), "others"))
    block = block.otherwise(F.col("others") + F.pmod(F.xxhash64("id"), F.greatest("inner", F.lit(1)))).cast("int")
    last = F.when(F.col("outside"), F.col("others") + F.col("inner")).otherwise(F.col("others")) - 1
    parted = parted.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    pairs = parted.where("block != other").select(
        "id", "root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")
    )
    return links.union(compared(pairs))


def shared_values(percent: int) -> int:
    """Of FEW values, those that documents linked at `percent` share at least, but for a chance of ESCAPE."""
    share, fewer = percent / 100, 0.0
    for count in range(FEW):
        fewer += comb(FEW, count) * share**count * (1 - share) ** (FEW - count)
        if fewer >= ESCAPE:
            return count
    return FEW


def likely(classes: DataFrame, percent: int) -> DataFrame:
    """Ids of the classes that share enough of their 16 smallest values to have a near copy."""
    needed = shared_values(percent)
    if not needed:
        return classes.select("id")
    lists = classes.select("id", "n", F.explode("low").alias("value"))
    shared = lists.groupBy("value").agg(F.count("*").alias("many")).where("many > 1").select("value")
    found = lists.join(shared, "value").groupBy("id", "n").count()
    return found.where(F.col("count") >= F.least(F.lit(needed), "n")).select("id")


def short_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(value, id, n): each set's rarest retained values that another set retains too.

    A set of n values shares all but (100 - percent) % of them with any set it is linked to.
    Of a larger set only K values are seen, and six standard deviations more may be missing.
    """
    retained = sets.select("id", "n", F.explode("sketch").alias("value"))
    counts = retained.groupBy("value").agg(F.count("*").alias("many"))
    order = Window.partitionBy("id").orderBy("many", "value")
    ranked = retained.join(counts, "value").withColumn("nth", F.row_number().over(order))
    lacking = F.when(F.col("n") <= K * percent / 100, F.floor(F.col("n") * (100 - percent) / 100))
    allowed = F.coalesce(lacking, F.lit(missing(K, percent)))
    return ranked.where((F.col("nth") <= allowed + 1) & (F.col("many") > 1)).select("value", "id", "n")


def near_copies(
    docs: DataFrame, percent: int = 85, family_rows: int = 1024, family_bytes: int = 32 << 20
) -> DataFrame:
    """`docs` (doc_id, text) as doc_id, n_shingles, component_id and kept.

    Documents are linked if they share at least `percent` of the union of their shingles.
    component_id is the smallest doc_id that links lead to, and that document is kept.
    Texts of fewer than five words are one shingle; NULL texts and those without a word have
    none and are linked with nothing. A doc_id that occurs twice counts as two documents
    that are kept or dropped together. NULL ids are never linked.
    """

    def sketch(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = [shingles_of(text) for text in batch["text"].to_pylist()]
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([s[:FEW].view(np.int64) for s in sets], pa.list_(pa.int64())),
        ]

    def full(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = [shingles_of(text) for text in batch["text"].to_pylist()]
        return [
            pa.array([s.tobytes() for s in sets], pa.binary()),
            pa.array([s[:K].view(np.int64) for s in sets], pa.list_(pa.int64())),
        ]

    values = T.ArrayType(T.LongType())
    docs = docs.select("doc_id", "text")
    fields = [T.StructField("n", T.LongType()), T.StructField("class", T.BinaryType()), T.StructField("low", values)]
    sketched = saved(with_columns(docs, fields, sketch).drop("text"))
    classes = (
        sketched.where("n > 0 AND doc_id IS NOT NULL")
        .groupBy("class")
        .agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("low").alias("low"))
    )
    chosen = likely(classes, percent)
    texts = docs.withColumnRenamed("doc_id", "id").join(chosen, "id")
    fields = [T.StructField("shingles", T.BinaryType()), T.StructField("sketch", values)]
    sets = with_columns(texts, fields, full).drop("text")
    sets = saved(sets.withColumn("n", (F.length("shingles") / 8).cast("long")))

    lists = with_lowest(saved(short_lists(sets, percent)), "value", "id")
    families = components(lists.select(F.col("id").alias("a"), F.col("low").alias("b")))
    families = families.union(families.select("root", "root").distinct())
    roots = components(links_in(families, sets, percent, family_rows, family_bytes))

    of_class = classes.select("class", "id").join(roots, "id", "left")
    found = sketched.join(of_class.select("class", F.coalesce("root", "id").alias("root")), "class", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return found.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def near_copies_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return near_copies(load_table(spark, base_dir, "documents"))
