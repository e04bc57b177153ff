"""Groups the words of a corpus with their spelling variants: words one letter apart.

The distinct words form a trie held as a table of edges between branching nodes. Words walk
down it together: a state is a word, how much of it is matched, and the node reached. A state
makes its one edit at a branching node, where it leaves by a letter other than its own; from
there on it must match, a level in each step, until one word is left below, which is compared
letter by letter.

The edit lies in the first or the second half of a word. Words walk down one trie forwards
and one backwards, each time with their first half taken as matched. So no node near the
root, which most words share, is ever joined on. A longer word finds no shorter one;
the shorter one finds it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.common import blocks, mixed, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
_RUN = re.compile(LETTERS + "+")
_GAP = re.compile(LETTERS.replace("[", "[^"))
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """`text` in pieces of about `size` code points that end between words."""
    start = 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def word_counts(docs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """(word, n) for the runs of letters in `text`, A-Z in lower case.

    Words of fewer than `shortest` letters or `rarest` occurrences are left out. NULL texts
    have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 8 << 20):
            found = Counter()
            for text in batch.column(0).to_pylist():
                for piece in pieces(text or ""):
                    # On bytes, lower() changes A-Z alone.
                    found.update(_RUN.findall(piece.encode().lower().decode()))
            kept = {w: n for w, n in found.items() if len(w) >= shortest}
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"]
            )

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def prefixes(words: list[str]) -> tuple[np.ndarray, ...]:
    """For each word and each depth from just before its middle: word's place, depth, node, letter.

    A node is a hash of the letters above it, taken from running sums over all words at once;
    letter is the code point that follows, 0 at the word's end.
    """
    letters = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    depth = np.arange(len(letters)) - starts[owner]

    def powers(base: int) -> np.ndarray:
        steps = np.full(len(letters), base, np.uint64)
        steps[:1] = 1
        return np.cumprod(steps, dtype=np.uint64)

    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(mixed(letters.astype(np.uint64) + np.uint64(1)) * powers(_BASE), out=sums[1:])
    above = (sums[:-1] - sums[starts[owner]]) * powers(_UNBASE)[starts[owner]]
    node = mixed(above + mixed(depth.astype(np.uint64) + np.uint64(1)))
    late = depth >= (lengths[owner] - 1) // 2
    return owner[late], depth[late], node[late], letters[late]


def trie_paths(words: DataFrame) -> DataFrame:
    """`words` (word, n) in both directions, with the branching nodes on their way down.

    Columns: backward, path (the word as read in that direction), n, and stops, an array of
    (depth, node, letter).
    """
    both = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    both = stored(both.select(
        F.monotonically_increasing_id().alias("id"),
        "backward",
        F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")).alias("path"),
        "n",
    ))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1 << 20):
            ids, backward = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            owner, depth, node, letter = prefixes(batch.column(2).to_pylist())
            node = np.where(backward[owner], ~node, node).view(np.int64)
            columns = [ids[owner], depth.astype(np.int32), node, letter.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "depth", "node", "letter"])

    steps = both.select("id", "backward", "path").mapInArrow(walk, "id long, depth int, node long, letter int")
    # One shuffle tells which nodes branch and keeps the steps there; joining them back would take two.
    below = Window.partitionBy("node")
    stops = (
        steps.select("*", F.min("letter").over(below).alias("least"), F.max("letter").over(below).alias("most"))
        .where("least < most")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "node", "letter"))).alias("stops"))
    )
    return both.join(stops, "id").drop("id")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n), both ways round, for words of `words` (word, n) one letter apart.

    One letter is inserted, deleted or replaced. Each word of `words` comes once in it.
    """
    paths = stored(trie_paths(words))
    stop = F.posexplode("stops").alias("i", "stop")
    after = F.get("stops", F.col("i") + 1)
    walked = paths.select("*", stop).withColumn("after", after)
    ends = F.col("after").isNull()
    edges = walked.select(
        F.col("stop.node").alias("node"),
        F.col("stop.letter").alias("letter"),
        F.col("after.node").alias("child"),
        (F.col("after.depth") - F.col("stop.depth")).alias("letters"),
        F.when(ends, F.col("path")).alias("leaf"),
        F.when(ends, F.col("n")).alias("leaf_n"),
    ).distinct()
    # The letters that leave a node, known one edge before it, spare states that would end there.
    onward = edges.groupBy(F.col("node").alias("child")).agg(F.collect_set("letter").alias("onward"))
    # Edges to a last word have no child; they join by a key of their own, each to nothing.
    key = F.coalesce("child", F.xxhash64("leaf"))
    edges = stored(edges.join(onward.withColumnRenamed("child", "_child"), key == F.col("_child"), "left").drop("_child"))
    # `longer` is 1 where the edit inserted a letter, so that the other word is longer by one.
    unedited = walked.where(F.col("stop.depth") >= F.floor(F.length("path") / 2)).select(
        "backward", "path", "n",
        F.col("stop.depth").alias("matched"),
        F.col("stop.node").alias("node"),
        F.col("stop.letter").alias("own"),
    )
    moved = (
        unedited.join(edges, "node")
        .where("letter != own")
        .withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("matched", F.col("matched") - F.col("longer"))
    )
    found = []
    while True:
        moved = stored(moved.where(still_near()).select(
            "backward", "path", "n", "longer", "leaf", "leaf_n",
            F.col("child").alias("node"), (F.col("matched") + F.col("letters")).alias("matched"),
        ))
        found.append(moved.where("leaf IS NOT NULL"))
        going = moved.where("leaf IS NULL").drop("leaf", "leaf_n")
        if going.isEmpty():
            break
        moved = going.withColumn("letter", own_letter(F.col("matched"))).join(edges, ["node", "letter"])
    every = found[0]
    for more in found[1:]:
        every = every.union(more)

    def forwards(path: str) -> Column:
        return F.when(F.col("backward"), F.reverse(path)).otherwise(F.col(path))

    pairs = every.select(forwards("path").alias("word"), "n", forwards("leaf").alias("near"), F.col("leaf_n").alias("near_n"))
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct()


def own_letter(place: Column) -> Column:
    """The code point at a place of a state's word, counted from 0; 0 at its end."""
    return F.ascii(F.substring("path", place + 1, F.lit(1)))


def still_near() -> Column:
    """Whether a state can still reach a word one letter away; for the last word below, whether it is one."""
    leaf, length = F.col("leaf"), F.length("path")
    fits = (F.length("leaf") == length + F.col("longer")) & (F.levenshtein("path", "leaf", 1) == 1)
    reached = F.col("matched") + F.col("letters")
    goes_on = (reached <= length) & F.array_contains("onward", own_letter(reached))
    return F.when(leaf.isNull(), goes_on).otherwise(fits)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for `forms` (word, form): each word's forms followed to the last.

    Each step doubles the distance looked ahead, so chains of any length take few steps.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if ahead.join(onward, "root", "left_semi").isEmpty():
            return ahead
        ahead = stored(
            ahead.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        )


def spelling_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """`words` (word, n) with the form each is likely a variant of.

    form is the near word (one letter apart) of largest n, ties to the smaller in code-point
    order, if it is at least `times` as frequent (more than 1), else NULL; form_n its n. root
    follows forms to the last one, and is the word itself without a form. n_near counts the
    near words. An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = stored(near.select(
        "word", "n_near", F.when(F.col("best.near_n") >= times * F.col("n"), F.col("best")).alias("form")
    ))
    forms = near.where("form IS NOT NULL").select("word", F.col("form.near").alias("form"))
    return (
        words.join(near, "word", "left")
        .join(roots(forms), "word", "left")
        .select(
            "word",
            F.col("form.near").alias("form"),
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.col("form.near_n").alias("form_n"),
        )
    )
