"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and stored as bit slices: one bitmap over the
rows of a block for each bit of each component. A query's scores are never
computed row by row. Its weights select slices, which carry-save adders sum up
for all rows of the block at once, giving the slices of the scores. Walking these
from the most significant one down finds the top rows; rows that tie at the
boundary are resolved exactly, by id. Blocks of queries meet blocks of rows in
separate tasks, which return only their k best rows for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.tables import load_table

SCHEMA = "query_id long, vec_id long, score long"


class BitSlices:
    """Integer vectors of one length, in bit slices. Rows are expected in order of their ids."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rows, self.width = vectors.shape
        self.low = int(vectors.min(initial=0))
        self.bits = max(1, (int(vectors.max(initial=0)) - self.low).bit_length())
        raised = np.zeros((self.width, -(-rows // 64) * 64), np.int64)
        raised[:, :rows] = vectors.T - self.low
        slices = [np.packbits((raised >> b) & 1, axis=1).view(np.uint64) for b in range(self.bits)]
        plain = np.stack(slices, axis=1).reshape(self.width * self.bits, -1)
        # A negative weight times v equals its size times the complement of v, less a constant.
        self.slices = np.concatenate([plain, ~plain])
        self.every = np.packbits(np.arange(raised.shape[1]) < rows).view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of each row's score less its smallest possible value, least significant first."""
        size = np.abs(query)
        first = np.arange(self.width) * self.bits + np.where(query < 0, self.width * self.bits, 0)
        weights = [first[(size >> j) & 1 == 1] for j in range(int(size.max(initial=0)).bit_length())]
        found, carried = [], np.empty((0, self.slices.shape[1]), np.uint64)
        place = 0
        while place < len(weights) + self.bits - 1 or len(carried):
            picked = [w + place - j for j, w in enumerate(weights) if 0 <= place - j < self.bits]
            rows = np.concatenate([self.slices[np.concatenate(picked)] if picked else carried[:0], carried])
            carries = []
            while len(rows) > 2:
                n = len(rows) // 3
                a, b, c = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n]
                half = a ^ b
                carries.append((a & b) | (c & half))
                rows = np.concatenate([half ^ c, rows[3 * n :]])
            if len(rows) == 2:
                carries.append((rows[0] & rows[1])[None])
                rows = (rows[0] ^ rows[1])[None]
            found.append(rows[0] if len(rows) else np.zeros_like(self.every))
            carried = np.concatenate(carries) if carries else carried[:0]
            place += 1
        return found

    def top(self, query: np.ndarray, k: int, but: np.ndarray) -> np.ndarray:
        """Places of the k best rows; `but` has the places of rows that take no part."""
        open_rows = self.every.copy()
        if len(but):
            barred = np.zeros(64 * len(open_rows), np.uint8)
            barred[but] = 1
            open_rows &= ~np.packbits(barred).view(np.uint64)
        sure = np.zeros_like(open_rows)
        for piece in reversed(self.scores(query)):
            ahead = open_rows & piece
            count = int(np.bitwise_count(sure).sum() + np.bitwise_count(ahead).sum())
            if count > k:
                open_rows = ahead
            else:
                sure |= ahead
                open_rows &= ~piece
            if count == k:
                return places(sure)
        chosen = places(sure)
        return np.concatenate([chosen, places(open_rows)[: k - len(chosen)]])


def places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)))


def quantised(vector: str, steps: int):
    """floor(steps * x) of each component; NULL if one is NULL, infinite or not a number."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    return F.when(usable & (F.size(vector) > 0), whole)


def top_by_inner_product(
    rows: DataFrame, queries: DataFrame, k: int, row_block: int = 1 << 16, query_block: int = 1 << 11
) -> DataFrame:
    """The k best rows for each query: query_id, rank, vec_id, score.

    Both inputs hold vec_id and an integer array `vector`; rows with NULL in either take no
    part. A query meets every row of its length but those with its own id. Equal scores rank
    by smaller vec_id. Scores must fit 64 bits.
    """
    rows, queries = (
        x.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
        for x in (rows, queries)
    )
    row_blocks = max(1, -(-rows.count() // row_block))
    query_blocks = max(1, -(-queries.count() // query_block))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        ).groupBy("row_block", "query_block")

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        row_lengths, query_lengths = (
            np.asarray(x["vector"].combine_chunks().value_lengths()) for x in (block, asked)
        )
        for length in np.intersect1d(row_lengths, query_lengths):
            ids, vectors = matrix(block, row_lengths == length, length)
            index = BitSlices(vectors)
            for query_id, query in zip(*matrix(asked, query_lengths == length, length)):
                own = np.arange(*np.searchsorted(ids, [query_id, query_id + 1]))
                best = index.top(query, k, own)
                out.append((np.full(len(best), query_id), ids[best], vectors[best] @ query))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = (
        dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
        .cogroup(dealt(queries, "query_block", query_blocks, "row_block", row_blocks))
        .applyInArrow(search, SCHEMA)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def matrix(table: pa.Table, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the chosen rows, in order of their ids."""
    picked = table.filter(pa.array(chosen)).sort_by("vec_id")
    values = picked["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return picked["vec_id"].to_numpy(), values.reshape(-1, length)


def embedding_neighbours_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product in steps of 1/64, of each twentieth one."""
    embeddings = load_table(spark, base_dir, "embeddings")
    rows = embeddings.select("vec_id", quantised("embedding", 64).alias("vector"))
    return top_by_inner_product(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)
