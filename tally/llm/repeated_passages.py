"""Removal of long passages that occur anywhere else in the corpus, to the byte.

What is long is told in bytes, and if wanted in words too: 400 bytes can be 30 words or 100.
Each window of that length is filed under its anchor: of the strings in it that are half as
long, the one of least hash. Equal windows have equal anchors at the same place, so the windows of one anchor
are all that must be compared. Neighbouring windows share an anchor and travel as one stretch
of text:

- Anchors that occur once have no repeated window. That settles most of a corpus.
- Stretches that occur twice as a whole are repeated as a whole.
- Of the rest, one copy of each goes to a shard of its anchor's. The common prefixes in a suffix
  array of the shard tell which windows two stretches share, to the byte.

An anchor with too many different stretches for one task, such as the end of a passage that
thousands of texts quote, has its windows counted by hash across tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tally.llm.common import EXACT, blocks, mixed, saved, with_columns, words_of
from tally.llm.suffix_order import common_prefixes, suffix_order
from tally.sources.tables import load_table

#: Stretches are compared in symbols of this many bytes, counted from the anchor; a word is one.
SYMBOL = 8
FACTOR = np.uint64(0xD6E8FEB86659FD93)
RESULTS = ("n_bytes", "n_removed", "n_spans", "kept")
#: A stretch has `size` bytes and `starts` windows, of `words` or of bytes. `times` is how often a
#: text holds it. The first stretch of a text carries `own`: the runs of bytes that the text itself repeats.
STRETCH = (
    "row binary, words boolean, anchor long, body long, at int, size int, starts int, lead int, times int, "
    "own array<struct<at: int, end: int>>"
)


def units(text: bytes, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a text, or hashes of its words, with the places where each begins and ends."""
    data = np.frombuffer(text, np.uint8)
    if words:
        begin, end, values = words_of(data, EXACT)
        return values, begin, end
    places = np.arange(len(data) + 1)
    return data, places[:-1], places[1:]


def anchor_size(window: int) -> int:
    """Half a window, so that its first and last string of this size cover it."""
    return (window + 1) // 2


def hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` units at each place, by doubling the width hashed so far."""
    out = mixed(data.astype(np.uint64) + np.uint64(1))
    done = 1
    while done < width:
        step = min(done, width - done)
        left, right = out[: max(0, len(out) - step)], out[step:]
        out = left * FACTOR + right
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(32)
        done += step
    return out


def stretches(values: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: its hash, the run's hash, first window, windows, and
    how far into the first window the anchor lies."""
    grams = hashes(values, anchor_size(window))
    choices = window - anchor_size(window) + 1
    least, where, done = grams, np.arange(len(grams), dtype=np.int32), 1
    while done < choices:
        step = min(done, choices - done)
        later = least[step:] < least[:-step]
        where = np.where(later, where[step:], where[:-step])
        least = np.where(later, least[step:], least[:-step])
        done += step
    first = np.concatenate([[0], np.flatnonzero(where[1:] != where[:-1]) + 1])
    last = np.concatenate([first[1:], [len(where)]]) - 1
    count, lead = last - first + 1, where[first] - first
    end = choices - 1
    ends = mixed(grams[first] * FACTOR + grams[first + end]) * FACTOR + mixed(grams[last] * FACTOR + grams[last + end])
    return grams[where[first]], mixed(ends + (count * 1000 + lead).astype(np.uint64)), first, count, lead


def joined_runs(at: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    """The runs that spans form, both edges of which ascend."""
    opens = np.flatnonzero(np.concatenate([[True], at[1:] > end[:-1]])[: len(at)])
    closes = np.concatenate([opens[1:], [len(at)]])[: len(opens)] - 1
    return [{"at": a, "end": b} for a, b in zip(at[opens].tolist(), end[closes].tolist())]


def shared_windows(
    texts: list[np.ndarray], anchors: np.ndarray, leads: np.ndarray, starts: np.ndarray, window: int
) -> list[np.ndarray]:
    """For each stretch, which of its windows occur in another one with the same anchor.

    Windows are equal if their whole symbols are, as common prefixes of suffixes tell, and the
    bytes that are left over on either side.
    """
    # One text of symbols: each stretch's blocks before the anchor, the anchor, those after it, an end mark.
    parts, places = [], []
    size, block = 0, SYMBOL // texts[0].itemsize
    for text, anchor, lead in zip(texts, anchors, leads):
        tail = lead + anchor_size(window)
        before, after = lead // block, (len(text) - tail) // block
        left = text[lead - before * block : lead].view(np.uint64)
        right = text[tail : tail + after * block].view(np.uint64)
        parts += [left, np.array([anchor], np.uint64), right, np.zeros(1, np.uint64)]
        places.append(size + before)
        size += before + after + 2
    places = np.array(places)
    values, symbols = np.unique(np.concatenate(parts), return_inverse=True)
    # Neither anchors nor end marks equal any block.
    symbols += 2
    symbols[places] += len(values)
    symbols[np.append(places[1:] - leads[1:] // block, size) - 1] = 1
    sequence = [*symbols.tolist(), 0]
    order = suffix_order(sequence)
    common = np.array(common_prefixes(sequence, order))

    stretch = np.repeat(np.arange(len(texts)), starts)
    nth = np.arange(len(stretch)) - np.repeat(np.cumsum(starts) - starts, starts)
    before = leads[stretch] - nth
    left, left_over = np.divmod(before, block)
    right, right_over = np.divmod(window - anchor_size(window) - before, block)
    length = left + 1 + right
    group = np.zeros(len(stretch), np.int64)
    for symbols_needed in np.unique(length):
        alike = np.empty(len(order), np.int64)
        alike[order] = np.cumsum(common < symbols_needed)
        chosen = length == symbols_needed
        # Lengths differ by one at most.
        group[chosen] = 2 * alike[(places[stretch] - left)[chosen]] + symbols_needed % 2

    _, inverse, many = np.unique(group, return_inverse=True, return_counts=True)
    picked = np.flatnonzero(many[inverse] > 1)
    data = np.concatenate([*texts, np.zeros(SYMBOL, texts[0].dtype)]).view(np.uint8)
    sizes = np.array([len(t) for t in texts])
    at = ((np.cumsum(sizes) - sizes)[stretch] + nth)[picked]
    left_over, right_over = left_over[picked], right_over[picked]
    keys = [
        group[picked],
        left_over,
        first_bytes(data, at, left_over),
        first_bytes(data, at + window - right_over, right_over),
    ]
    by_key = np.lexsort(keys)
    same = np.all([k[by_key[1:]] == k[by_key[:-1]] for k in keys], axis=0)
    shared = np.zeros(len(stretch), bool)
    shared[picked[by_key[1:][same]]] = shared[picked[by_key[:-1][same]]] = True
    return np.split(shared, np.cumsum(starts)[:-1])


def first_bytes(data: np.ndarray, at: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The `count` bytes (under 8) at each place, as one number."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(np.uint64)[:, 0]
    return eight & ((np.uint64(1) << (8 * count).astype(np.uint64)) - np.uint64(1))


def without_repeats(
    docs: DataFrame, window: int = 400, words: int | None = None, shard_rows: int = 2000, most_rows: int = 8192
) -> DataFrame:
    """`docs` with the bytes left of each text once repeated passages are taken out.

    A byte is removed if it lies in `window` bytes of UTF-8 that also start anywhere else, in the
    same text or another, or in a run of `words` words that does, whatever blanks divide them. All
    texts are judged as they came, so every copy goes. n_bytes is the text's size, n_removed the bytes taken out, n_spans the runs they form, kept (binary) the
    rest. NULL is an empty text. Columns of `docs` named like a result are replaced.
    """
    docs = docs.drop(*RESULTS)
    # Rows are told apart by their id and text; rows that share both have the same result.
    name = F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    row = F.unhex(F.md5(name.cast("binary"))).alias("row")
    texts = docs.select(row, F.coalesce("text", F.lit("")).alias("text"))

    schema = to_arrow_schema(T._parse_datatype_string(STRETCH))
    windows = {False: window} | ({True: words} if words else {})

    def file_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found, rows, own = [], [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                data = text.encode()
                for kind, width in windows.items():
                    if len(data) < width:
                        continue
                    values, begin, end = units(data, kind)
                    if len(values) < width:
                        continue
                    anchor, body, first, starts, lead = stretches(values, width)
                    at, end = begin[first], end[first + starts - 1 + width - 1]
                    _, one, same, times = np.unique(body, return_index=True, return_inverse=True, return_counts=True)
                    repeated = times[same] > 1
                    runs = joined_runs(at[repeated], end[repeated])
                    # A stretch that repeats is never dropped, and its runs go with it.
                    order = np.argsort(-times, kind="stable")
                    one, times = one[order], times[order]
                    kinds = np.full(len(one), kind)
                    found.append([kinds, anchor[one], body[one], at[one], (end - at)[one], starts[one], lead[one], times])
                    rows += [row] * len(one)
                    own += [runs or None] + [None] * (len(one) - 1)
            if found:
                kinds, anchor, body, *counts = (np.concatenate(c) for c in zip(*found))
                columns = [rows, kinds, anchor.view(np.int64), body.view(np.int64), *[c.astype(np.int32) for c in counts], own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema)], names=schema.names
                )

    same_anchor = Window.partitionBy("anchor")
    same_body = Window.partitionBy("anchor", "body")
    times = F.sum("times")
    filed = texts.mapInArrow(file_stretches, STRETCH)
    repeated = saved(
        filed.withColumn("seen", times.over(same_anchor))
        .where("seen > 1")
        .withColumn("copies", times.over(same_body))
        .withColumn("nth", F.row_number().over(same_body.orderBy("row", "at")))
    )
    whole = repeated.where("copies > 1").select("row", "at", (F.col("at") + F.col("size")).alias("end"))
    whole = whole.union(repeated.select("row", F.inline("own")))

    # One copy of each stretch whose anchor has others; a row is there once, however often it repeats.
    partly = repeated.where("copies < seen AND nth = 1")
    different = partly.groupBy("anchor").agg(F.count("*").alias("bodies"))
    partly = partly.join(different, "anchor").select(
        "row", "words", "anchor", "body", "copies", "at", "size", "starts", "lead", "bodies"
    )
    text_of = texts.join(partly, "row").select(
        *partly.columns,
        F.substring(F.col("text").cast("binary"), F.col("at") + 1, F.col("size")).alias("bytes"),
    )
    text_of = saved(text_of.dropDuplicates(["anchor", "body"]))

    def compare(table: pa.Table) -> pa.Table:
        kind = table["words"][0].as_py()
        leads, starts = table["lead"].to_numpy(), table["starts"].to_numpy()
        texts, begins, ends = zip(*[units(b, kind) for b in table["bytes"].to_pylist()])
        found = shared_windows(texts, table["anchor"].to_numpy().view(np.uint64), leads, starts, windows[kind])
        rows, ats = table["row"].to_pylist(), table["at"].to_pylist()
        spans = []
        for row, at, copies, shared, begin, end in zip(rows, ats, table["copies"].to_pylist(), found, begins, ends):
            if copies == 1 and shared.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], shared, [0]])))
                spans += [(row, at + begin[a], at + end[b - 1 + windows[kind] - 1]) for a, b in edges.reshape(-1, 2)]
        row, at, end = zip(*spans) if spans else ((), (), ())
        return pa.table({"row": pa.array(row, pa.binary()), "at": pa.array(at, pa.int32()), "end": pa.array(end, pa.int32())})

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = []
            for kind, at, text in zip(*[batch[c].to_pylist() for c in ("words", "at", "bytes")]):
                values, begin, end = units(text, kind)
                keys = hashes(values, windows[kind])
                found.append((keys.view(np.int64), at + begin[: len(keys)], at + end[windows[kind] - 1 :]))
            key, at, end = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
            every = [pa.array(key, pa.int64()), pa.array(at, pa.int32()), pa.array(end, pa.int32())]
            offsets = np.cumsum([0, *[len(f[0]) for f in found]]).astype(np.int32)
            keys = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(every, ["key", "at", "end"]))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["anchor"], batch["copies"], keys], names=["row", "anchor", "copies", "keys"]
            )

    shards = max(1, -(-text_of.count() // shard_rows))
    few = text_of.where(F.col("bodies") <= most_rows)
    few = few.groupBy("words", F.pmod("anchor", F.lit(shards))).applyInArrow(compare, "row binary, at int, end int")
    many = text_of.where(F.col("bodies") > most_rows).mapInArrow(
        list_windows, "row binary, anchor long, copies long, keys array<struct<key: long, at: int, end: int>>"
    )
    many = many.select("row", "anchor", "copies", F.inline("keys"))
    again = many.groupBy("anchor", "key").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "key")
    many = many.where("copies = 1").join(again, ["anchor", "key"]).select("row", "at", "end")

    spans = whole.union(few).union(many).distinct()
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "end"))).alias("spans"))
    beside = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text", row)
    return cut(beside.join(spans, "row", "left").drop("row")).select("doc.*", "text", *RESULTS)


def cut(docs: DataFrame) -> DataFrame:
    """`docs` with the results of taking `spans` (at, end; in order) out of `text`."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data = (text or "").encode()
            kept, end, runs = [], 0, 0
            for span in spans or ():
                if span["at"] > end or not runs:
                    kept.append(data[end : span["at"]])
                    runs += 1
                end = max(end, span["end"])
            kept = b"".join([*kept, data[end:]])
            out.append((len(data), len(data) - len(kept), runs, kept))
        sizes, removed, runs, kept = zip(*out) if out else ((), (), (), ())
        return [pa.array(c, pa.int64()) for c in (sizes, removed, runs)] + [pa.array(kept, pa.binary())]

    fields = [T.StructField(n, T.LongType()) for n in RESULTS[:3]] + [T.StructField("kept", T.BinaryType())]
    return with_columns(docs, fields, compute)


def kept_text(found: DataFrame) -> DataFrame:
    """`text` from the bytes in `kept`; characters that a cut left incomplete are dropped."""
    return with_columns(
        found,
        [T.StructField("text", T.StringType())],
        lambda batch: [pa.array([b.decode("utf-8", "ignore") for b in batch["kept"].to_pylist()], pa.string())],
    )


def passages_removed_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """What repeated passages take out of every document, and the text that is left."""
    found = without_repeats(load_table(spark, base_dir, "documents").select("doc_id", "text"))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return kept_text(found).select("doc_id", "n_bytes", "n_removed", "n_spans", digest, "text")
