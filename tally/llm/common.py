"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.session import run_dir, work_dir

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, so lost executors cannot lose it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """`df` written as a Parquet table under the shared checkpoint folder and read back.

    As durable as `saved`, and several times smaller for large tables.
    """
    folder = run_dir(df.sparkSession, "corpus-step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def blocks(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in blocks of about `size` bytes, so that a task holds few texts at once."""
    for batch in batches:
        rows = max(1, batch.num_rows // max(1, -(-batch.nbytes // size)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_columns(
    df: DataFrame, fields: list[T.StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """`df` with columns computed block by block in Python.

    All other columns pass through untouched; one named like a new column is replaced.
    """
    kept = df.drop(*[f.name for f in fields])
    source = df.select(*[F.col(f"`{c}`") for c in df.columns])
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays(
                columns + compute(batch), names=names + [f.name for f in fields]
            )

    return source.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: A 64-bit value for each byte; in FOLDED, A-Z share those of a-z.
EXACT = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def words_of(data: np.ndarray, values: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in the bytes of a text, and a 64-bit hash of its bytes' `values`.

    A word's hash is the polynomial of its bytes: the difference of two prefix sums, divided
    by the power of its start. That gives all words of a text in a few array operations.
    """
    blank = np.concatenate([[True], _BLANK[data], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    begin, end = edges[::2], edges[1::2]
    if len(data) > len(_powers[0]):
        for i, factor in enumerate((_ODD, _INVERSE)):
            steps = np.full(2 * len(data), factor)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers[0][: len(data)], out=sums[1:])
    return begin, end, mixed((sums[end] - sums[begin]) * _powers[1][begin] + (end - begin).astype(np.uint64))


def shingles_of(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of each `width` words in a row; of all words if there are fewer."""
    *_, words = words_of(np.frombuffer((text or "").encode(), np.uint8))
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    joined = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        joined = mixed(joined * _ODD + words[i : i + count])
    return np.unique(joined)
