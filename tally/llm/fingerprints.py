"""Fixed-size document fingerprints by one-permutation MinHash.

Each shingle of a text is hashed once; the hash's high bits choose one of 256 bins and
the bin keeps its smallest hash. An empty bin copies a full one, chosen by a hash of its
own number that all texts share (optimal densification). Only the low four bits of each
bin are stored, 128 bytes a document, and the chance that such bits agree by accident is
taken off when two fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tally.llm.common import mixed, with_columns

#: Shingles are this many bytes: about two words, so that texts which only share a language differ.
SHINGLE_BYTES = 12
BINS, BITS = 256, 4
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
_ACCIDENT = 2.0**-BITS


def fingerprint(text: str | None) -> str:
    """256 hexadecimal digits, one a bin; empty for a NULL or empty text.

    A text shorter than a shingle counts as one shingle.
    """
    data = (text or "").encode()
    if not data:
        return ""
    count = max(1, len(data) - SHINGLE_BYTES + 1)
    data = data.ljust(SHINGLE_BYTES, b"\0")
    start = np.ndarray((count,), "<u8", data, 0, (1,))
    end = np.ndarray((count,), "<u8", data, SHINGLE_BYTES - 8, (1,))
    hashes = np.sort(mixed(start * np.uint64(0x9E3779B97F4A7C15) ^ mixed(end)))
    first = np.minimum(np.searchsorted(hashes, _EDGES), count - 1)
    least = hashes[first]
    full = (least >> np.uint64(56)) == np.arange(BINS)
    source = np.arange(BINS)
    attempt = 1
    while len(empty := np.flatnonzero(~full[source])):
        tried = mixed((empty + BINS * attempt).astype(np.uint64))
        source[empty] = (tried % np.uint64(BINS)).astype(np.int64)
        attempt += 1
    low = (least[source] & np.uint64(15)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes().hex()


def likeness(left: str, right: str) -> float:
    """Estimated share of shingles in common, from 0 to 1; two empty texts are alike."""
    if not left or not right:
        return float(left == right)
    agree = np.mean(np.frombuffer(left.encode(), np.uint8) == np.frombuffer(right.encode(), np.uint8))
    return max(0.0, float((agree - _ACCIDENT) / (1 - _ACCIDENT)))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """`docs` with the fingerprint of a text column."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(fingerprint, batch[text].to_pylist()), pa.string())]

    return with_columns(docs, [T.StructField(name, T.StringType())], compute)


def with_likeness(pairs: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """`pairs` with the likeness of two fingerprint columns, for each name; NULL counts as empty."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                [likeness(a or "", b or "") for a, b in zip(batch[left].to_pylist(), batch[right].to_pylist())],
                pa.float64(),
            )
            for left, right in columns.values()
        ]

    return with_columns(pairs, [T.StructField(name, T.DoubleType()) for name in columns], compute)
