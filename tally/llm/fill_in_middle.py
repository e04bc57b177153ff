"""Rearranges texts for fill-in-the-middle training, by piece tables.

A text is never cut itself. It is described by pieces (buffer, start, end) over two buffers
that stay as they are: the text's bytes and the sentinels'. Two cuts between lines split the
text's one piece into prefix, middle and suffix; a form puts these in another order with a
sentinel before each. Texts are only put together, or hashed, piece by piece at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tally.llm.common import with_columns
from tally.sources.tables import load_table

#: Sentinels by the part they stand before: prefix, suffix, middle.
SENTINELS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: The order of a text's parts in each form.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PARTS = ("prefix", "middle", "suffix")


class Piece(NamedTuple):
    """Bytes start to end of an immutable buffer."""

    buffer: memoryview
    start: int
    end: int

    def split(self, *places: int) -> list[Piece]:
        """This piece cut at places counted from the buffer's start."""
        edges = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]

    @property
    def data(self) -> memoryview:
        return self.buffer[self.start : self.end]


def whole(data: bytes) -> Piece:
    return Piece(memoryview(data), 0, len(data))


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; the last one may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def arrange(text: bytes, ends: np.ndarray, numbers: list[int], rate: int, spm: int) -> tuple[str, list[Piece]]:
    """The form of a text and its pieces in that form's order, sentinels included.

    Texts that are empty or hold a sentinel stay plain, and so do all but `rate` in 100;
    `spm` in 100 of the others put the suffix first.
    """
    if not text or any(s in text for s in SENTINELS.values()) or numbers[2] % 100 >= rate:
        return "plain", [whole(text)]
    form = "spm" if numbers[3] % 100 < spm else "psm"
    places = sorted(n % (len(ends) + 1) for n in numbers[:2])
    parts = dict(zip(PARTS, whole(text).split(*(int(ends[p - 1]) if p else 0 for p in places))))
    return form, [piece for name in FORMS[form] for piece in (whole(SENTINELS[name]), parts[name])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of `output` that give back the original text, in its order."""
    if form == "plain":
        return [whole(output)]
    parts, start = {}, len(SENTINELS[FORMS[form][0]])
    for name, after in zip(FORMS[form], FORMS[form][1:] + (None,)):
        end = output.index(SENTINELS[after], start) if after else len(output)
        parts[name] = Piece(memoryview(output), start, end)
        start = end + len(SENTINELS[after]) if after else end
    return [parts[name] for name in PARTS]


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(p.data for p in pieces)


def digest(pieces: list[Piece]) -> str:
    """The hex SHA-256 of the pieces' bytes in a row, read where they lie."""
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece.data)
    return total.hexdigest()


def characters(piece: Piece) -> int:
    """Code points of a piece: bytes that don't continue one."""
    return int(np.count_nonzero((np.frombuffer(piece.data, np.uint8) & 0xC0) != 0x80))


def _texts(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    """A column's texts as UTF-8, one at a time; NULL as empty."""
    column = batch.column(batch.schema.get_field_index(name)).cast(pa.binary())
    return (value.as_py() or b"" for value in column)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50) -> DataFrame:
    """`docs` (doc_id, text) with each text rearranged for fill-in-the-middle training.

    New columns: n_lines; form, "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle)
    or "plain" (unchanged); prefix_chars and middle_chars, NULL if plain; output, the new text.
    `rate` in 100 texts are rearranged, `spm` in 100 of these as spm; doc_id and `seed` decide
    which, and between which lines the cuts fall. A NULL text counts as empty; an empty one,
    or one that holds a sentinel, stays plain. Columns of `docs` named like a new one are replaced.
    """
    fields = [
        T.StructField("n_lines", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()),
    ]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = batch.column(batch.schema.get_field_index("doc_id")).to_pylist()
        rows = []
        for doc_id, text in zip(ids, _texts(batch, "text")):
            ends = line_ends(text)
            form, pieces = arrange(text, ends, draws(doc_id, seed), rate, spm)
            parts = {} if form == "plain" else dict(zip(FORMS[form], pieces[1::2]))
            counts = [characters(parts[p]) if parts else None for p in ("prefix", "middle")]
            rows.append((len(ends), form, *counts, joined(pieces)))
        columns = list(zip(*rows)) or [[]] * len(fields)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        *counts, output = (pa.array(c, k) for c, k in zip(columns, kinds))
        return [*counts, output.cast(pa.string())]

    return with_columns(docs, fields, compute)


def restored(docs: DataFrame) -> DataFrame:
    """`docs` (output, form) with `text`, the original that each output was made from.

    A NULL output or form gives a NULL text.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        forms = batch.column(batch.schema.get_field_index("form")).to_pylist()
        given = batch.column(batch.schema.get_field_index("output")).is_valid().to_pylist()
        texts = [
            joined(restore(output, form)) if form and there else None
            for output, form, there in zip(_texts(batch, "output"), forms, given)
        ]
        return [pa.array(texts, pa.binary()).cast(pa.string())]

    return with_columns(docs, [T.StructField("text", T.StringType())], compute)


def hashed(docs: DataFrame) -> DataFrame:
    """`docs` (output, form) with the SHA-256 of each output and of the text restored from it."""
    fields = [T.StructField(n, T.StringType()) for n in ("output_sha256", "restored_sha256")]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        forms = batch.column(batch.schema.get_field_index("form")).to_pylist()
        rows = [
            (digest([whole(output)]), digest(restore(output, form or "plain")))
            for output, form in zip(_texts(batch, "output"), forms)
        ]
        return [pa.array(c, pa.string()) for c in (list(zip(*rows)) or [[], []])]

    return with_columns(docs, fields, compute)


def rearranged_documents_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged, with hashes of the result and of the text restored from it."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    done = hashed(fill_in_middle(docs).drop("text"))
    return done.select(
        "doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    ).withColumnRenamed("n_lines", "n")
