"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The costly step, merging byte pairs, runs once for each distinct word of a block of
documents. Texts are split into words, the distinct words are encoded, and their ids
are joined back by position. Decoding joins ids to the pieces they stand for; the
vocabulary's size is fixed, so each task holds the whole id-to-piece table.

A word here is white space followed by other characters; letters end before a digit or mark.
The vocabulary's own pre-splitting never reaches across the start of such a word, so the
joined ids are those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.common import with_columns
from tally.sources.tables import load_table

#: A new word starts only at a plain blank after a visible character, or at a digit or mark (but no
#: apostrophe) after Latin letters. Characters that some engines alone take for white space (such as
#: U+001C) never start one.
WORDS = re.compile(
    r"[ \t\n\r]?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-&(-@\[-`{-~])|\s*\S+(?:[^\S \t\n\r]\s*\S*)*|\s+"
)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte, to the byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the letters
    from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for."""
    described = json.loads(vocabulary)
    letters = byte_letters()
    plain = {i: bytes(map(letters.__getitem__, p)) for p, i in described["model"]["vocab"].items()}
    plain |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
    return [plain.get(i, b"") for i in range(max(plain) + 1)]


@lru_cache(maxsize=1)
def tokenizer_of(vocabulary: str):
    """The tokenizer of a vocabulary, built once for all the tasks of a Python worker.

    It uses one thread, as a task has one core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


TOKEN_IDS = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
TEXT = T.StructField("text", T.StringType())


def encoder(spark: SparkSession, vocabulary: str) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    """Gives the ids of a block's `text`."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        tokenizer = tokenizer_of(shared.value)
        number: dict[str, int] = {}
        positions = []
        for text in batch["text"].to_pylist():
            words = WORDS.findall(text or "")
            positions.append(np.array([number.setdefault(w, len(number)) for w in words], np.int32))
        table, counts = array("i"), array("q")
        words = iter(number)
        # A few words at a time, as an encoding holds far more than its ids.
        while some := list(islice(words, 4096)):
            for encoding in tokenizer.encode_batch_fast(some, add_special_tokens=False):
                table.extend(encoding.ids)
                counts.append(len(encoding.ids))
        ids, counts = np.array(table, np.int32), np.array(counts, np.int64)
        begins = np.cumsum(counts) - counts
        offsets, joined = [0], []
        for found in positions:
            took = counts[found]
            total = int(took.sum())
            # The place of each id in `ids`: its word's first place and the steps since.
            steps = np.arange(total) - np.repeat(np.cumsum(took) - took, took)
            joined.append(ids[np.repeat(begins[found], took) + steps])
            offsets.append(offsets[-1] + total)
        values = np.concatenate(joined) if joined else ids
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))]

    return compute


def decoder(spark: SparkSession, vocabulary: str) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    """Gives the texts that a block's `token_ids` stand for."""
    shared = spark.sparkContext.broadcast(pieces(vocabulary))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = batch["token_ids"]
        # The join of ids to pieces; Arrow lays the pieces it finds end to end.
        found = pa.array(shared.value, pa.large_binary()).take(rows.flatten())
        joined = memoryview(found.buffers()[2] or b"")
        places = np.cumsum(np.append(0, pc.binary_length(found).fill_null(0)), dtype=np.int64)
        counts = rows.value_lengths().fill_null(0).to_numpy()
        ends = places[np.cumsum(counts, dtype=np.int64)].tolist()
        texts = [
            str(joined[start:end], "utf-8", "replace") if valid else None
            for start, end, valid in zip([0, *ends], ends, rows.is_valid().to_pylist())
        ]
        return [pa.array(texts, pa.string())]

    return compute


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with `token_ids` (array of int): the ids of `text`.

    NULL and empty texts give an empty array. Each block of documents has a table of its
    distinct words, encodes each of them once and joins their ids back by position, so no
    text leaves its task. A `token_ids` column of `docs` is replaced.
    """
    return with_columns(docs, [TOKEN_IDS], encoder(docs.sparkSession, vocabulary))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """`encoded` with `text`, the text that its `token_ids` stand for; a NULL array gives NULL.

    A NULL id within an array stands for nothing. Bytes that are not UTF-8, as after a cut
    inside a character, become U+FFFD.
    """
    return with_columns(encoded, [TEXT], decoder(encoded.sparkSession, vocabulary))


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with `token_ids` as `encode` gives them, and as `text` what `decode` makes of them.

    Each block goes through both steps in one Python worker. Done one after the other, every
    task has two workers, each with its own copy of the block.
    """
    to_ids, to_texts = encoder(docs.sparkSession, vocabulary), decoder(docs.sparkSession, vocabulary)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = to_ids(batch)
        return ids + to_texts(pa.RecordBatch.from_arrays(ids, names=[TOKEN_IDS.name]))

    return with_columns(docs, [TOKEN_IDS, TEXT], compute)


def encoded_documents_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    vocabulary = default_vocabulary()
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
