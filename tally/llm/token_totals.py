"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are sums, so a change need not recount the corpus: an inserted document adds its
count, a deleted one takes it away, and a revised count adds the difference. Each batch of
changes is reduced to one small table of differences and committed under its own name. A
batch delivered again finds its name taken and changes nothing.
"""

from __future__ import annotations

from array import array
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.byte_pairs import WORDS, tokenizer_of
from tally.llm.common import with_columns
from tally.sinks.parquet import make_dirs, path_exists, staging_path

KEYS = ("source", "lang", "tokenizer")
DIFFERENCES = "source string, lang string, tokenizer string, documents long, tokens long"


def with_token_count(docs: DataFrame, vocabulary: str, name: str = "tokens") -> DataFrame:
    """`docs` with the number of tokens of `text`, 0 for NULL; each block of documents encodes a word once."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        tokenizer = tokenizer_of(shared.value)
        number: dict[str, int] = {}
        found = [
            np.array([number.setdefault(w, len(number)) for w in WORDS.findall(text or "")], np.int32)
            for text in batch["text"].to_pylist()
        ]
        counts, words = array("q"), iter(number)
        while some := list(islice(words, 4096)):
            counts.extend(len(e.ids) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False))
        sizes = np.array(counts, np.int64)
        return [pa.array([int(sizes[words].sum()) for words in found], pa.int64())]

    return with_columns(docs, [T.StructField(name, T.LongType())], compute)


def differences(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to the totals, by source, lang and tokenizer.

    `changes` holds these keys, change ('insert', 'delete' or 'revise'), tokens (the count
    from now on) and tokens_before (the count until now). NULL counts are 0 and NULL keys are
    keys of their own. A document that moves to other keys is a delete and an insert.
    Another word in `change` fails the batch.
    """
    change = F.col("change")
    sign = F.when(change == "insert", 1).when(change == "delete", -1).when(change == "revise", 0)
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(change, F.lit("NULL"))))
    after, before = (F.coalesce(F.col(c), F.lit(0)) for c in ("tokens", "tokens_before"))
    added = F.when(change == "insert", after).when(change == "delete", -before).otherwise(after - before)
    return changes.groupBy(*KEYS).agg(
        F.sum(F.coalesce(sign, unknown.cast("int"))).cast("long").alias("documents"),
        F.sum(added).cast("long").alias("tokens"),
    )


def commit(changes: DataFrame, folder: str, batch: str) -> bool:
    """Adds a batch of changes to the totals in `folder`; False if the batch was there already.

    The differences are written aside and renamed into place, so a batch counts wholly or
    not at all.
    """
    spark = changes.sparkSession
    target = f"{folder.rstrip('/')}/batch={quote(batch, safe='')}"
    if path_exists(spark, target):
        return False
    make_dirs(spark, folder)
    staged = staging_path(f"{folder.rstrip('/')}/_{quote(batch, safe='')}")
    differences(changes).coalesce(1).write.parquet(staged)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(target)):
        return False
    if not files.rename(path(staged), path(target)):
        raise OSError(f"could not rename {staged} to {target}")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, lang and tokenizer, over all batches committed so far."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], DIFFERENCES)
    batches = spark.read.schema(DIFFERENCES).parquet(folder)
    sums = batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 OR tokens != 0")
