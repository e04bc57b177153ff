"""From raw documents to token ids: the corpus operators one after another.

Each stage takes (spark, docs, base_dir) and gives the documents that go on. run() writes
every stage's result as Parquet under the session's checkpoint folder and reads it back, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import byte_pairs, mixing, near_copies, quality, repeated_passages
from tally.session import run_dir
from tally.sources.tables import load_table


def like_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of `documents`, with n_chars counted anew for a text that changed."""
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        docs = docs.withColumn("n_chars", F.length("text").cast(kind))
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others in `rest`, where no result can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others, F.lit(0).alias("")).alias("rest"))


def together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` as they were before `apart`."""
    inside = docs.schema["rest"].dataType.names
    return docs.select(*[(F.col("rest")[c] if c in inside else F.col(c)).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject; a NULL text is judged as an empty one."""
    model = quality.learned_quality(spark, docs, base_dir)
    return together(quality.scored(apart(docs, "doc_id", "text"), model).where("score >= 0.3"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that is 80 % alike or more: the one with the smallest doc_id.

    NULL and empty texts are like no other and stay.
    """
    copies = near_copies.near_copies(docs, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of over 50 words, or of 400 bytes, that occur elsewhere.

    Those of which nothing is left go. A NULL text becomes an empty one.
    """
    found = repeated_passages.without_repeats(apart(docs, "doc_id", "text"), words=51)
    found = repeated_passages.kept_text(found)
    left = found.where((F.col("n_removed") == 0) | F.col("text").rlike(mixing.WORD))
    return like_documents(together(left, docs.columns), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The sources at their target weights: some documents go, some come several times.

    Texts without a word, NULL ones too, add nothing to a mix and go.
    """
    return together(mixing.mixture(mixing.mix(apart(docs, "doc_id", "source", "text"))), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with token_ids, n_tokens, and as text what the ids decode to; empty for a NULL text."""
    coded = byte_pairs.encode_and_decode(docs, byte_pairs.default_vocabulary())
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_pairs", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages applied to `documents`."""
    docs = load_table(spark, base_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
