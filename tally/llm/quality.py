"""Document quality by attention-based multiple-instance learning.

Labels say which documents are good, not which of their passages are bad. Every
passage of a text is encoded, a gated attention network learns from the document
labels alone which passages matter, and the document's score is read off the
attention-weighted mean of its passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.common import held_out, saved, with_columns, words_of
from tally.llm.training import Weights, fitted, sample_per_class, sigmoid
from tally.sources.tables import load_table

PASSAGE_BYTES = 512
#: Labelled documents of each label that a model learns from at most.
PER_LABEL = 2000
#: Classes of bytes: each ASCII mark has its own; letters, digits and other bytes share one each.
KINDS = np.arange(128, dtype=np.int64)
KINDS[:32] = 0
KINDS[48:58], KINDS[65:91], KINDS[97:123] = 1, 2, 3
KINDS[10] = 4
KINDS = np.concatenate([KINDS, np.full(128, 5)])
KINDS = np.unique(KINDS, return_inverse=True)[1]
KIND_COUNT = int(KINDS.max()) + 1
FEATURES = KIND_COUNT + 64 + 5


def passages(text: str | None) -> np.ndarray:
    """A row of features for each 512 bytes of a text; one row of zeros for an empty text.

    They are shares of byte classes and of pairs of them, and how long, how varied and how
    repetitive the words are. They describe style, so they hold for any language.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    count = max(1, round(len(data) / PASSAGE_BYTES))
    out = np.zeros((count, FEATURES), np.float32)
    if not len(data):
        return out
    home = np.minimum(np.arange(len(data)) // PASSAGE_BYTES, count - 1)
    sizes = np.bincount(home, minlength=count)[:, None]
    kinds = KINDS[data]
    shares = np.bincount(home * KIND_COUNT + kinds, minlength=count * KIND_COUNT)
    out[:, :KIND_COUNT] = np.sqrt(shares.reshape(count, -1) / sizes)
    pairs = (kinds[:-1] * 37 + kinds[1:] * 11) % 64
    shares = np.bincount(home[1:] * 64 + pairs, minlength=count * 64)
    out[:, KIND_COUNT : KIND_COUNT + 64] = np.sqrt(shares.reshape(count, -1) / sizes)
    begin, _, words = words_of(data)
    if len(words):
        home = home[begin]
        many = np.maximum(1, np.bincount(home, minlength=count))
        order = np.lexsort((words, home))
        again = (words[order][1:] == words[order][:-1]) & (home[order][1:] == home[order][:-1])
        next_same = np.concatenate([[False], words[1:] == words[:-1]])
        tail = out[:, KIND_COUNT + 64 :]
        tail[:, 0] = many / sizes[:, 0]
        tail[:, 1] = np.bincount(home[order][1:][again], minlength=count) / many
        tail[:, 2] = np.bincount(home[next_same], minlength=count) / many
        tail[:, 3] = np.minimum(1, many / 10)
        tail[:, 4] = np.log1p(sizes[:, 0]) / 8
    return out


def attended(w: Weights, x: np.ndarray, starts: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of documents whose passages lie in a row in `x`, and the steps towards them."""
    hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
    view, gate = np.tanh(hidden @ w["view"]), sigmoid(hidden @ w["gate"])
    logit = (view * gate) @ w["attend"]
    weight = np.exp(logit - np.maximum.reduceat(logit, starts)[home])
    weight /= np.add.reduceat(weight, starts)[home]
    pooled = np.add.reduceat(hidden * weight[:, None], starts, axis=0)
    return sigmoid(pooled @ w["score"] + w["score_bias"]), hidden, view, gate, weight, pooled


def fit(docs: DataFrame, per_label: int = PER_LABEL, steps: int = 300, width: int = 24) -> Weights:
    """Attention weights learned from `text` and `label` (0 or 1) of at most `per_label` rows each.

    Rows without a label teach nothing. Without any labelled row every text scores 0.5.
    """
    chosen = sample_per_class(docs.where("label IN (0, 1)").select("doc_id", "label"), "label", "doc_id", per_label)
    bags = with_columns(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
        [T.StructField("bag", T.BinaryType())],
        lambda batch: [pa.array([passages(t).tobytes() for t in batch["text"].to_pylist()], pa.binary())],
    )
    rows = sorted((bytes(r.bag), r.label) for r in bags.select("bag", "label").collect())
    random = np.random.default_rng(0)
    shape = {
        "encode": (FEATURES, width), "encode_bias": (width,), "view": (width, width),
        "gate": (width, width), "attend": (width,), "score": (width,), "score_bias": (),
    }
    start = {k: np.asarray(random.normal(0, 0.2, s) if len(s) else 0.0) for k, s in shape.items()}
    if not rows:
        return {k: np.zeros(s, np.float32) for k, s in shape.items()}
    x = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for bag, _ in rows]
    y = np.array([label for _, label in rows], np.float32)

    def gradient(w: Weights, step: int) -> Weights:
        some = np.random.default_rng(step).integers(0, len(x), 128)
        sizes = np.array([len(x[i]) for i in some])
        starts, home = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(some)), sizes)
        batch = np.concatenate([x[i] for i in some])
        score, hidden, view, gate, weight, pooled = attended(w, batch, starts, home)
        wrong = (score - y[some]) / len(some)
        to_pooled = wrong[:, None] * w["score"]
        value = (hidden * to_pooled[home]).sum(axis=1)
        to_logit = weight * (value - np.add.reduceat(weight * value, starts)[home])
        to_view = to_logit[:, None] * w["attend"] * gate * (1 - view**2)
        to_gate = to_logit[:, None] * w["attend"] * view * gate * (1 - gate)
        to_hidden = to_pooled[home] * weight[:, None] + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_hidden *= 1 - hidden**2
        return {
            "encode": batch.T @ to_hidden, "encode_bias": to_hidden.sum(axis=0),
            "view": hidden.T @ to_view, "gate": hidden.T @ to_gate,
            "attend": (view * gate).T @ to_logit, "score": pooled.T @ wrong, "score_bias": wrong.sum(),
        }

    return fitted(start, gradient, steps, rate=0.02)


def scored(docs: DataFrame, model: Weights) -> DataFrame:
    """`docs` with `score`, from 0 to 1: how likely the document's label is 1.

    NULL and empty texts are scored as one empty passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        scores = []
        for text in batch["text"].to_pylist():
            x = passages(text)
            scores.append(float(attended(shared.value, x, np.array([0]), np.zeros(len(x), np.int64))[0][0]))
        return [pa.array(scores, pa.float64())]

    return with_columns(docs, [T.StructField("score", T.DoubleType())], compute)


def learned_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> Weights:
    """A model of `labels.quality`, learned without the held-out fifth of the documents.

    The sample is drawn from the labels alone, so that texts meet a small table only.
    """
    labels = load_table(spark, base_dir, "labels").where(~held_out())
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label")).where("label IN (0, 1)")
    labels = saved(sample_per_class(labels, "label", "doc_id", PER_LABEL))
    return fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def document_quality_at(spark: SparkSession, base_dir: str, accept: float = 0.3) -> DataFrame:
    """Every document's quality score, and whether it reaches `accept`."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    found = scored(docs, learned_quality(spark, docs, base_dir))
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted")
    )
