"""Language identification with error-correcting output codes.

Every language has a codeword, and a binary classifier over hashed byte n-grams
predicts each of its bits. A text is given the language whose codeword is nearest,
where a bit counts by the loss of its prediction and by how reliable its classifier
was in training. Texts whose two nearest codewords are about equally near are flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.common import held_out, with_columns
from tally.llm.training import fitted, sample_per_class, sigmoid
from tally.sources.tables import load_table

FEATURES = 2048
UNDETERMINED = "und"


def ngrams(text: str | None) -> np.ndarray:
    """Square roots of the shares of the text's hashed n-grams of one to four bytes."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint32)
    total = np.zeros(FEATURES, np.float32)
    code = np.zeros(len(data), np.uint32)
    for n in range(1, min(4, len(data)) + 1):
        code = code[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
        spread = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        total += np.bincount(spread, minlength=FEATURES) / np.float32(len(code))
    return np.sqrt(total)


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class.

    Up to seven classes get every split of the classes in two. More get the most distant
    rows among seeded random ones of 15 bits a doubling of the classes.
    """
    if classes <= 7:
        splits = np.arange(1, max(2, 1 << max(0, classes - 1)))
        return np.where((splits[None] >> np.arange(classes)[:, None]) & 1, 1.0, -1.0).astype(np.float32)
    random = np.random.default_rng(classes)
    tries = random.choice([-1.0, 1.0], (50, classes, 15 * (classes - 1).bit_length())).astype(np.float32)
    alike = [np.max(t @ t.T - np.eye(classes) * t.shape[1] * 2) for t in tries]
    return tries[int(np.argmin(alike))]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def likelihoods(self, features: np.ndarray) -> np.ndarray:
        """For each text, a share of certainty for each language."""
        margins = features @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None])
        distance = (loss * self.trust).sum(axis=2)
        near = np.exp(distance.min(axis=1, keepdims=True) - distance)
        return near / near.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, per_language: int = 1000, steps: int = 150) -> LanguageModel:
    """A model of the languages in `lang`, from at most `per_language` documents of each.

    Rows without a text or language, and texts without a letter, teach nothing. Without any
    row, the model knows no language.
    """
    chosen = sample_per_class(docs.where("lang IS NOT NULL").select("doc_id", "lang"), "lang", "doc_id", per_language)
    texts = docs.select("doc_id", "text").where(F.col("text").rlike(r"\p{L}"))
    counted = with_columns(
        texts.join(F.broadcast(chosen), "doc_id").select("lang", "text"),
        [T.StructField("features", T.BinaryType())],
        lambda batch: [pa.array([ngrams(t).tobytes() for t in batch["text"].to_pylist()], pa.binary())],
    )
    rows = sorted((r.lang, bytes(r.features)) for r in counted.select("lang", "features").collect())
    languages = sorted({lang for lang, _ in rows})
    codes = codewords(len(languages))
    x = np.array([np.frombuffer(f, np.float32) for _, f in rows]).reshape(-1, FEATURES)
    place = {lang: i for i, lang in enumerate(languages)}
    known = np.array([place[lang] for lang, _ in rows], dtype=np.int64)
    bits = codes[known] if len(rows) else np.empty((0, codes.shape[1]), np.float32)
    share = (1 / np.bincount(known, minlength=1)[known] / max(1, len(languages)))[:, None].astype(np.float32)

    def gradient(w, _):
        slope = -bits * sigmoid(-bits * (x @ w["w"] + w["b"])) * share
        return {"w": x.T @ slope + 1e-5 * w["w"], "b": slope.sum(axis=0)}

    start = {"w": np.zeros((FEATURES, codes.shape[1])), "b": np.zeros(codes.shape[1])}
    w = fitted(start, gradient, steps if len(rows) else 0, rate=0.1)
    right = (share * ((x @ w["w"] + w["b"]) * bits > 0)).sum(axis=0)
    trust = np.maximum(right - 0.5, 1e-3) / max(1e-3, np.maximum(right - 0.5, 1e-3).mean())
    return LanguageModel(languages, codes, w["w"], w["b"], trust)


def identify(docs: DataFrame, model: LanguageModel, close: float = 0.2) -> DataFrame:
    """`docs` with lang_pred, score (0 to 1) and ambiguous.

    NULL texts and texts without a letter get `und` with a score of 0. A text is ambiguous
    when the two likeliest languages are less than `close` apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known, out = shared.value, []
        for text in batch["text"].to_pylist():
            if not text or not known.languages or not any(map(str.isalpha, text)):
                out.append((UNDETERMINED, 0.0, True))
                continue
            shares = known.likelihoods(ngrams(text)[None])[0]
            best, *rest = np.sort(shares)[::-1][:2].tolist()
            out.append((known.languages[int(np.argmax(shares))], best, best - sum(rest) < close))
        names, scores, close_calls = zip(*out) if out else ((), (), ())
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(close_calls, pa.bool_())]

    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ambiguous", T.BooleanType()),
    ]
    return with_columns(docs, fields, compute)


def document_languages_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = load_table(spark, base_dir, "documents").withColumn("held_out", held_out())
    model = fit(docs.where(~F.col("held_out")))
    found = identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
