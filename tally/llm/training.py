"""Fitting the small numpy models: a bounded, repeatable sample and gradient steps."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def sample_per_class(df: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """At most `size` rows of each label, the same ones on every run: those of least hashed key.

    Rows are first sorted in 64 parts of each label, so that a common label fills no single task.
    """
    order = [F.xxhash64(key), F.col(key)]
    part = F.pmod(F.xxhash64(key), F.lit(64))
    for group in ([label, part], [label]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        df = df.withColumn("_place", place).where(F.col("_place") <= size).drop("_place")
    return df


def fitted(
    weights: Weights, gradient: Callable[[Weights, int], Weights], steps: int, rate: float
) -> Weights:
    """The weights after `steps` steps of Adam; `gradient` gets the weights and the step's number."""
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(steps):
        slope = gradient(weights, step)
        pace = rate * (1 - step / steps) * np.sqrt(1 - 0.999 ** (step + 1)) / (1 - 0.9 ** (step + 1))
        for k in weights:
            mean[k] += 0.1 * (slope[k] - mean[k])
            square[k] += 0.001 * (slope[k] ** 2 - square[k])
            weights[k] = weights[k] - np.float32(pace) * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
