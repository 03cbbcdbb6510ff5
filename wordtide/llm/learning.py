"""Shared classifier training utilities: bounded sampling of labelled texts and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``(draw, label, text)`` for at most ``max_documents`` labelled ids, sampled in id hash (``draw``) order.

    Null ids and null labels are dropped. Duplicate ids resolve to their maximum label and minimum text. Only the
    sampled labels are broadcast, so documents outside the sample are never shuffled.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("draw", "label").agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimise_with_adam(
    weights: Weights, grad_fn: Callable[[Weights], Weights], steps: int, lr: float
) -> Weights:
    """Optimise ``weights`` with Adam (Kingma and Ba, 2015), decaying the learning rate ``lr`` linearly to zero."""
    weights, moment1, moment2 = (
        dict(weights),
        dict.fromkeys(weights, 0.0),
        dict.fromkeys(weights, 0.0),
    )
    for step in range(1, steps + 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in grad_fn(weights).items():
            moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
            moment2[name] = 0.999 * moment2[name] + 0.001 * gradient**2
            weights[name] = weights[name] - step_size * moment1[name] / (
                np.sqrt(moment2[name]) + 1e-8
            )
    return weights
