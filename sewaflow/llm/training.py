"""Labelled samples and logistic fits for document classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``; null labels do not count. The chosen ids are few
    enough to send to every executor, so the documents stay where they are.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights that minimise logistic loss plus ``penalty / 2`` times their squares, by damped Newton steps."""

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - y @ z + penalty / 2 * w @ w)

    weights = np.zeros(x.shape[1])
    now = loss(weights)
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(x.shape[1]), slope)
        while (after := loss(weights - step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        weights, gain, now = weights - step, now - after, after
        if gain < 1e-7 * max(1.0, abs(now)):
            break
    return weights
