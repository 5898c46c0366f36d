"""Training rows for text classifiers, and the logistic model that turns features into a score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

TRAIN_ROWS = 12_000
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that never serves for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str, rows: int = TRAIN_ROWS) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents outside the held-out part.

    They are drawn by a hash of the id, so every run draws the same. Only the drawn labels are
    broadcast; documents are filtered where they are read.
    """
    drawn = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(drawn), "doc_id"), "training_rows")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(x, float) / 2))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model by Newton's method; the last one is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - labels) + penalty @ weights
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights
