"""Labelled documents to learn from, and how well scores tell their classes apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row, from its id alone: the CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """At most ``most`` ids with their 0/1 label, chosen by a hash of the id.

    Rows without id or label are left out; an id with several labels gets the largest.  The
    bound makes it safe to broadcast.
    """
    return (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.max(label_col).cast("int").alias("label")).where("id is not null")
            .orderBy(F.xxhash64("id"), "id").limit(most))


def with_labels(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    """``id``, ``text`` and ``label`` of the documents, joined without moving the texts."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(sample), "id", how)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the last one constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
    return w
