"""What the text classifiers share: folds, bounded training samples and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept back for measuring: a quarter of all, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, features) -> list[Row]:
    """At most ``per_class`` labelled documents of each class that are not held out: (features, y).

    ``features`` turns the text column into what a model learns from; it runs on
    the executors and reads whole texts, which never reach the driver. The
    documents with the smallest id hashes are taken, so reruns agree. Of rows that
    repeat a doc_id the smallest text counts.
    """
    usable = labels.filter(~held_out()).groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("y"))
    chosen = [usable.filter(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for y in (0, 1)]
    return (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .filter("text is not null").groupBy("doc_id", "y").agg(F.min("text").alias("text"))
            .select("doc_id", "y", features("text").alias("features"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("features", "y").collect())


def class_shares(labels: DataFrame, label: str) -> tuple[float, float]:
    """Shares of the classes 0 and 1 among the labels that are not held out."""
    counts = {r.y: r["count"] for r in labels.filter(~held_out())
              .groupBy(F.col(label).cast("int").alias("y")).count().collect()}
    total = max(1, counts.get(0, 0) + counts.get(1, 0))
    return counts.get(0, 0) / total, counts.get(1, 0) / total


def fit_logistic(values: np.ndarray, y: np.ndarray, shares: tuple[float, float]) -> tuple[float, float]:
    """(slope, intercept) that turn a raw value into the chance of class 1.

    The sample's classes are weighted to ``shares``. A small penalty keeps the
    slope finite when the values separate the classes.
    """
    scale = values.std() or 1.0
    x = np.column_stack([(values - values.mean()) / scale, np.ones(len(y))])
    weight = np.where(y == 1, shares[1] / max(1, (y == 1).sum()), shares[0] / max(1, (y == 0).sum())) * len(y)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - [0.1 * beta[0], 0]
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6])
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return beta[0] / scale, beta[1] - beta[0] * values.mean() / scale


def chance(values: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * values + intercept, -30, 30)))
