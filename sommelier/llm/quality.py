"""Quality of texts by a support vector machine over naive Bayes features.

A text is a set of hashed character n-grams plus marks for words repeated in a
row. Each indicator is scaled by the log-ratio of its counts in good and poor
texts; a linear hinge-loss model on the scaled indicators is fitted by dual
coordinate descent, and its margin is calibrated to a chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import and_, eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sommelier.llm.labelled import chance, class_shares, fit_logistic, training_sample
from sommelier.session import ship_package

SAMPLE_PER_CLASS = 2500
BITS = 17
PENALTY = 1.0
PASSES = 15
SMOOTHING = 1.0
# Text hashed at once, so that memory stays bounded for very long texts.
PART_CHARS = 1 << 20


def indicators(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's character 1- to 3-grams and of its runs of equal words."""
    text = text or ""
    present = np.zeros(1 << BITS, dtype=bool)
    for at in range(0, len(text), PART_CHARS):
        part = text[max(0, at - 2):at + PART_CHARS]
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        gram = code * np.uint32(0x9E3779B1)
        for size in (1, 2, 3):
            present[gram >> np.uint32(32 - BITS)] = True
            if len(code) <= size:
                break
            gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + code[size:] * np.uint32(0x9E3779B1)
    words = text.split()
    same = list(map(eq, words, words[1:]))
    for run in (1, 2, 3):
        if not any(same):
            break
        present[run] = True
        same = list(map(and_, same, same[1:]))
    return np.flatnonzero(present)


@F.pandas_udf(T.BinaryType())
def packed_indicators(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: indicators(t).astype(np.int32).tobytes())


def fit_svm(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model over unit-length scaled indicators.

    Dual coordinate descent: each document has a multiplier between 0 and
    ``PENALTY`` that is set to its best value in turn while the weights follow.
    """
    lengths = [np.linalg.norm(scale[r]) or 1.0 for r in rows]
    sign = np.where(y == 1, 1.0, -1.0)
    weights, bias, multiplier = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            values = scale[rows[i]] / lengths[i]
            slack = sign[i] * (weights[rows[i]] @ values + bias) - 1
            length = values @ values + 1
            new = min(max(multiplier[i] - slack / length, 0.0), PENALTY)
            change = (new - multiplier[i]) * sign[i]
            if change:
                weights[rows[i]] += change * values
                bias += change
                multiplier[i] = new
    return weights, bias


def margin(found: np.ndarray, weights: np.ndarray, scale: np.ndarray, bias: float) -> float:
    own = scale[found]
    return float(weights[found] @ own / (np.linalg.norm(own) or 1.0) + bias)


class Classifier(NamedTuple):
    """What the workers need: log-ratios, weights, bias and calibration."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def rate(self, texts: pd.Series) -> np.ndarray:
        values = [margin(indicators(t), self.weights, self.scale, self.bias) for t in texts]
        return chance(np.array(values, dtype=float), self.slope, self.intercept)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Classifier:
    """Train on at most ``per_class`` labelled documents of each class (column ``quality``).

    Two thirds fit the model and one third the calibration. Without documents of
    both classes, every text gets the share of good labels.
    """
    ship_package(docs.sparkSession)
    sample = training_sample(docs, labels, "quality", per_class, packed_indicators)
    shares = class_shares(labels, "quality")
    y = np.array([r.y for r in sample], dtype=int)
    last = np.arange(len(y)) % 3 == 2
    if not all(((y == k) & part).any() for k in (0, 1) for part in (last, ~last)):
        prior = min(max(shares[1], 1e-9), 1 - 1e-9)
        return Classifier(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0, float(np.log(prior / (1 - prior))))
    ends = np.cumsum([len(r.features) // 4 for r in sample])
    rows = np.split(np.frombuffer(b"".join(r.features for r in sample), np.int32), ends[:-1])
    del sample
    learn = np.flatnonzero(~last)
    counts = [np.full(1 << BITS, SMOOTHING), np.full(1 << BITS, SMOOTHING)]
    for i in learn:
        counts[y[i]][rows[i]] += 1
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = fit_svm([rows[i] for i in learn], y[learn], scale)
    values = np.array([margin(rows[i], weights, scale, bias) for i in np.flatnonzero(last)])
    return Classifier(scale, weights, bias, *fit_logistic(values, y[last], shares))


def score(docs: DataFrame, model: Classifier, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are read; null counts as empty, and an empty text is scored by
    the model's bias alone. Columns of the same names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.rate(texts), dtype="float64")

    return (docs.withColumn("score", rate("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
