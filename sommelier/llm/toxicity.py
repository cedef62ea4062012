"""Toxicity by compression distance.

Two zstandard dictionaries are trained on whole texts: one on the words that toxic
texts hold clearly more often, one on the rest of ordinary texts. A window, a word
with the space around it, that compresses shorter with the toxic dictionary speaks
for toxicity; the document scores by its three most telling windows, calibrated on
labelled documents.

Windows are a few letters long, where plain compression saves a byte at most.
They are therefore written with four bytes for each letter, hashed from it and
the two letters before: a match with a dictionary still costs two or three
bytes, but a sequence of letters that the dictionary lacks costs four each.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sommelier.llm.labelled import chance, class_shares, fit_logistic, training_sample
from sommelier.session import ship_package

SAMPLE_PER_CLASS = 3000
ORDINARY_BYTES = 110_000
TOXIC_BYTES = 60_000
# Least evidence (log-likelihood ratio) that a word belongs to toxic texts, chosen by
# cross-validation. By chance alone one word in 16,000 has it.
LEAST_EVIDENCE = 16.0
LEVEL = 19
# Windows whose distance a worker remembers.
MAX_WINDOWS = 1_000_000
WORD = re.compile(r"[^\W\d_]+")
_PAD = "  "


def windows(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return set(WORD.findall((text or "").lower()))


def spread(text: str) -> bytes:
    """Four bytes for each character after the second, hashed from it and the two before it."""
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = ((c[2:] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1]) * np.uint64(0x9E3779B97F4A7C15) + c[:-2])
    mixed = mixed * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype("<u4").tobytes()


class Model(NamedTuple):
    """Dictionaries of both kinds of text and the calibration; dictionaries may be empty."""

    ordinary: bytes
    toxic: bytes
    slope: float
    intercept: float


class Distance(dict):
    """Window to (length with the ordinary dictionary) - (length with the toxic one)."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=0, write_dict_id=0, write_checksum=0)
        self.lengths = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d),
                                                 compression_params=parameters).compress
                        for d in (ordinary, toxic)]

    def __missing__(self, window: str) -> int:
        if len(self) > MAX_WINDOWS:
            self.clear()
        data = spread(_PAD + window + _PAD)
        self[window] = difference = len(self.lengths[0](data)) - len(self.lengths[1](data))
        return difference

    def of(self, text: str | None) -> float:
        """The distances of the three strongest windows together; 0 at least."""
        return self.of_windows(windows(text))

    def of_windows(self, found: set[str]) -> float:
        return float(sum(max(0, d) for d in sorted((self[w] for w in found), reverse=True)[:3]))


@functools.lru_cache(maxsize=1)
def shared_distance(ordinary: bytes, toxic: bytes) -> Distance:
    """One table of distances per worker process, kept between tasks."""
    return Distance(ordinary, toxic)


@F.pandas_udf(T.StringType())
def joined_windows(texts: pd.Series) -> pd.Series:
    """The distinct words of each text, in an order that has nothing to do with the text."""
    return texts.map(lambda t: " ".join(sorted(windows(t), key=lambda w: (crc32(w.encode()), w))))


def telling_words(texts: list[tuple[int, list[str]]], least: float = LEAST_EVIDENCE) -> set[str]:
    """Words that occur in clearly more of the toxic texts (y = 1) than their share of all texts."""
    toxic, all_ = (Counter(w for y, words in texts if y or every for w in words) for every in (False, True))
    share = sum(y for y, _ in texts) / len(texts)

    def evidence(n: int, m: int) -> float:
        return 2 * (n * math.log(n / (m * share)) + ((m - n) * math.log((m - n) / (m * (1 - share))) if m > n else 0))

    return {w for w, n in toxic.items() if n > all_[w] * share and evidence(n, all_[w]) >= least}


def _train(texts: list[list[str]], size: int) -> bytes:
    samples = [spread(_PAD + _PAD.join(words) + _PAD) for words in texts if words]
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"".join(samples)[:size]


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Train on at most ``per_class`` labelled documents of each class (column ``toxic``).

    Four fifths train the dictionaries and one fifth the calibration. Without
    documents of both classes, every text gets the share of toxic labels.
    """
    ship_package(docs.sparkSession)
    rows = [(r.y, r.features.split()) for r in training_sample(docs, labels, "toxic", per_class, joined_windows)]
    shares = class_shares(labels, "toxic")
    learn, measure = ([r for i, r in enumerate(rows) if (i % 5 == 4) == last] for last in (False, True))
    if {y for y, _ in learn} != {0, 1} or {y for y, _ in measure} != {0, 1}:
        prior = min(max(shares[1], 1e-9), 1 - 1e-9)
        return Model(b"", b"", 0.0, float(np.log(prior / (1 - prior))))
    telling = telling_words(learn)
    ordinary = _train([[w for w in words if w not in telling] for y, words in learn if not y], ORDINARY_BYTES)
    toxic = _train([[w for w in words if w in telling] for y, words in learn if y], TOXIC_BYTES)
    distance = Distance(ordinary, toxic)
    values = np.array([distance.of_windows(words) for _, words in measure])
    return Model(ordinary, toxic, *fit_logistic(values, np.array([y for y, _ in measure]), shares))


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are read. Null and empty texts have no windows and get the score
    of a text without any sign of toxicity. Columns of the same names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        distance = shared_distance(model.ordinary, model.toxic) if model.slope else None
        for texts in batches:
            values = np.array([distance.of(t) for t in texts] if distance is not None else [0.0] * len(texts))
            yield pd.Series(chance(values, model.slope, model.intercept), dtype="float64")

    return (docs.withColumn("score", rate("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
