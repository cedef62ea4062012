"""Logistic regressions and forests of regression trees: admitted, and scored by hand-computed rules."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sommelier.functions import pmml
from sommelier.operators import admission, scoring
from sommelier.tables import FEATURES

from test_scorers import doc, field, schema

DECLARED = '<Value value="5"/><Value value="6"/><Value value="7"/>'


def logistic(method, slopes, function="classification"):
    found = "".join(f'<RegressionTable targetCategory="{c}" intercept="-1"><NumericPredictor name="x" coefficient="{k}"/>'
                    f'</RegressionTable>' for c, k in slopes)
    return doc(field("x") + field("quality", "categorical", "string", DECLARED),
               f'<RegressionModel functionName="{function}" normalizationMethod="{method}">' + schema("x") + found
               + "</RegressionModel>")


def stump(bound, low, high, function="regression"):
    return (f'<Segment><True/><TreeModel functionName="{function}">' + schema("x") + f'<Node><True/>'
            f'<Node score="{low}"><SimplePredicate field="x" operator="lessOrEqual" value="{bound}"/></Node>'
            f'<Node score="{high}"><SimplePredicate field="x" operator="greaterThan" value="{bound}"/></Node>'
            f'</Node></TreeModel></Segment>')


def forest(*segments):
    return doc(field("x") + field("quality"), '<MiningModel functionName="regression">' + schema("x")
               + '<Segmentation multipleModelMethod="average">' + "".join(segments) + "</Segmentation></MiningModel>")


LOGIT = logistic("logit", [("6", 1), ("5", 0)])
SOFTMAX = logistic("softmax", [("7", 1), ("6", 0), ("5", 0)])
SIGMOID = logistic("logit", [("", 1)], "regression")
FOREST = forest(stump(1, 4, 6), stump(2, 5, 8))


@pytest.mark.parametrize("content", [
    logistic("logit", [("5", 1)]), logistic("logit", [("5", 1), ("6", 1), ("7", 1)]), logistic("softmax", [("5", 1), ("9", 1)]),
    logistic("cauchit", [("5", 1), ("6", 1)]), forest(stump(1, 4, 6, "classification")), forest()])
def test_documents_that_cannot_be_scored_are_refused(content):
    with pytest.raises(pmml.PmmlError):
        pmml.load(content)


def test_served_beside_other_models(spark):
    log = spark.createDataFrame(
        [(v, "a", "", "", 2, bytearray(c), None) for v, c in enumerate([LOGIT, SOFTMAX, SIGMOID, FOREST])],
        "version long, data_type string, name string, description string, model_type int, content binary, location string")
    assert all(r.valid for r in admission.admit_models(log).collect())
    served = spark.range(4).select(F.col("id").alias("version"), *[F.lit(3.0).alias(f) for f in FEATURES])
    found = {r.version: (r.label, r.prediction) for r in scoring.score_versions(served, log, {"x": "alcohol"}).collect()}
    assert found == {0: ("6", 6), 1: ("7", 7), 2: (None, pytest.approx(1 / (1 + math.exp(-2)))), 3: (None, 7)}
    with pytest.raises(LookupError):
        scoring.pick_model(log, "MiningModel")
