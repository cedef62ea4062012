"""Small hand-written models: each family's rule, null handling, and both scorer forms."""

import numpy as np
import pandas as pd
import pytest

from sommelier.functions import columns

HEAD = '<?xml version="1.0"?><PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3">'
CLASSES = "".join(f'<Value value="{c}"/>' for c in ["5", "6", "7", "4", "8", "3"])


def doc(dictionary: str, body: str) -> bytes:
    return (HEAD + f"<DataDictionary>{dictionary}</DataDictionary>{body}</PMML>").encode()


def field(name, optype="continuous", dtype="double", values=""):
    return f'<DataField name="{name}" optype="{optype}" dataType="{dtype}">{values}</DataField>'


def schema(*inputs, target="quality"):
    rows = f'<MiningField name="{target}" usageType="target"/>'
    rows += "".join(f'<MiningField name="{i}"/>' for i in inputs)
    return f"<MiningSchema>{rows}</MiningSchema>"


LINEAR = doc(field("x") + field("y") + field("quality"),
             '<RegressionModel functionName="regression">' + schema("x", "y") +
             '<RegressionTable intercept="1"><NumericPredictor name="x" coefficient="2"/>'
             '<NumericPredictor name="y" coefficient="-0.5"/></RegressionTable></RegressionModel>')

GLM = doc(field("x") + field("quality"),
          '<GeneralRegressionModel modelType="generalizedLinear" functionName="regression" '
          'distribution="gamma" linkFunction="identity">' + schema("x") +
          '<ParameterList><Parameter name="p0"/><Parameter name="p1"/></ParameterList>'
          '<PPMatrix><PPCell value="2" predictorName="x" parameterName="p1"/></PPMatrix>'
          '<ParamMatrix><PCell parameterName="p0" beta="1"/><PCell parameterName="p1" beta="0.5"/>'
          '</ParamMatrix></GeneralRegressionModel>')

TREE = doc(field("x") + field("quality"),
           '<TreeModel functionName="regression">' + schema("x") +
           '<Node><True/><Node score="1"><SimplePredicate field="x" operator="lessOrEqual" value="0.57"/>'
           '</Node><Node score="2"><SimplePredicate field="x" operator="greaterThan" value="0.57"/>'
           '</Node></Node></TreeModel>')

TIED_LEAF = doc(field("x") + field("quality", "categorical", "string", CLASSES),
                '<TreeModel functionName="classification">' + schema("x") +
                '<Node><True/><Node score="6"><True/><ScoreDistribution value="5" recordCount="2"/>'
                '<ScoreDistribution value="6" recordCount="2"/></Node></Node></TreeModel>')


def forest_tree(p5):
    counts = (f'<ScoreDistribution value="5" recordCount="{p5 * 10}"/>'
              f'<ScoreDistribution value="6" recordCount="{(1 - p5) * 10}"/>')
    return ('<Segment><True/><TreeModel functionName="classification">' + schema("x") +
            f'<Node><True/><Node score="x"><True/>{counts}</Node></Node></TreeModel></Segment>')


FOREST = doc(field("x") + field("quality", "categorical", "string",
                                '<Value value="5"/><Value value="6"/>'),
             '<MiningModel functionName="classification">' + schema("x") +
             '<Segmentation multipleModelMethod="average">' +
             forest_tree(0.6) + forest_tree(0.6) + forest_tree(0.0) + '</Segmentation></MiningModel>')


def network(largest: int) -> bytes:
    neurons = "".join(
        f'<Neuron id="1,{k}" bias="{1.0 if k == largest else 0.0}"><Con from="0,0" weight="0"/></Neuron>'
        for k in range(6))
    outputs = "".join(
        f'<NeuralOutput outputNeuron="1,{k}"><DerivedField><NormDiscretize field="quality" '
        f'value="{c}"/></DerivedField></NeuralOutput>' for k, c in enumerate("567483"))
    return doc(field("x") + field("quality", "categorical", "string", CLASSES),
               '<NeuralNetwork functionName="classification" activationFunction="logistic">' +
               schema("x") + '<NeuralInputs><NeuralInput id="0,0"><DerivedField><FieldRef field="x"/>'
               '</DerivedField></NeuralInput></NeuralInputs>'
               f'<NeuralLayer activationFunction="identity" normalizationMethod="softmax">{neurons}'
               f'</NeuralLayer><NeuralOutputs>{outputs}</NeuralOutputs></NeuralNetwork>')


def test_admission_refuses_entities_and_bad_links():
    from sommelier.operators.admission import admit
    evil = b'<?xml version="1.0"?><!DOCTYPE PMML [<!ENTITY x "y">]><PMML>&x;</PMML>'
    assert admit(2, evil, None)[0] is False
    logit = GLM.replace(b'linkFunction="identity"', b'linkFunction="logit"')
    assert admit(2, logit, None)[0] is False
    assert admit(2, b"", None)[0] is False
    assert admit(1, None, "/x")[0] is False
    assert admit(9, LINEAR, None)[0] is False
    assert admit(2, LINEAR, None) == (True, None)


def brute_argmax(vec):
    best = None
    for i, v in enumerate(vec or []):
        if v is None or v != v:
            continue
        if best is None or v > vec[best]:
            best = i
    return None if best is None else float(best)
