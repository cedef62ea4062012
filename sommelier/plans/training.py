"""Train models of wine quality on labelled record lines and publish them as PMML for a serving job."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages
from ..sources import csv_lines, sinks
from ..tables import FEATURES
from . import ingest, live, review

TREES, DEPTH = 10, 8
RESULT = "family string, value binary, lines long, rmse double, accuracy double"


def _document(kind: str, function: str, inputs: list[str], classes: list[str]) -> tuple[ET.Element, ET.Element]:
    """A PMML document with the target ``quality``, and its still empty model."""
    root = ET.Element("PMML", xmlns="http://www.dmg.org/PMML-4_3", version="4.3")
    ET.SubElement(root, "Header", description="wine quality")
    fields = ET.SubElement(root, "DataDictionary")
    for name in inputs:
        ET.SubElement(fields, "DataField", name=name, optype="continuous", dataType="double")
    target = ET.SubElement(fields, "DataField", name="quality", optype="categorical" if classes else "continuous",
                           dataType="string" if classes else "double")
    for value in classes:
        ET.SubElement(target, "Value", value=value)
    model = ET.SubElement(root, kind, functionName=function)
    _schema(model, inputs)
    return root, model


def _schema(model: ET.Element, inputs: list[str]) -> None:
    schema = ET.SubElement(model, "MiningSchema")
    ET.SubElement(schema, "MiningField", name="quality", usageType="target")
    for name in inputs:
        ET.SubElement(schema, "MiningField", name=name)


def linear_document(training: DataFrame, inputs: list[str]) -> bytes:
    """The linear function of the ``features`` that fits ``quality`` best, as PMML."""
    fitted = LinearRegression(labelCol="quality", tol=1e-12, maxIter=1000).fit(training)
    root, model = _document("RegressionModel", "regression", inputs, [])
    table = ET.SubElement(model, "RegressionTable", intercept=repr(float(fitted.intercept)))
    for name, weight in zip(inputs, fitted.coefficients):
        ET.SubElement(table, "NumericPredictor", name=name, coefficient=repr(float(weight)))
    return ET.tostring(root, encoding="utf-8", xml_declaration=True)


def forest_document(training: DataFrame, inputs: list[str], work: str) -> bytes:
    """A forest that tells the qualities apart, as PMML; its nodes are read from the saved model."""
    qualities = sorted(r[0] for r in training.select("quality").distinct().collect())
    classes = [f"{q:.0f}" if q == int(q) else repr(q) for q in qualities]
    numbers = training.sparkSession.createDataFrame(list(zip(qualities, map(float, range(len(qualities))))),
                                                    "quality double, label double")
    # Every tree sees all lines; they differ by the inputs that each split may use.
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, bootstrap=False, seed=1)
    forest.fit(training.join(F.broadcast(numbers), "quality")).write().save(f"{work}/forest")
    rows = training.sparkSession.read.parquet(f"{work}/forest/data").select("treeID", "nodeData.*").collect()
    nodes = {(r.treeID, r.id): r for r in rows}

    root, model = _document("MiningModel", "classification", inputs, classes)
    segments = ET.SubElement(model, "Segmentation", multipleModelMethod="average")

    def grow(parent: ET.Element, tree: int, at: int, test: dict[str, str] | None) -> None:
        node = nodes[tree, at]
        elem = ET.SubElement(parent, "Node", id=str(at), score=classes[int(node.prediction)])
        ET.SubElement(elem, "SimplePredicate", test) if test else ET.SubElement(elem, "True")
        if node.leftChild < 0:
            for value, count in zip(classes, node.impurityStats):
                ET.SubElement(elem, "ScoreDistribution", value=value, recordCount=repr(count))
            return
        split = {"field": inputs[node.split.featureIndex], "value": repr(node.split.leftCategoriesOrThreshold[0])}
        grow(elem, tree, node.leftChild, {**split, "operator": "lessOrEqual"})
        grow(elem, tree, node.rightChild, {**split, "operator": "greaterThan"})

    for tree in sorted({r.treeID for r in rows}):
        segment = ET.SubElement(segments, "Segment", id=str(tree + 1))
        ET.SubElement(segment, "True")
        part = ET.SubElement(segment, "TreeModel", functionName="classification", splitCharacteristic="binarySplit")
        _schema(part, inputs)
        grow(part, tree, 0, None)
    return ET.tostring(root, encoding="utf-8", xml_declaration=True)


def train_and_publish(spark: SparkSession, lines: DataFrame, field_map: dict[str, str], work: str,
                      topic: str | None = None) -> DataFrame:
    """Train a linear model and a forest on all labelled lines with finite features, and publish both.

    Equal lines each count. The messages are added to the folder ``topic`` (by
    default ``work/topic``), which a serving job can read. Returns a row per model:
    family, value (its message), lines (trained on), and rmse and accuracy of the
    published document over these lines. Without such lines nothing is published.
    ``work`` is a new folder.
    """
    names = {column: min(n for n, c in field_map.items() if c == column) for column in field_map.values()}
    used = [f for f in FEATURES if f in names]
    inputs = [names[f] for f in used]
    finite = F.forall(F.array(*FEATURES), lambda x: F.abs(x) < float("inf"))
    csv_lines.labelled_records(lines).filter(finite).write.parquet(f"{work}/lines")
    labelled = spark.read.parquet(f"{work}/lines")
    total = labelled.count()
    if not total:
        return spark.createDataFrame([], RESULT)
    training = VectorAssembler(inputCols=used, outputCol="features").transform(labelled).select("features", "quality")
    models = spark.createDataFrame(
        [(1, "RegressionModel", bytearray(linear_document(training, inputs))),
         (2, "MiningModel", bytearray(forest_document(training, inputs, work)))],
        "version long, family string, content binary").select(
        "*", F.concat(F.lit("quality "), "family").alias("name"), F.lit(ingest.DESCRIPTIONS[2]).alias("description"),
        F.lit("wine").alias("data_type"), F.lit(2).alias("model_type"), F.lit(None).cast("string").alias("location"))
    errors = review.prediction_errors(labelled, [1, 2], models, field_map)
    (models.select("version", "family").join(messages.encode_models(models), "version").join(errors, "version")
     .select("family", "value", F.lit(total).cast("long").alias("lines"), "rmse", "accuracy").write.parquet(f"{work}/models"))
    published = spark.read.schema(RESULT).parquet(f"{work}/models")
    sinks.publish_folder(published.select("value", F.lit(None).cast("binary").alias("msg_key")), topic or f"{work}/topic",
                         live.MODEL_TOPIC, order=(F.col("value"),))
    return published
