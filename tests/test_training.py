"""Models trained on labelled lines, published, and read back from their messages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sommelier import tables
from sommelier.operators import admission, messages
from sommelier.plans import training
from sommelier.session import scratch_path
from sommelier.sources import csv_lines
from sommelier.tables import FEATURES


def numbers(lines):
    rows = csv_lines.labelled_records(lines).select(*FEATURES, "quality").collect()
    rows = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, len(FEATURES) + 1)
    return rows[np.isfinite(rows).all(axis=1)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_models_fit_the_lines(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    lines = tables.table(spark, folder, "record_lines")
    rows = numbers(lines)
    x, y = np.column_stack([np.ones(len(rows)), rows[:, :-1]]), rows[:, -1]
    least = np.sqrt(np.mean((x @ np.linalg.lstsq(x, y)[0] - y) ** 2))
    found = {r.family: r for r in training.train_and_publish(
        spark, lines, tables.field_map(spark, folder), scratch_path(spark, "training")).collect()}
    assert set(found) == {"RegressionModel", "MiningModel"} and all(r.lines == len(rows) for r in found.values())
    assert abs(found["RegressionModel"].rmse - least) <= 1e-6
    assert found["MiningModel"].accuracy >= np.unique(y, return_counts=True)[1].max() / len(y)


def test_publishing_adds_messages_that_are_admitted(spark, data_dir):
    field_map = {f: f for f in FEATURES}
    topic = scratch_path(spark, "topic") + "/models"
    line = lambda i, q: ("f", i, ";".join([str(i * (c + 1) % 7) for c in range(11)] + [q]))
    run = lambda rows: training.train_and_publish(spark, spark.createDataFrame(rows, "path string, line_no long, line string"),
                                                  field_map, scratch_path(spark, "training"), topic).collect()
    assert run([line(1, ""), ("f", 2, "NaN;" * 11 + "5")]) == []
    assert [r.lines for r in run([line(1, "5")])] == [1, 1]
    assert [r.lines for r in run([line(i, "5.5" if i % 2 else "6") for i in range(9)])] == [9, 9]
    log = messages.decode_models(spark.read.parquet(topic)).withColumn("version", F.col("kafka_offset"))
    assert sorted(r.version for r in log.select("version").collect()) == [0, 1, 2, 3]
    assert all(r.valid for r in admission.admit_models(log.withColumn("ts", F.col("msg_ts"))).collect())
