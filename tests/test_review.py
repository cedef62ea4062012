"""Withdrawn models, changed data and model quality against plain computations."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sommelier import tables
from sommelier.operators import admission, asof, stats
from sommelier.plans import review

from test_swap_trace import linear


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return (tables.table(spark, folder, "wine_records"), tables.table(spark, folder, "model_log"),
            tables.field_map(spark, folder))


def same(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_withdrawing_what_never_served_changes_nothing(spark, inputs):
    records, log, fields = inputs
    idle = stats.model_lifecycle(records, log).filter("status in ('rejected', 'superseded', 'pending')")
    assert review.roll_back_models(records, log, fields, idle).count() == 0


def test_drift_equals_a_plain_computation(inputs):
    records, log, _ = inputs
    served = asof.join_intervals(records, asof.intervals(admission.admitted(log))).collect()
    received = {r.version: r.ts for r in log.collect()}
    rows, keys = defaultdict(list), defaultdict(set)
    for r in served:
        rows[r.version].append(r)
        keys[r.data_type].add(r.version)
    want = {}
    for versions in keys.values():
        ordered = sorted(versions, key=lambda v: (received[v], v))
        for old, new in zip(ordered, ordered[1:]):
            for name in tables.FEATURES:
                a, b = ([x for r in rows[v] if (x := r[name]) is not None and not math.isnan(x)] for v in (new, old))
                distance = max(abs(np.mean(np.array(a) <= x) - np.mean(np.array(b) <= x)) for x in a + b) \
                    if a and b else None
                want[new, name] = (old, len(rows[new]), len(rows[new]) - len(a), np.mean(a) if a else None,
                                   np.mean(b) if b else None, distance)
    found = review.input_drift(records, log).collect()
    assert len(found) == len(want)
    for r in found:
        got = (r.previous_version, r.records, r.missing, r["mean"], r.previous_mean, r.distance)
        assert all(same(x, y) for x, y in zip(got, want[r.version, r.feature])), (r, want[r.version, r.feature])


def test_a_hot_version_is_spread_over_ranges(spark):
    names = ["data_type", "version", "previous_version", "feature"]
    sides = spark.range(900).select(
        F.lit("a").alias("data_type"), F.lit(2).alias("version"), F.lit(1).alias("previous_version"),
        F.lit("pH").alias("feature"), F.col("id").cast("double").alias("value"), (F.col("id") % 2).alias("now"),
        (F.col("id") >= 600).cast("long").alias("past"), F.floor(F.col("id") / 100).alias("part"))
    row = review._distances(sides, names).first()
    assert row.distance == pytest.approx(300 / 450) and row.records == 450


def test_evaluation_by_hand(spark):
    line = ";".join(["1.5"] * 11)
    lines = spark.createDataFrame(
        [("a", i, line + cell) for i, cell in enumerate([";5", "; 6 ;x", ";4", ";4", "", ";NaN", ";good", ";1e999"])],
        "path string, line_no long, line string")
    log = spark.createDataFrame(
        [(1, "wine", 1, 2, linear(9)), (2, "wine", 2, 2, linear(4.5)), (3, "red", 3, 2, linear(4)), (4, "wine", 4, 2, b"")],
        "version long, data_type string, s int, model_type int, content binary").select(
        "version", "data_type", F.timestamp_seconds("s").alias("ts"), F.lit("").alias("name"),
        F.lit("").alias("description"), "model_type", "content", F.lit(None).cast("string").alias("location"))
    row, = review.evaluate_models(lines, log, {"alcohol": "alcohol"}).collect()
    assert (row.version, row.family, row.lines, row.scored) == (2, "RegressionModel", 4, 4)
    assert (row.mae, row.rmse, row.accuracy) == pytest.approx((.75, math.sqrt(3 / 4), .25))
    assert review.evaluate_models(lines, log.filter("data_type = 'red'"), {}).count() == 0


def test_influence_reads_each_record_once_for_all_inputs(spark, data_dir, monkeypatch):
    folder, grouped = f"{data_dir}/sf0.001", []
    group = review.scoring.cogroup_by_version
    monkeypatch.setattr(review.scoring, "BROADCAST_MODEL_BYTES", 0)
    monkeypatch.setattr(review.scoring, "cogroup_by_version",
                        lambda served, *a, **b: grouped.append(served.count()) or group(served, *a, **b))
    records = tables.table(spark, folder, "wine_records")
    review.input_influence(records, tables.table(spark, folder, "model_log"), tables.field_map(spark, folder))
    assert len(grouped) == 1 and 0 < grouped[0] <= records.count()
