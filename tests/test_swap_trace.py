"""The model swap traced through the table jobs and the keyed stream, with a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sommelier.operators import stats
from sommelier.plans import jobs
from sommelier.session import scratch_path
from sommelier.tables import FEATURES

# A made-up linear model whose prediction is its own intercept.
def linear(intercept: float) -> bytes:
    return (f'<?xml version="1.0"?><PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3">'
            f'<DataDictionary><DataField name="alcohol" optype="continuous" dataType="double"/>'
            f'<DataField name="quality" optype="continuous" dataType="double"/></DataDictionary>'
            f'<RegressionModel functionName="regression"><MiningSchema>'
            f'<MiningField name="quality" usageType="target"/><MiningField name="alcohol"/>'
            f'</MiningSchema><RegressionTable intercept="{intercept}">'
            f'<NumericPredictor name="alcohol" coefficient="0"/></RegressionTable>'
            f'</RegressionModel></PMML>').encode()


def at(sec: int):
    return dt.datetime(2026, 3, 1, 0, 0, sec)


# (ts, key, version, content); v2 and v5 are invalid, v6 republishes v4's bytes.
MODELS = [(2, "a", 1, linear(1)), (5, "a", 2, b""), (7, "a", 3, linear(3)), (8, "a", 4, linear(4)),
          (9, "a", 5, b"<PMML"), (11, "a", 6, linear(4)), (12, "a", 7, linear(7)),
          (13, "b", 8, linear(8))]
# (ts, key, record_id); record_id % 17 is the stand-in duration: 9, 4, 9, 2, 7, 1 ms.
RECORDS = [(1, "a", 9), (3, "a", 4), (4, "b", 26), (6, "a", 2), (10, "a", 7), (11, "a", 1)]


@pytest.fixture(scope="module")
def trace(spark):
    rec = spark.createDataFrame(
        [(rid, key, at(ts), *([1.0] * len(FEATURES))) for ts, key, rid in RECORDS],
        "record_id long, data_type string, ts timestamp, " + ", ".join(f"{f} double" for f in FEATURES))
    log = spark.createDataFrame(
        [(v, key, at(ts), f"m{v}", "", 2, content, None) for ts, key, v, content in MODELS],
        "version long, data_type string, ts timestamp, name string, description string, "
        "model_type int, content binary, location string")
    return rec, log


def test_lifecycle(trace):
    rec, log = trace
    got = {r["version"]: r["status"] for r in stats.model_lifecycle(rec, log).collect()}
    assert got == {1: "retired", 2: "rejected", 3: "superseded", 4: "retired", 5: "rejected",
                   6: "current", 7: "pending", 8: "pending"}


def test_serving_stats_restart_at_each_promotion(trace):
    rec, log = trace
    got = {r["version"]: (r["since"].second, r["usage"], r["total_ms"], r["min_ms"], r["max_ms"])
           for r in stats.serving_stats(rec, log).collect()}
    assert got == {1: (2, 2, 6.0, 2.0, 4.0), 4: (8, 1, 7.0, 7.0, 7.0), 6: (11, 1, 1.0, 1.0, 1.0)}
    report = stats.stats_report(rec, log).collect()
    assert [(r["data_type"], r["version"], r["avg_ms"]) for r in report] == [("a", 6, 1)]


def test_snapshot_at_cutoff(trace):
    rec, log = trace
    snap = {r["data_type"]: (r["current_version"], r["pending_version"], r["usage"])
            for r in stats.state_snapshot(rec, log, at(9)).collect()}
    assert snap == {"a": (1, 4, 2)}


def test_keyed_stream_with_restart_while_pending(spark, trace):
    rec, log = trace
    work = scratch_path(spark, "swap-trace")
    fmap = {"alcohol": "alcohol"}
    for part, cond in ((1, F.col("ts") <= at(9)), (2, F.col("ts") > at(9))):
        rec.filter(cond).write.parquet(f"{work}/records/part={part}")
        log.filter(cond).write.parquet(f"{work}/models/part={part}")
        out = jobs.serve_keyed(spark, f"{work}/records/*", f"{work}/models/*", fmap, f"{work}/job")
    got = sorted((r["record_id"], r["version"], r["prediction"]) for r in out.collect())
    assert got == [(1, 6, 4.0), (2, 1, 1.0), (4, 1, 1.0), (7, 4, 4.0)]
    live = {r["data_type"]: (r["version"], r["usage"])
            for r in jobs.query_live_state(spark, f"{work}/job").collect()}
    assert live == {"a": (6, 1)}


def test_redelivered_model_in_a_later_batch_is_not_staged_again(spark, trace):
    rec, log = trace
    work = scratch_path(spark, "redelivery")
    fmap = {"alcohol": "alcohol"}
    rec.write.parquet(f"{work}/records/part=1")
    log.write.parquet(f"{work}/models/part=1")
    jobs.serve_keyed(spark, f"{work}/records/*", f"{work}/models/*", fmap, f"{work}/job")
    # The same v4 message again, then a record of key a: v7 (pending) must serve it.
    log.filter("version = 4").write.parquet(f"{work}/models/part=2")
    late = rec.filter("record_id = 1").withColumn("record_id", F.lit(40).cast("long")) \
        .withColumn("ts", F.lit(at(15)))
    late.write.parquet(f"{work}/records/part=2")
    out = jobs.serve_keyed(spark, f"{work}/records/*", f"{work}/models/*", fmap, f"{work}/job")
    got = {r["record_id"]: r["version"] for r in out.collect()}
    assert got[40] == 7


def test_broadcast_forms_follow_the_trace(spark, trace):
    from sommelier.operators import asof
    rec, log = trace
    want = [(1, 6), (2, 1), (4, 1), (7, 4)]
    got = sorted((r["record_id"], r["version"]) for r in asof.asof_join_broadcast(rec, log).collect())
    assert got == want
    work = scratch_path(spark, "trace-broadcast")
    rec.write.parquet(f"{work}/records")
    log.write.parquet(f"{work}/models")
    out = jobs.serve_broadcast(spark, f"{work}/records", f"{work}/models", {"alcohol": "alcohol"},
                               f"{work}/job")
    assert sorted((r["record_id"], r["version"]) for r in out.collect()) == want
