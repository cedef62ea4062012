"""Records that wait for their key's first model."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sommelier import tables
from sommelier.operators import admission, asof
from sommelier.plans import jobs
from sommelier.session import scratch_path
from sommelier.tables import FEATURES

from test_swap_trace import linear


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_early_records_get_the_first_version(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    records, log = tables.table(spark, folder, "wine_records"), tables.table(spark, folder, "model_log")
    first = {}
    for m in admission.admitted(log).collect():
        first[m.data_type] = min(first.get(m.data_type, (m.ts, m.version)), (m.ts, m.version))
    want = Counter((r.record_id, r.data_type, r.ts, first[r.data_type][1], first[r.data_type][0])
                   for r in asof.unserved_records(records, log).filter("reason = 'too early'").collect())
    found = jobs.serve_waiting_records(spark, f"{folder}/wine_records.parquet", f"{folder}/model_log.parquet",
                                       tables.field_map(spark, folder), scratch_path(spark, "waiting")).collect()
    assert want and Counter(tuple(r)[:5] for r in found) == want
    assert any(r.prediction is not None and math.isfinite(r.prediction) for r in found)


def test_records_wait_across_restarts(spark):
    work = scratch_path(spark, "waiting-restart")

    def add(step, records, models):
        rows = spark.createDataFrame(records, "record_id long, data_type string, s int")
        rows.select("record_id", "data_type", F.timestamp_seconds("s").alias("ts"),
                    *[F.lit(1.0).alias(f) for f in FEATURES]).write.parquet(f"{work}/records/step={step}")
        log = spark.createDataFrame([(v, k, s, bytearray(linear(n))) for v, k, s, n in models],
                                    "version long, data_type string, s int, content binary")
        log.select("version", "data_type", F.timestamp_seconds("s").alias("ts"), F.lit(2).alias("model_type"), "content",
                   F.lit(None).cast("string").alias("location")).write.parquet(f"{work}/models/step={step}")
        out = jobs.serve_waiting_records(spark, f"{work}/records", f"{work}/models", {"alcohol": "alcohol"}, f"{work}/job")
        return sorted((r.record_id, r.version, r.prediction) for r in out.collect())

    assert add(1, [(1, "a", 10), (2, "b", 10), (3, None, 1), (1, "a", 10)], []) == []
    # The model comes after the restart; record 4 is no longer early.
    assert add(2, [(4, "a", 60)], [(7, "a", 50, 5)]) == [(1, 7, 5.0), (1, 7, 5.0)]
    # An earlier version is read late and takes the place of the first.
    assert add(3, [(5, "a", 20)], [(9, "a", 30, 6), (7, "a", 50, 5)]) == [(1, 9, 6.0), (1, 9, 6.0), (5, 9, 6.0)]
    assert add(4, [(6, "a", 25)], [(8, "a", 40, 4)]) == [(1, 9, 6.0), (1, 9, 6.0), (5, 9, 6.0), (6, 9, 6.0)]
