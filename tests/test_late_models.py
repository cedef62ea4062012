"""Late and repeated models, odd features and unserved records on every scoring path."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sommelier import tables
from sommelier.operators import scoring
from sommelier.plans import jobs, on_tables
from sommelier.sources import csv_lines
from sommelier.streaming import keyed
from sommelier.session import scratch_path
from sommelier.tables import FEATURES

from test_swap_trace import linear

FIELDS = ", ".join(f"{f} double" for f in FEATURES)
LOG = ("version long, data_type string, ts timestamp, name string, description string, model_type int, "
       "content binary, location string")


def at(second):
    return dt.datetime(2026, 3, 1) + dt.timedelta(seconds=second)


def log(spark, models):
    return spark.createDataFrame([(v, "a", at(t), "", "", 2, linear(v), None) for t, v in models], LOG)


def served_versions(spark, batches):
    """Serve micro-batches of (models, record times) in turn; the version that served each record."""
    work = scratch_path(spark, "late-models")
    versions = {}
    for models, times in batches:
        records = spark.createDataFrame([(t, "a", at(t), *[1.0] * len(FEATURES)) for t in times],
                                        f"record_id long, data_type string, ts timestamp, {FIELDS}")
        rows = keyed.tag_records(records, "record_id", "record_id").unionByName(keyed.tag_models(log(spark, models)))
        rows.coalesce(1).write.mode("append").parquet(f"{work}/rows")
        scored = keyed.serve_stream(keyed.table_stream(spark, f"{work}/rows"), {"alcohol": "alcohol"}, salts=1)
        keyed.run_to_end(scored, f"{work}/out", f"{work}/state")
        versions = {r.id_a: r.version for r in spark.read.parquet(f"{work}/out").collect()}
    return versions


def test_an_older_model_read_later_never_serves(spark):
    assert served_versions(spark, [([(10, 2)], [11]), ([(3, 1)], [20]), ([(10, 2), (21, 3)], [22])]) == {
        11: 2, 20: 2, 22: 3}


def test_a_model_delivered_again_after_many_others_never_serves(spark):
    models = [(t, t) for t in range(1, 71)]
    assert served_versions(spark, [(models, [100]), ([(3, 3)], [200])]) == {100: 70, 200: 70}


@pytest.fixture
def odd_records(spark):
    values = [1.0, None, math.nan, math.inf]
    rows = [(i, key, at(50 + i), *[values[i % 4]] * len(FEATURES)) for i, key in enumerate(["a"] * 8 + ["none"] * 4)]
    return spark.createDataFrame(rows, f"record_id long, data_type string, ts timestamp, {FIELDS}")


def test_rows_for_large_models_are_made_once(spark, odd_records, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(scoring, "BROADCAST_MODEL_BYTES", 0)
    rows = odd_records.selectExpr("*", "1L as version").mapInArrow(counted, f"record_id long, data_type string, "
                                                                   f"ts timestamp, {FIELDS}, version long")
    scored = scoring.score_versions(rows, log(spark, [(1, 1)]), {"alcohol": "alcohol"})
    assert len(scored.collect()) == made.value == 12


def test_few_rows_for_many_large_models_are_scored_by_several_tasks(spark, odd_records, monkeypatch):
    monkeypatch.setattr(scoring, "BROADCAST_MODEL_BYTES", 0)
    rows = odd_records.selectExpr("*", "explode(sequence(1L, 30L)) as version")
    scored = scoring.score_versions(rows, log(spark, [(v, v) for v in range(1, 31)]), {"alcohol": "alcohol"})
    found = scored.select("version", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 360 and len({r.task for r in found}) > 2


def test_every_record_has_all_class_probabilities(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = on_tables.class_probabilities(spark, folder)
    per_record = rows.groupBy("version").count().first()["count"]
    classes = rows.select("class").distinct().count()
    assert per_record == classes * tables.table(spark, folder, "wine_records").count()


def test_cells_that_end_in_a_line_separator_are_set_aside(spark):
    good = ";".join(["1.5"] * 12)
    lines = [good, good.replace("1.5;", "1.5 ;", 1), good.replace("1.5;", "1.5\x85;", 1)]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "path string, line_no long, line string")
    kept, bad = csv_lines.scan_records_csv(table)
    assert [r.line_no for r in kept.collect()] == [0] and bad.count() == 2


def test_keys_without_a_model_keep_no_state(spark, odd_records):
    work = scratch_path(spark, "no-state")
    odd_records.write.parquet(f"{work}/records")
    log(spark, [(1, 1)]).write.parquet(f"{work}/models")
    served = jobs.serve_keyed(spark, f"{work}/records", f"{work}/models", {"alcohol": "alcohol"}, work)
    kept = spark.read.format("statestore").load(f"{work}/checkpoint").select("key.data_type").distinct().collect()
    assert [r.data_type for r in kept] == ["a"] and served.count() == 8
