"""A running job: day by day, fed while it runs, and stopped inside a batch."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sommelier import tables
from sommelier.operators import messages
from sommelier.plans import jobs, live
from sommelier.session import scratch_path
from sommelier.sources import sinks

from test_swap_trace import linear

COLUMNS = "topic string, kafka_partition int, kafka_offset long, msg_ts timestamp, msg_key binary, value binary"


def stamped(spark, rows, encode, topic):
    """Messages of (offset, minute, row) with the encoded row as value."""
    return encode(rows).select(
        F.lit(topic).alias("topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
        (F.lit(dt.datetime(2026, 3, 1)).cast("timestamp") + F.make_dt_interval(mins=F.col("minute"))).alias("msg_ts"),
        F.lit(None).cast("binary").alias("msg_key"), "value")


@pytest.fixture(scope="module")
def topics(spark):
    """Four days of made-up messages of two keys; each model predicts its own offset."""
    pick = random.Random(5)
    models = spark.createDataFrame(
        [(i, pick.randrange(4 * 1440), f"m{i}", "", pick.choice("ab"), 2, linear(i) if i % 5 else b"<PMML", None)
         for i in range(1, 30)],
        "id int, minute int, name string, description string, data_type string, model_type int, content binary, "
        "location string")
    records = spark.createDataFrame(
        [(i, pick.randrange(4 * 1440), pick.choice("abc"), *[1.0] * 11) for i in range(300)],
        "id int, minute int, data_type string, " + ", ".join(f"{f} double" for f in tables.FEATURES))
    encoded = (stamped(spark, records, lambda r: messages.encode_records(r, "id", ("minute",)), "wine-records"),
               stamped(spark, models, lambda m: messages.encode_models(m, "id").join(m.select("id", "minute"), "id"),
                       "wine-models"))
    return tuple(spark.createDataFrame(df.collect(), COLUMNS) for df in encoded)


def served(topics):
    """(record offset, model offset) of every served record and (key, day) -> (model, usage), walked in order."""
    rows = sorted([(r.msg_ts, 1, r.kafka_offset, messages.protobuf.WineRecord.FromString(bytes(r.value)).dataType)
                   for r in topics[0].collect()]
                  + [(r.msg_ts, 0, r.kafka_offset, messages.protobuf.ModelDescriptor.FromString(bytes(r.value)).dataType)
                     for r in topics[1].collect() if r.kafka_offset % 5])
    newest, current, pairs, days = {}, {}, [], {}
    for day in sorted({r[0].date() for r in rows}):
        for ts, kind, offset, key in [r for r in rows if r[0].date() == day]:
            if kind == 0:
                newest[key] = offset
            elif key in newest:
                same = key in current and current[key][0] == newest[key]
                current[key] = (newest[key], current[key][1] + 1 if same else 1)
                pairs.append((offset, newest[key]))
        days |= {(day, key): state for key, state in current.items()}
    return sorted(pairs), days


def test_statistics_after_each_day(spark, topics):
    work = scratch_path(spark, "days")
    history = live.serve_by_day(spark, *topics, {"alcohol": "alcohol"}, work, "1 second").collect()
    pairs, days = served(topics)
    assert {(r.day, r.data_type): (r.model_offset, r.usage) for r in history} == days and len(history) == len(days)
    out = jobs.job_rows(spark.read.parquet(f"{work}/out")).collect()
    assert sorted((r.kafka_offset, r.model_offset) for r in out) == pairs
    assert all(r.prediction == r.model_offset for r in out)
    refused = spark.read.parquet(f"{work}/quarantine").groupBy("stage").count().collect()
    assert [(r.stage, r["count"]) for r in refused] == [("admission", 5)]


def test_a_stop_inside_a_batch_leaves_no_duplicates(spark, topics):
    work = scratch_path(spark, "stopped")
    for name, topic in zip("rm", topics):
        topic.write.parquet(f"{work}/messages/{name}")
    job = live.ServingJob(spark, f"{work}/messages/*", {"alcohol": "alcohol"}, work, "0 seconds")
    while job.queries[0].status["message"] != "Processing new data":
        pass
    job.stop()
    assert not job.queries[0].recentProgress
    job = live.ServingJob(spark, f"{work}/messages/*", {"alcohol": "alcohol"}, work, "0 seconds")
    job.finish()
    assert sorted((r.kafka_offset, r.model_offset) for r in job.served().collect()) == served(topics)[0]


def test_published_lines_are_served_by_the_last_model(spark):
    at = [dt.datetime(2026, 3, day) for day in (3, 2, 4)]
    files = spark.createDataFrame(
        [("file:/d/a.pmml", at[0], 1, linear(7)), ("file:/d/b.pmml", at[1], 1, linear(8)),
         ("file:/d/c.pmml", at[2], 1, b"")], "path string, modification_time timestamp, length long, content binary")
    lines = spark.createDataFrame([("a.csv", i % 7, ";".join(["1.5"] * 12)) for i in range(20)] + [("a.csv", 9, "no")],
                                  "path string, line_no long, line string")
    work = scratch_path(spark, "fed")
    out = live.publish_and_serve(spark, lines, files, {"alcohol": "alcohol"}, work, "1 second").collect()
    assert [(r.model_name, r.prediction) for r in out] == [("a", 7.0)] * 20
    assert spark.read.parquet(f"{work}/bad_lines").count() == 1


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000, numPartitions=7).withColumn("x", F.col("id") * 37 % 1000)
    found = sinks.numbered(rows, (F.col("x"),)).collect()
    assert all(r.number == r.x for r in found) and len(found) == 1000


def test_a_stream_keeps_few_state_partitions(spark, topics):
    """However many partitions the session's shuffles have, as every batch opens and commits each of them."""
    work = scratch_path(spark, "partitions")
    for name, topic in zip("rm", topics):
        topic.write.parquet(f"{work}/messages/{name}")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        job = live.ServingJob(spark, f"{work}/messages/*", {"alcohol": "alcohol"}, work, "0 seconds")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    job.finish()
    partitions = spark.read.format("state-metadata").load(f"{work}/checkpoint").first()["numPartitions"]
    assert partitions == 3 * spark.sparkContext.defaultParallelism
    assert sorted((r.kafka_offset, r.model_offset) for r in job.served().collect()) == served(topics)[0]
