"""Laws that tie the jobs together, checked on the shared tables."""

import math

import pytest
from pyspark.sql import functions as F

from sommelier import tables
from sommelier.operators import admission, messages, scoring, stats
from sommelier.plans import jobs, on_tables
from sommelier.session import scratch_path


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return (tables.table(spark, folder, "wine_records"), tables.table(spark, folder, "model_log"),
            tables.field_map(spark, folder))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def same_predictions(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:-1] == y[:-1]
        assert (x[-1] is None and y[-1] is None) or math.isclose(x[-1], y[-1], rel_tol=1e-12)


def test_streams_equal_the_batch_result(spark, folder, inputs):
    records, log, fmap = inputs
    batch = rows(scoring.score_mixed_models(records, log, fmap), "record_id", "version", "prediction")
    keyed = rows(on_tables.serve_keyed(spark, folder), "record_id", "version", "prediction")
    broad = rows(on_tables.serve_broadcast(spark, folder), "record_id", "version", "prediction")
    same_predictions(keyed, batch)
    same_predictions(broad, batch)


def test_stream_statistics_equal_batch_statistics(spark, folder, inputs):
    records, log, _ = inputs
    cols = ("data_type", "version", "usage", "total_ms", "min_ms", "max_ms")
    assert rows(on_tables.stream_serving_stats(spark, folder), *cols) == \
        rows(stats.serving_stats(records, log), *cols)


def test_seeded_job_serves_later_records_like_the_full_job(spark, folder, inputs):
    records, log, fmap = inputs
    bounds = records.agg(F.min("ts"), F.max("ts")).first()
    cutoff = bounds[0] + (bounds[1] - bounds[0]) / 2
    seeded = jobs.seeded_serving(spark, f"{folder}/wine_records.parquet",
                                 f"{folder}/model_log.parquet", fmap, cutoff,
                                 scratch_path(spark, "seeded-test"))
    full = (scoring.score_mixed_models(records, log, fmap)
            .join(records.select("record_id", "ts").dropDuplicates(["record_id"]), "record_id")
            .filter(F.col("ts") > F.lit(cutoff)))
    same_predictions(rows(seeded, "record_id", "version", "prediction"),
                     rows(full, "record_id", "version", "prediction"))


def test_topic_jobs_resume_to_the_same_rows(spark, folder):
    cols = ("kafka_partition", "kafka_offset", "model_partition", "model_offset", "prediction")
    once = rows(on_tables.keyed_serving_job(spark, folder), *cols)
    again = rows(on_tables.resume_keyed_serving(spark, folder), *cols)
    same_predictions(once, again)
    same_predictions(rows(on_tables.resume_broadcast_serving(spark, folder), *cols), once)


def test_encode_then_decode_gives_back_the_records(spark, inputs):
    records, _, _ = inputs
    enc = messages.encode_records(records)
    dec = messages.decode_records(enc)
    # Compare through the protobuf reading of null as 0.0 and a null key as ''.
    checks = [F.coalesce(records[f], F.lit(0.0)).alias(f) for f in tables.FEATURES]
    want = records.select("record_id", F.coalesce("data_type", F.lit("")).alias("data_type"), *checks)
    got = dec.select("record_id", "data_type", *tables.FEATURES)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_model_encoding_round_trip(spark, inputs):
    _, log, _ = inputs
    enc = messages.encode_models(log)
    dec = messages.decode_models(enc).select("version", "name", "description", "data_type",
                                             "model_type", "content", "location")
    want = log.select("version", "name", "description", "data_type", "model_type", "content",
                      "location")
    assert want.exceptAll(dec).count() == 0


def test_coverage_laws(spark, inputs):
    records, log, _ = inputs
    for r in stats.key_coverage(records, log).collect():
        assert r["served"] <= r["records"] and r["used"] <= r["admitted"] <= r["versions"]
        assert r["served"] + r["unserved"] == r["records"]


def test_cogrouped_scoring_equals_broadcast_scoring(spark, inputs, monkeypatch):
    records, log, fmap = inputs
    cols = ("record_id", "version", "family", "label", "prediction")
    broadcast = rows(scoring.score_mixed_models(records, log, fmap), *cols)
    monkeypatch.setattr(scoring, "BROADCAST_MODEL_BYTES", 0)
    monkeypatch.setattr(scoring, "GROUP_ROWS", 500)
    cogrouped = rows(scoring.score_mixed_models(records, log, fmap), *cols)
    same_predictions(cogrouped, broadcast)


@pytest.mark.parametrize("cuts", [(0.5,), (0.1, 0.5, 0.9)])
def test_any_cut_into_micro_batches_gives_the_batch_result(spark, data_dir, cuts):
    folder = f"{data_dir}/sf0.001"
    records = tables.table(spark, folder, "wine_records")
    log = tables.table(spark, folder, "model_log")
    fmap = tables.field_map(spark, folder)
    lo, hi = records.agg(F.min("ts"), F.max("ts")).first()
    bounds = [lo + (hi - lo) * c for c in cuts]
    work = scratch_path(spark, "cuts")
    edges = [None, *bounds, None]
    for part, (a, b) in enumerate(zip(edges, edges[1:])):
        cond = F.lit(True)
        if a is not None:
            cond = cond & (F.col("ts") > F.lit(a))
        if b is not None:
            cond = cond & (F.col("ts") <= F.lit(b))
        records.filter(cond).write.parquet(f"{work}/records/part={part}")
        log.filter(cond).write.parquet(f"{work}/models/part={part}")
        out = jobs.serve_keyed(spark, f"{work}/records/*", f"{work}/models/*", fmap, f"{work}/job")
    same_predictions(rows(out, "record_id", "version", "prediction"),
                     rows(scoring.score_mixed_models(records, log, fmap),
                          "record_id", "version", "prediction"))


def test_live_state_shows_each_key_current_model_and_usage(spark, folder, inputs):
    records, log, _ = inputs
    live = on_tables.query_live_state(spark, folder)
    current = stats.model_lifecycle(records, log).filter("status = 'current'").select("version")
    want = stats.serving_stats(records, log).join(current, "version")
    assert rows(live, "data_type", "version", "since", "usage") == \
        rows(want, "data_type", "version", "since", "usage")
    for r in live.collect():
        mean = r["total_ms"] / r["usage"]
        assert r["min_ms"] - 1e-9 <= mean <= r["max_ms"] + 1e-9


def test_report_shows_the_lifecycle_current_version(spark, inputs):
    records, log, _ = inputs
    current = rows(stats.model_lifecycle(records, log).filter("status = 'current'"),
                   "data_type", "version")
    assert rows(stats.stats_report(records, log), "data_type", "version") == current


def test_ingestion_is_idempotent_on_rerun(spark, folder):
    from sommelier.plans import ingest
    target = scratch_path(spark, "ingest-twice")
    msgs = tables.table(spark, folder, "model_messages")
    first = rows(ingest.ingest_model_messages(spark, msgs, target), "version", "valid")
    again = rows(ingest.ingest_model_messages(spark, msgs, target), "version", "valid")
    assert first == again
    assert len({r[0] for r in first}) == len(first)
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.filter("stage = 'admission'").count() == sum(1 for r in first if not r[1])


def test_statistics_are_reported_at_an_interval(spark, folder):
    work = scratch_path(spark, "watch")
    fmap = tables.field_map(spark, folder)
    jobs.keyed_serving_job(spark, f"{folder}/record_messages.parquet",
                           f"{folder}/model_messages.parquet", fmap, work)
    reports = list(jobs.watch_stats(spark, work, interval_s=0.0, times=2))
    assert len(reports) == 2
    assert rows(reports[0], "data_type", "model_offset") == rows(reports[1], "data_type", "model_offset")
    assert reports[0].count() > 0


def test_set_aside_and_passed_messages_add_up(spark, folder):
    rec = tables.table(spark, folder, "record_messages")
    mod = tables.table(spark, folder, "model_messages")
    bad = messages.split_bad_messages(rec, mod)
    summary = {r["stage"]: (r["rejected"], r["total"]) for r in
               messages.reject_summary(rec, mod).collect()}
    for stage, table in (("records", rec), ("models", mod)):
        listed = bad.filter(F.col("stage") == stage).count()
        decode = messages.decode_records if stage == "records" else messages.decode_models
        passed = decode(table.select(*messages.MESSAGE_KEYS, "value")).filter("ok").count()
        assert listed + passed == table.count()
        assert summary[stage] == (listed, table.count())
    admitted = summary["admission"]
    assert 0 <= admitted[0] <= admitted[1]


def test_lifecycle_and_snapshot_laws(spark, inputs):
    records, log, _ = inputs
    lc = stats.model_lifecycle(records, log)
    per_key = lc.groupBy("data_type").agg(
        F.count(F.when(F.col("status") == "current", 1)).alias("cur"),
        F.count(F.when(F.col("status") == "pending", 1)).alias("pend"),
        F.count(F.when(F.col("status") != "rejected", 1)).alias("admitted")).collect()
    for r in per_key:
        assert r["cur"] <= 1 and r["pend"] <= 1
    snap = {r["data_type"] for r in stats.state_snapshot(records, log).collect()}
    assert snap == {r["data_type"] for r in per_key if r["admitted"] > 0}
    served = lc.filter(F.col("first_served").isNotNull())
    assert served.filter(~F.col("status").isin("current", "retired")).count() == 0
