"""End-to-end serving jobs on streams, and their restart and seeding forms.

Each job reads its inputs as streams, writes its results to a folder under a
work folder that the caller names (a shared location: checkpoints and outputs
must survive the loss of any executor), runs until the inputs are read, and
returns the written rows as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages, stats
from ..session import small_batches
from ..sources import sinks, topics
from ..streaming import broadcast, keyed, waiting

PACK = 1 << 40


def position() -> Column:
    """A message's partition and offset as one number, the version of a model that it holds."""
    return F.col("kafka_partition").cast("bigint") * F.lit(PACK) + F.col("kafka_offset")


def _records_union(spark: SparkSession, records_path: str, files_per_batch=None,
                   after=None) -> DataFrame:
    rec = keyed.table_stream(spark, records_path, files_per_batch)
    if after is not None:
        rec = rec.filter(F.col("ts") > F.lit(after).cast("timestamp"))
    return keyed.tag_records(rec, seq="record_id", id_a="record_id")


def _models_union(spark: SparkSession, model_log_path: str, files_per_batch=None,
                  after=None) -> DataFrame:
    mod = keyed.table_stream(spark, model_log_path, files_per_batch)
    if after is not None:
        mod = mod.filter(F.col("ts") > F.lit(after).cast("timestamp"))
    return keyed.tag_models(mod.select("version", "data_type", "ts", "model_type", "content",
                                       "location"))


def _table_rows(out: DataFrame) -> DataFrame:
    return out.select(F.col("id_a").alias("record_id"), "data_type", "version", "prediction",
                      "duration_ms")


def serve_keyed(spark: SparkSession, records_path: str, model_log_path: str,
                field_map: dict[str, str], work: str, files_per_batch: int | None = None) -> DataFrame:
    """Serve decoded records with the model log, both as streams, per key with state.

    Rows: record_id, data_type, version, prediction, duration_ms. The query's
    checkpoint is ``work/checkpoint``; ``query_live_state`` reads it.
    """
    union = _records_union(spark, records_path, files_per_batch).unionByName(
        _models_union(spark, model_log_path, files_per_batch))
    keyed.run_to_end(keyed.serve_stream(union, field_map), f"{work}/out", f"{work}/checkpoint")
    return _table_rows(spark.read.parquet(f"{work}/out"))


def query_live_state(spark: SparkSession, work: str) -> DataFrame:
    """Each key's current-model statistics from the keyed job's committed state."""
    return keyed.live_stats(spark, f"{work}/checkpoint")


def serve_broadcast(spark: SparkSession, records_path: str, model_log_path: str,
                    field_map: dict[str, str], work: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Serve both tables as streams with the model history held by every executor."""
    union = _records_union(spark, records_path, files_per_batch).unionByName(
        _models_union(spark, model_log_path, files_per_batch))
    broadcast.run_broadcast(spark, union, field_map, f"{work}/history", f"{work}/out",
                            f"{work}/checkpoint")
    return _table_rows(broadcast.read_output(spark, f"{work}/out"))


def serve_waiting_records(spark: SparkSession, records_path: str, model_log_path: str,
                          field_map: dict[str, str], work: str, files_per_batch: int | None = None) -> DataFrame:
    """Serve the records that came before their key's first model, once that model is there."""
    union = _records_union(spark, records_path, files_per_batch).unionByName(
        _models_union(spark, model_log_path, files_per_batch))
    return waiting.serve_waiting(spark, union, field_map, work)


def seeded_serving(spark: SparkSession, records_path: str, model_log_path: str,
                   field_map: dict[str, str], cutoff, work: str) -> DataFrame:
    """Start keyed serving from a state snapshot at ``cutoff``, reading only later rows.

    The snapshot table is written first; its rows are turned into seed rows (a
    key's current model with its bytes and usage, then its pending model) and
    read as a third stream beside the later records and models.
    """
    records = spark.read.parquet(records_path)
    model_log = spark.read.parquet(model_log_path)
    with small_batches(spark):
        snapshot = stats.state_snapshot(records, model_log, cutoff)
        snapshot.write.mode("errorifexists").parquet(f"{work}/snapshot")
        seeds = keyed.seed_rows(spark.read.parquet(f"{work}/snapshot"), model_log, cutoff)
        seeds.write.mode("errorifexists").parquet(f"{work}/seeds")
    seed_stream = spark.readStream.schema(seeds.schema).parquet(f"{work}/seeds")
    union = (_records_union(spark, records_path, after=cutoff)
             .unionByName(_models_union(spark, model_log_path, after=cutoff))
             .unionByName(seed_stream))
    keyed.run_to_end(keyed.serve_stream(union, field_map), f"{work}/out", f"{work}/checkpoint")
    return _table_rows(spark.read.parquet(f"{work}/out"))


# --- jobs over the message topics ------------------------------------------

def _topic_unions(spark: SparkSession, record_topic: str, model_topic: str,
                  files_per_batch=None, record_start: str = "earliest"):
    counts = lambda: (F.count(F.when(F.col("ok"), 1)).alias("passed"),
                      F.count(F.when(~F.col("ok"), 1)).alias("set_aside"))
    # Each micro-batch reports how many messages passed decoding and how many were set
    # aside, in the query progress (``observedMetrics``).
    rec = messages.decode_records(
        topics.topic_stream(spark, record_topic, files_per_batch, record_start)) \
        .observe("record_decoding", *counts())
    mod = messages.decode_models(topics.topic_stream(spark, model_topic, files_per_batch)) \
        .observe("model_decoding", *counts())
    seq = position()
    good_rec = (rec.filter("ok").withColumn("ts", F.col("msg_ts")).withColumn("_seq", seq))
    good_mod = mod.filter("ok").select(seq.alias("version"), "data_type",
                                       F.col("msg_ts").alias("ts"), "model_type", "content",
                                       "location")
    union = keyed.tag_records(good_rec, seq="_seq", id_a="kafka_partition",
                              id_b="kafka_offset").unionByName(keyed.tag_models(good_mod))
    return rec, mod, union


def _quarantine(spark: SparkSession, rec: DataFrame, mod: DataFrame, work: str) -> None:
    """Undecodable messages of both topics and rejected models, with stage and reason."""
    from ..operators import admission
    bad_rec = rec.filter(~F.col("ok")).select(
        F.lit("records").alias("stage"), F.lit("undecodable").alias("reason"),
        *messages.MESSAGE_KEYS, "value")
    bad_mod = mod.filter(~F.col("ok")).select(
        F.lit("models").alias("stage"), F.lit("undecodable").alias("reason"),
        *messages.MESSAGE_KEYS, "value")
    info = admission.inspect_models(F.col("model_type"), F.col("content"), F.col("location"))
    rejected = (mod.filter("ok").withColumn("_i", info).filter(~F.col("_i.valid"))
                .select(F.lit("admission").alias("stage"), F.col("_i.reason").alias("reason"),
                        *messages.MESSAGE_KEYS, "value"))
    keyed.run_to_end(bad_rec.unionByName(bad_mod).unionByName(rejected),
                     f"{work}/quarantine", f"{work}/quarantine_checkpoint")
    # Names stay beside the state, so that reports need not read the topic again.
    keyed.run_to_end(mod.filter("ok").select(position().alias("version"), "name", "description"),
                     f"{work}/names", f"{work}/names_checkpoint")


def job_rows(out: DataFrame) -> DataFrame:
    """Rows of the keyed stream over topics, with the positions of the record's and the model's message."""
    return out.select(F.col("id_a").cast("int").alias("kafka_partition"),
                      F.col("id_b").alias("kafka_offset"), F.col("ts").alias("msg_ts"),
                      "data_type", F.shiftright("version", 40).cast("int").alias("model_partition"),
                      (F.col("version") % F.lit(PACK)).alias("model_offset"), "prediction",
                      "duration_ms")


def keyed_serving_job(spark: SparkSession, record_topic: str, model_topic: str,
                      field_map: dict[str, str], work: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Decode both topics, quarantine bad messages, and serve per key with statistics.

    Topics are folders of message files or ``kafka://`` names; on Kafka, a job
    without a checkpoint reads models from the earliest offset and records from
    the latest.
    """
    rec, mod, union = _topic_unions(spark, record_topic, model_topic, files_per_batch,
                                    record_start="latest")
    _quarantine(spark, rec, mod, work)
    keyed.run_to_end(keyed.serve_stream(union, field_map), f"{work}/out", f"{work}/checkpoint")
    return job_rows(spark.read.parquet(f"{work}/out"))


def broadcast_serving_job(spark: SparkSession, record_topic: str, model_topic: str,
                          field_map: dict[str, str], work: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Decode both topics and serve with the admitted history on every executor."""
    rec, mod, union = _topic_unions(spark, record_topic, model_topic, files_per_batch)
    _quarantine(spark, rec, mod, work)
    broadcast.run_broadcast(spark, union, field_map, f"{work}/history", f"{work}/out",
                            f"{work}/checkpoint")
    return job_rows(broadcast.read_output(spark, f"{work}/out"))


def stats_query(spark: SparkSession, work: str, keys: list[str] | None = None) -> DataFrame:
    """For listed keys (all when None), the keyed job's current model, since and timings.

    Reads the job's committed state and the names it keeps beside it, never the
    topics.
    """
    live = keyed.live_stats(spark, f"{work}/checkpoint")
    if keys is not None:
        live = live.filter(F.col("data_type").isin(list(keys)))
    names = spark.read.parquet(f"{work}/names").dropDuplicates(["version"])
    return (live.join(names, "version", "left")
            .select("data_type", F.shiftright("version", 40).cast("int").alias("model_partition"),
                    (F.col("version") % F.lit(PACK)).alias("model_offset"), "name", "description",
                    F.date_format("since", "yyyy/MM/dd HH:mm:ss").alias("since"),
                    F.expr("cast(total_ms as bigint) div usage").alias("avg_ms"), "min_ms",
                    "max_ms"))


def watch_stats(spark: SparkSession, work: str, keys: list[str] | None = None,
                interval_s: float = 20.0, times: int | None = None):
    """Report the keyed job's current-model statistics every ``interval_s`` seconds.

    Yields one report DataFrame per round (``times`` rounds, or until stopped);
    each round reads the state the job has committed so far, so the job is
    neither stopped nor slowed.
    """
    import time as _time
    done = 0
    while times is None or done < times:
        yield stats_query(spark, work, keys)
        done += 1
        if times is None or done < times:
            _time.sleep(interval_s)


def resume_keyed_serving(spark: SparkSession, record_topic: str, model_topic: str,
                         field_map: dict[str, str], work: str, cut: float = 0.5) -> DataFrame:
    """Run the keyed job on both topics up to a cut time, stop, add the rest, restart.

    Both topics are landed in two parts split at the same message time (the
    ``cut`` quantile of the record times): the first run reads the first parts
    and stops when they are read; the restart resumes from the same checkpoint
    when the second parts arrive.
    """
    return _resume(spark, record_topic, model_topic, field_map, work, cut, keyed_serving_job)


def resume_broadcast_serving(spark: SparkSession, record_topic: str, model_topic: str,
                             field_map: dict[str, str], work: str, cut: float = 0.5) -> DataFrame:
    """As ``resume_keyed_serving`` for the broadcast job."""
    return _resume(spark, record_topic, model_topic, field_map, work, cut, broadcast_serving_job)


def _resume(spark, record_topic, model_topic, field_map, work, cut, job):
    rec = topics.batch_read(spark, record_topic)
    mod = topics.batch_read(spark, model_topic)
    t = rec.agg(F.percentile_approx(F.unix_micros("msg_ts"), cut).alias("t")).first()["t"]
    at = F.timestamp_micros(F.lit(t))
    rec_dir, mod_dir = f"{work}/records", f"{work}/models"
    rec.filter(F.col("msg_ts") <= at).write.mode("errorifexists").parquet(f"{rec_dir}/part=1")
    mod.filter(F.col("msg_ts") <= at).write.mode("errorifexists").parquet(f"{mod_dir}/part=1")
    job(spark, f"{rec_dir}/*", f"{mod_dir}/*", field_map, f"{work}/job")
    rec.filter(F.col("msg_ts") > at).write.mode("errorifexists").parquet(f"{rec_dir}/part=2")
    mod.filter(F.col("msg_ts") > at).write.mode("errorifexists").parquet(f"{mod_dir}/part=2")
    return job(spark, f"{rec_dir}/*", f"{mod_dir}/*", field_map, f"{work}/job")


STATISTICS = "data_type string, version long, usage long, total_ms double, min_ms double, max_ms double, batch long"


def stream_serving_stats(spark: SparkSession, records_path: str, model_log_path: str,
                         work: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-version statistics kept up to date batch by batch, with stand-in durations.

    Each micro-batch appends its admitted models to the history, pairs its
    records with the history, aggregates them, and adds the figures that the table
    holds for the same versions. Only these changed rows are written, to a folder
    named by the batch id, so a replayed batch rewrites the same rows. Readers take
    the newest row of each version.
    """
    from ..operators import asof

    union = _records_union(spark, records_path, files_per_batch).unionByName(
        _models_union(spark, model_log_path, files_per_batch))
    model_log = spark.read.parquet(model_log_path)
    history, table = f"{work}/history", f"{work}/stats"
    sinks.make_folder(spark, table)

    def handle(b: DataFrame, batch_id: int) -> None:
        b = b.persist()
        try:
            (b.filter((F.col("kind") == keyed.MODEL) & F.col("valid"))
             .select(F.col("id_a").alias("version"), "data_type", "ts")
             .dropDuplicates(["version"]).write.mode("overwrite")
             .parquet(f"{history}/batch={batch_id}"))
            known = (spark.read.parquet(history).filter(F.col("batch") <= batch_id)
                     .dropDuplicates(["version"]).drop("batch"))
            recs = b.filter(F.col("kind") == keyed.RECORD).select(
                F.col("id_a").alias("record_id"), "data_type", "ts",
                stats.stand_in_duration().alias("duration_ms"))
            fresh = stats.aggregate(asof.join_intervals(recs, asof.intervals(known)))
            before = _newest(spark.read.schema(STATISTICS).parquet(table).filter(F.col("batch") < batch_id)
                             .join(fresh.select("data_type", "version"), ["data_type", "version"], "left_semi"))
            (fresh.unionByName(before).groupBy("data_type", "version")
             .agg(F.sum("usage").alias("usage"), F.sum("total_ms").alias("total_ms"),
                  F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"))
             .write.mode("overwrite").parquet(f"{table}/batch={batch_id}"))
        finally:
            b.unpersist()

    q = (union.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    result = _newest(spark.read.schema(STATISTICS).parquet(table))
    info = (model_log.dropDuplicates(["version"])
            .select("version", "name", "description", "model_type", F.col("ts").alias("since")))
    return result.join(info, "version").select(
        "data_type", "version", "name", "description", "model_type", "since", "usage", "total_ms",
        "min_ms", "max_ms")


def _newest(table: DataFrame) -> DataFrame:
    """The row of each served version that the last batch to change it has written."""
    values = [c for c in table.columns if c not in ("data_type", "version", "batch")]
    return (table.groupBy("data_type", "version").agg(F.max_by(F.struct(*values), "batch").alias("_row"))
            .select("data_type", "version", "_row.*"))
