"""A keyed serving job that runs until it is told to stop, and jobs that feed it and read from it.

The job subscribes to one folder that holds the messages of both topics, so that
records and models which arrive together are served together. It takes up new
messages and saves its progress at a fixed interval. What it has committed can be
read from outside at any time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages
from ..session import state_partitions
from ..sources import sinks, topics
from ..streaming import keyed
from . import ingest, jobs

RECORD_TOPIC, MODEL_TOPIC = "wine-records", "wine-models"


class ServingJob:
    """A running keyed serving job; started anew on the same ``work`` folder, it goes on where it stopped.

    ``messages_path`` is a folder of message files, or a glob of such folders.
    Scored rows go to ``work/out``; undecodable messages and rejected models go to
    ``work/quarantine`` with stage and reason.
    """

    def __init__(self, spark: SparkSession, messages_path: str, field_map: dict[str, str], work: str,
                 interval: str = "5 seconds"):
        self.spark, self.work, self._batch = spark, work, -1

        def decoded() -> DataFrame:
            return messages.decode_topics(topics.folder_stream(spark, messages_path), MODEL_TOPIC)

        refused = decoded().filter(~F.col("ok") | ~F.col("valid")).select(
            F.when(~F.col("is_model"), "records").when(F.col("ok"), "admission").otherwise("models").alias("stage"),
            F.when(F.col("ok"), F.col("reason")).otherwise("undecodable").alias("reason"), *messages.MESSAGE_KEYS, "value")
        scored = keyed.serve_stream(_union_rows(decoded().filter("ok")), field_map)
        with state_partitions(spark):
            self.queries = [rows.writeStream.format("parquet").option("path", f"{work}/{name}")
                            .option("checkpointLocation", f"{work}/{state}").outputMode("append")
                            .trigger(processingTime=interval).start()
                            for rows, name, state in ((scored, "out", "checkpoint"),
                                                      (refused, "quarantine", "quarantine_checkpoint"))]

    def wait_for_batch(self) -> None:
        """Return once one more batch of new messages has been served and committed."""
        serving = self.queries[0]
        while True:
            new = [p["batchId"] for p in serving.recentProgress if p["batchId"] > self._batch and p["numInputRows"]]
            if new:
                self._batch = min(new)
                return
            if not serving.isActive:
                raise serving.exception() or RuntimeError("the serving job was stopped")
            time.sleep(0.1)

    def stats(self) -> DataFrame:
        """Each key's current model and its usage, as last committed."""
        return keyed.live_stats(self.spark, f"{self.work}/checkpoint")

    def finish(self) -> None:
        """Serve all messages that have arrived, then stop."""
        for query in self.queries:
            query.processAllAvailable()
        self.stop()

    def stop(self) -> None:
        """Stop at once, also within a batch, but not before a query has noted what its batch reads.

        A first note cut off half-way would keep the job from starting again.
        """
        for query in self.queries:
            while query.isActive and query.status["message"].startswith(("Initializing", "Getting offsets")):
                time.sleep(0.02)
            query.stop()

    def served(self) -> DataFrame:
        """The scored rows of all batches."""
        return jobs.job_rows(self.spark.read.schema(keyed.OUTPUT).parquet(f"{self.work}/out"))


def _union_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages of both topics as rows of the keyed stream."""
    model, place = F.col("is_model"), jobs.position()
    own = {"kind": F.when(model, keyed.MODEL).otherwise(keyed.RECORD), "ts": F.col("msg_ts"), "seq": place,
           "id_a": F.when(model, place).otherwise(F.col("kafka_partition")),
           "id_b": F.when(~model, F.col("kafka_offset")), "seed_pending": F.lit(None), "seed_usage": F.lit(None)}
    return decoded.select(*[own.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in keyed.UNION_FIELDS])


def serve_by_day(spark: SparkSession, record_messages: DataFrame, model_messages: DataFrame,
                 field_map: dict[str, str], work: str, interval: str = "5 seconds") -> DataFrame:
    """Serve both topics day by day with one running job, and keep each key's statistics after each day.

    Messages arrive in one instalment per UTC day of their time. Once a day is
    served, the statistics are read from the running job and added to the table
    ``work/history``. Returns it: day, data_type, model_partition and model_offset
    of the current model, since, usage and total_ms.
    """
    both = record_messages.select(*topics.COLUMNS).unionByName(model_messages.select(*topics.COLUMNS))
    both.withColumn("day", F.to_date("msg_ts")).write.partitionBy("day").parquet(f"{work}/instalments")
    days = sorted(r.day for r in spark.read.parquet(f"{work}/instalments").select("day").distinct().collect())
    sinks.make_folder(spark, f"{work}/messages")
    job = ServingJob(spark, f"{work}/messages/*", field_map, work, interval)
    try:
        for day in days:
            sinks.move_folder(spark, f"{work}/instalments/day={day}", f"{work}/messages/{day}")
            job.wait_for_batch()
            job.stats().write.parquet(f"{work}/history/day={day}")
        job.finish()
    finally:
        job.stop()
    history = spark.read.schema("day date, data_type string, version long, since timestamp, usage long, total_ms double")
    place = [F.shiftright("version", 40).cast("int").alias("model_partition"),
             (F.col("version") % F.lit(jobs.PACK)).alias("model_offset")]
    if not days:
        return spark.createDataFrame([], "day date, data_type string, model_partition int, model_offset long, "
                                         "since timestamp, usage long, total_ms double")
    return history.parquet(f"{work}/history").select("day", "data_type", *place, "since", "usage", "total_ms")


def publish_and_serve(spark: SparkSession, lines: DataFrame, files: DataFrame, field_map: dict[str, str],
                      work: str, interval: str = "5 seconds") -> DataFrame:
    """Publish model files, then record lines, to a job that runs already; return what it serves.

    The models go out by the time of their files, then by path. The records follow
    once the job has read the models, so the newest admitted model serves them all,
    in whatever order the lines are. Bad lines go to ``work/bad_lines``. Returns
    value (the record's message), model_name, prediction and duration_ms.
    """
    topic = f"{work}/messages"
    sinks.make_folder(spark, topic)
    job = ServingJob(spark, topic, field_map, work, interval)
    try:
        models = ingest.model_file_messages(files)
        sinks.publish_folder(models, topic, MODEL_TOPIC, ("name",), (F.col("modification_time"), F.col("path")))
        job.queries[0].processAllAvailable()
        records, bad = ingest.record_line_messages(lines)
        bad.write.parquet(f"{work}/bad_lines")
        sinks.publish_folder(records, topic, RECORD_TOPIC)
        job.finish()
    finally:
        job.stop()
    published = spark.read.schema("topic string, kafka_offset long, value binary, name string").parquet(topic)
    names = published.filter(F.col("topic") == MODEL_TOPIC).select(
        F.col("kafka_offset").alias("model_offset"), F.col("name").alias("model_name"))
    values = published.filter(F.col("topic") == RECORD_TOPIC).select("kafka_offset", "value")
    return (job.served().join(values, "kafka_offset").join(names, "model_offset")
            .select("value", "model_name", "prediction", "duration_ms"))
