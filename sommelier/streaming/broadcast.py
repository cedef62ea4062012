"""Broadcast serving on Structured Streaming.

Every micro-batch is handled with ``foreachBatch``: newly admitted models are
appended to a model history table, then the batch's records are paired with
the history by the as-of join and scored, with the intervals and the admitted
models copied to every executor after a size check. Records are never
regrouped by key, so a hot key costs no more than any other.

Writes are keyed by the batch id: a replayed batch overwrites its own folder
in the history and in the output, so retries leave the same rows. The history
holds model bytes, so a restart needs no earlier input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import asof, scoring
from ..session import small_batches
from ..tables import FEATURES
from .keyed import MODEL, RECORD


def make_batch_writer(spark: SparkSession, field_map: dict[str, str], history: str, output: str):
    """The ``foreachBatch`` function of the broadcast job."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            models = (batch.filter((F.col("kind") == MODEL) & F.col("valid"))
                      .select(F.col("id_a").alias("version"), "data_type", "ts", "model_type",
                              "content").dropDuplicates(["version"]))
            models.write.mode("overwrite").parquet(f"{history}/batch={batch_id}")
            known = (spark.read.parquet(history).filter(F.col("batch") <= batch_id)
                     .dropDuplicates(["version"]).drop("batch"))
            records = batch.filter(F.col("kind") == RECORD).select(
                "id_a", "id_b", "data_type", "ts", *FEATURES)
            served = asof.join_intervals(records, asof.intervals(known), strategy="broadcast")
            scored = scoring.score_versions(served, known, field_map, known)
            (scored.select("id_a", "id_b", "data_type", "ts", "version", "prediction",
                           "duration_ms")
             .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))
        finally:
            batch.unpersist()

    return handle


def run_broadcast(spark: SparkSession, union: DataFrame, field_map: dict[str, str], history: str,
                  output: str, checkpoint: str, query_name: str | None = None):
    """Run the broadcast job over a tagged union stream until its sources are read."""
    writer = (union.writeStream.foreachBatch(make_batch_writer(spark, field_map, history, output))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    with small_batches(spark):
        q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def read_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch")
