"""Serving records that arrive before their key's first model.

A record that comes too early waits in a table until an admitted model of its key
is there, and is then scored by that key's first version. First means the earliest
by time, then by version, whatever order the rows are read in: when an earlier
version turns up later, it scores the key's early records anew and the rows of the
version that it replaces no longer count.

Each micro-batch writes only folders named after it, so a replayed batch leaves
the same rows, and a restarted job finds everything that waits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scoring
from ..sources import sinks
from ..tables import FEATURES
from .keyed import MODEL, RECORD

FIRST = "version long, data_type string, ts timestamp, model_type int, content binary, batch long"
EARLY = "record_id long, data_type string, ts timestamp, " + "".join(f"{f} double, " for f in FEATURES) + "batch long"
RELEASED = ("record_id long, data_type string, ts timestamp, version long, released timestamp, prediction double, "
            "batch long")


def first_versions(models: DataFrame) -> DataFrame:
    """Per key its first version, when that was received (``released``) and in which batch it was read."""
    return models.groupBy("data_type").agg(F.min(F.struct("ts", "version", "batch")).alias("_first")).select(
        "data_type", F.col("_first.version").alias("version"), F.col("_first.ts").alias("released"),
        F.col("_first.batch").alias("since"))


def batch_writer(spark: SparkSession, field_map: dict[str, str], work: str):
    """The ``foreachBatch`` function: note first versions and early records, and serve those that can be."""
    def table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{work}/{name}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def save(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{work}/{name}/batch={batch_id}")

        batch = batch.filter("data_type is not null").persist()
        try:
            new = batch.filter((F.col("kind") == MODEL) & F.col("valid")).select(
                F.col("id_a").alias("version"), "data_type", "ts", "model_type", "content", F.lit(batch_id).alias("batch"))
            earlier = table("first", FIRST).filter(F.col("batch") < batch_id)
            places = ["version", "data_type", "ts", "batch"]
            changed = first_versions(earlier.select(places).union(new.select(places))).filter(F.col("since") == batch_id)
            save(new.dropDuplicates(["version"]).join(changed.select("version"), "version", "left_semi").drop("batch"), "first")
            known = table("first", FIRST).filter(F.col("batch") <= batch_id)
            first = first_versions(known)

            too_early = F.col("released").isNull() | (F.col("ts") < F.col("released"))
            save(batch.filter(F.col("kind") == RECORD).select(F.col("id_a").alias("record_id"), "data_type", "ts", *FEATURES)
                 .join(first, "data_type", "left").filter(too_early).drop("version", "released", "since"), "early")
            early = table("early", EARLY).filter(F.col("batch") <= batch_id)
            if known.filter(F.col("batch") == batch_id).isEmpty():
                early = early.filter(F.col("batch") == batch_id)
            ready = early.join(first, "data_type").filter(
                (F.col("ts") < F.col("released")) & ((F.col("since") == batch_id) | (F.col("batch") == batch_id)))
            save(scoring.score_versions(ready.drop("batch", "since"), known, field_map, known).select(
                "record_id", "data_type", "ts", "version", "released", "prediction"), "released")
        finally:
            batch.unpersist()

    return handle


def serve_waiting(spark: SparkSession, union: DataFrame, field_map: dict[str, str], work: str) -> DataFrame:
    """Read a tagged stream of records and models to its end; return the early records that were served.

    ``work`` holds the tables ``first`` (each key's first version), ``early`` (all
    records that came before it) and ``released``, and the checkpoint. Started again
    on the same folder, the job goes on with the records that wait there.
    """
    for name in ("first", "early", "released"):
        sinks.make_folder(spark, f"{work}/{name}")
    query = (union.writeStream.foreachBatch(batch_writer(spark, field_map, work))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    first = first_versions(spark.read.schema(FIRST).parquet(f"{work}/first"))
    return (spark.read.schema(RELEASED).parquet(f"{work}/released").drop("batch")
            .join(first.select("data_type", "version"), ["data_type", "version"], "left_semi")
            .select("record_id", "data_type", "ts", "version", "released", "prediction"))
