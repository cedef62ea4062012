"""Publishing messages and writing serving results.

``publish`` writes binary values, with or without keys, to a Kafka topic with
``acks=all`` or to a folder of message files; reading the target back gives
the same (key, value) pairs. ``write_lines`` writes result lines as text.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def publish_kafka(messages: DataFrame, bootstrap: str, topic: str) -> None:
    """Write ``msg_key`` and ``value`` to a Kafka topic, acknowledged by all replicas."""
    (messages.select(F.col("msg_key").alias("key"), "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).option("kafka.acks", "all")
     .option("topic", topic).save())


def _hadoop(spark: SparkSession, path: str):
    """(file system, path) of a folder that any store may hold."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def folder_exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _hadoop(spark, folder)
    return fs.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _hadoop(spark, folder)
    fs.mkdirs(path)


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Give a finished folder its final name in one step, so that readers see all of its files or none."""
    fs, path = _hadoop(spark, folder)
    if not fs.rename(path, _hadoop(spark, target)[1]):
        raise OSError(f"cannot move {folder} to {target}")


def numbered(rows: DataFrame, order: tuple[Column, ...] = ()) -> DataFrame:
    """The rows with ``number`` 0, 1, 2 and so on, in the given order, kept in a table so that it stays.

    Each task counts its own rows; one row per task then tells where it starts.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "numbered")
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (rows.withColumn("_task", F.spark_partition_id())
     .withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).write.parquet(path))
    placed = spark.read.parquet(path)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_task").count().select(
        "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(starts), "_task").withColumn("number", F.col("_start") + F.col("_at"))
            .drop("_task", "_at", "_start"))


def append_new(rows: DataFrame, folder: str, key: list[str]) -> DataFrame:
    """The rows whose ``key`` is not in the parquet folder yet, so that a job can run again."""
    if not folder_exists(rows.sparkSession, folder):
        return rows
    there = rows.sparkSession.read.parquet(folder).select(*key)
    return rows.join(there, key, "left_anti").select(rows.columns)


def publish_folder(messages: DataFrame, folder: str, topic: str, keep: tuple[str, ...] = (),
                   order: tuple[Column, ...] = ()) -> None:
    """Append messages to a folder laid out like a topic of one partition.

    Each message gets the topic name, partition 0, the next offset and a message
    time later than that of the message before it; ``order`` fixes which comes
    first. The columns ``keep`` stay beside them. Several topics may share a
    folder; each has its own offsets. Writing completes only when every file is
    committed, which is the folder's form of an all-replica ack. One publisher
    writes to a folder at a time.
    """
    spark = messages.sparkSession
    offset, last = -1, 0
    if folder_exists(spark, folder):
        there = spark.read.schema(
            "topic string, kafka_offset long, msg_ts timestamp").parquet(folder).agg(
            F.max(F.when(F.col("topic") == topic, F.col("kafka_offset"))), F.unix_micros(F.max("msg_ts"))).first()
        offset, last = (-1 if there[0] is None else there[0]), there[1] or 0
    first = max(last + 1, time.time_ns() // 1000)
    out = numbered(messages, order).select(
        *keep, F.lit(topic).alias("topic"), F.lit(0).alias("kafka_partition"),
        (F.col("number") + (offset + 1)).alias("kafka_offset"),
        F.timestamp_micros(F.col("number") + first).alias("msg_ts"), F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("value"))
    out.write.mode("append").parquet(folder)


def read_back(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files."""
    lines.select("line").write.mode("overwrite").text(folder)
