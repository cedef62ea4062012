"""The record and model topics, as Kafka streams or as folders of messages.

A topic source yields the message columns ``topic``, ``kafka_partition``,
``kafka_offset``, ``msg_ts``, ``msg_key`` and ``value``. From Kafka they come
from the ``kafka`` source; from a folder of parquet message files they come
from Spark's file stream source, where the checkpoint's source log stores the
files already read, so a restart resumes after them. Bytes are not
interpreted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_offset", T.LongType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()), T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()), T.StructField("value", T.BinaryType())])

COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_ts", "msg_key", "value"]


def kafka_stream(spark: SparkSession, bootstrap: str, topic: str,
                 starting: str = "latest", max_offsets: int | None = None) -> DataFrame:
    """A Kafka topic as a stream of message columns; ``starting`` applies without a checkpoint."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), "value")


def folder_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder (or glob) of parquet message files as a stream.

    A folder has no end position to start from, so without a checkpoint the
    stream starts at its first file, as a Kafka consumer does with
    ``earliest``; with a checkpoint it resumes after the files already read.
    """
    from ..streaming.keyed import stream_glob
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(stream_glob(spark, path)).select(*COLUMNS)


def topic_stream(spark: SparkSession, source: str, per_batch: int | None = None,
                 starting: str = "earliest") -> DataFrame:
    """A topic named as ``kafka://host:port[,host:port]/topic`` or as a folder of messages.

    ``per_batch`` bounds a micro-batch (offsets for Kafka, files for a folder);
    ``starting`` applies to Kafka when the query has no checkpoint yet.
    """
    if source.startswith("kafka://"):
        bootstrap, _, topic = source[len("kafka://"):].partition("/")
        return kafka_stream(spark, bootstrap, topic, starting, per_batch)
    return folder_stream(spark, source, per_batch)


def batch_read(spark: SparkSession, path: str) -> DataFrame:
    """A topic's messages read as a table: a ``kafka://`` name or a folder of message files."""
    if path.startswith("kafka://"):
        bootstrap, _, topic = path[len("kafka://"):].partition("/")
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap)
               .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("msg_ts"),
                          F.col("key").alias("msg_key"), "value")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*COLUMNS)
