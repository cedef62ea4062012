"""Landing the topics as tables, and publishing files to the topics.

Each job owns the target folder it is given and writes its tables into
subfolders it names (``records``, ``model_log``, ``topic``, ``quarantine``).
A run adds to each table the messages, lines or files that it does not hold yet,
so new input is added to the old, and a rerun or a restart after a partial run
writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import admission, messages
from ..sources import csv_lines, model_files, sinks
from ..tables import FEATURES


POSITION = ["kafka_partition", "kafka_offset"]


def _add(rows: DataFrame, folder: str, key: list[str]) -> None:
    """Append the rows whose key the table in ``folder`` does not hold yet."""
    sinks.append_new(rows, folder, key).write.mode("append").parquet(folder)


def ingest_record_messages(spark: SparkSession, record_messages: DataFrame, target: str) -> DataFrame:
    """Add decoded records to ``target/records`` and undecodable ones to ``target/quarantine``.

    Messages that arrive twice in one input give two rows; positions that an earlier
    input has written are not written again.
    """
    decoded = messages.decode_records(record_messages.select(*messages.MESSAGE_KEYS, "value"))
    decoded = decoded.persist()
    try:
        _add(decoded.filter("ok").select("kafka_partition", "kafka_offset", F.col("msg_ts").alias("ts"),
                                         "data_type", *FEATURES), f"{target}/records", POSITION)
        _add(decoded.filter(~F.col("ok")).select(F.lit("records").alias("stage"), F.lit("undecodable").alias("reason"),
                                                 *messages.MESSAGE_KEYS, "value"), f"{target}/quarantine", POSITION)
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{target}/records")


def ingest_model_messages(spark: SparkSession, model_messages: DataFrame, target: str) -> DataFrame:
    """Add to the model log (one row per message position, with ``valid``) and to its quarantine.

    A version is a message's position, so a version that the log holds stays as it is.
    """
    keys = model_messages.dropDuplicates(POSITION)
    decoded = messages.decode_models(keys.select(*messages.MESSAGE_KEYS, "value")).persist()
    try:
        log = (decoded.filter("ok")
               .select((F.col("kafka_partition").cast("bigint") * F.lit(1 << 40)
                        + F.col("kafka_offset")).alias("version"),
                       F.col("msg_ts").alias("ts"), "data_type", "name", "description",
                       "model_type", "content", "location", *messages.MESSAGE_KEYS, "value"))
        info = admission.inspect_models(F.col("model_type"), F.col("content"), F.col("location"))
        checked = log.withColumn("_i", info).persist()
        _add(checked.select("version", "ts", "data_type", "name", "description", "model_type",
                            "content", "location", F.col("_i.valid").alias("valid")), f"{target}/model_log", ["version"])
        bad = decoded.filter(~F.col("ok")).select(
            F.lit("models").alias("stage"), F.lit("undecodable").alias("reason"),
            *messages.MESSAGE_KEYS, "value")
        rejected = checked.filter(~F.col("_i.valid")).select(
            F.lit("admission").alias("stage"), F.col("_i.reason").alias("reason"),
            *messages.MESSAGE_KEYS, "value")
        _add(bad.unionByName(rejected), f"{target}/quarantine", POSITION)
        checked.unpersist()
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{target}/model_log")


def record_line_messages(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(path, line_no, msg_key, value of every good line as a WineRecord message keyed 'wine'; bad lines)."""
    good, bad = csv_lines.scan_records_csv(lines)
    return messages.encode_records(good, id_col="path", keep=("line_no",)).select(
        "path", "line_no", F.lit(None).cast("binary").alias("msg_key"), "value"), bad


def record_publisher_job(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Publish good record lines as WineRecord messages keyed 'wine' with a null message key.

    The messages go to the folder ``target/topic``, which a serving job can read
    as a topic; bad lines go to ``target/quarantine`` with path, line number and
    reason. Lines that an earlier run has written are not written again.
    Returns path, line_no and value of every published message.
    """
    published, bad = record_line_messages(lines)
    line = ["path", "line_no"]
    sinks.publish_folder(sinks.append_new(published, f"{target}/topic", line), f"{target}/topic", "wine-records",
                         keep=("path", "line_no"))
    _add(bad, f"{target}/quarantine", line)
    return spark.read.parquet(f"{target}/topic").select("path", "line_no", "value")


DESCRIPTIONS = {2: "generated from SparkML", 0: "generated from TensorFlow"}


def model_file_messages(listing: DataFrame, folder: str | None = None) -> DataFrame:
    """path, name, model_type, modification_time, msg_key and value of every model file as a message."""
    files = model_files.scan_model_files(listing, folder)
    desc = F.when(F.col("model_type") == 2, DESCRIPTIONS[2]).otherwise(DESCRIPTIONS[0])
    rows = files.select("path", "name", desc.alias("description"), "data_type", "model_type", "modification_time",
                        "content", F.lit(None).cast("string").alias("location"))
    return rows.select("path", "name", "model_type", "modification_time").join(
        messages.encode_models(rows, id_col="path"), "path").select(
        "path", "name", "model_type", "modification_time", F.lit(None).cast("binary").alias("msg_key"), "value")


def model_publisher_job(spark: SparkSession, listing: DataFrame, target: str,
                        folder: str | None = None) -> DataFrame:
    """Publish each model file of a folder (all folders when None) as a model message.

    The messages go to the folder ``target/topic``, which a serving job can read
    as a topic. Files that an earlier run has published are left out.
    """
    out = model_file_messages(listing, folder)
    sinks.publish_folder(sinks.append_new(out, f"{target}/topic", ["path"]), f"{target}/topic", "wine-models",
                         keep=("path", "name", "model_type"))
    return spark.read.parquet(f"{target}/topic").select("path", "name", "model_type", "value")


def message_sink(spark: SparkSession, record_messages: DataFrame, model_messages: DataFrame,
                 target: str) -> DataFrame:
    """Publish both topics' (msg_key, value) to message folders and read them back."""
    sinks.publish_folder(record_messages.select("msg_key", "value"), f"{target}/records",
                         "wine-records")
    sinks.publish_folder(model_messages.select("msg_key", "value"), f"{target}/models",
                         "wine-models")
    back = lambda name: sinks.read_back(spark, f"{target}/{name}").select(
        F.lit(name).alias("target"), "msg_key", "value")
    return back("records").unionByName(back("models"))
