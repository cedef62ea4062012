"""Decoding and encoding topic messages, and setting bad ones aside.

Decoding is a failure-as-value step: a value that does not parse gives a row
with ``ok`` false and null decoded columns, never a failed task. The codec
runs in ``mapInArrow`` over whole Arrow batches; the other columns of the
message pass through untouched, so the step is a narrow transformation with
no shuffle, and it works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import protobuf
from ..tables import FEATURES

RECORD_FIELDS = [T.StructField("ok", T.BooleanType()), T.StructField("data_type", T.StringType())] + [
    T.StructField(f, T.DoubleType()) for f in FEATURES]
MODEL_FIELDS = [T.StructField("ok", T.BooleanType()), T.StructField("name", T.StringType()),
                T.StructField("description", T.StringType()),
                T.StructField("data_type", T.StringType()),
                T.StructField("model_type", T.IntegerType()),
                T.StructField("content", T.BinaryType()), T.StructField("location", T.StringType())]


def _append(df: DataFrame, fields, decode, value_col: str) -> DataFrame:
    keep = [f for f in df.schema.fields if f.name not in {x.name for x in fields}]
    schema = T.StructType(keep + fields)
    names = [f.name for f in keep]

    def run(batches):
        for b in batches:
            cols = decode(b.column(value_col))
            arrays = [b.column(n) for n in names] + [cols[f.name] for f in fields]
            yield pa.RecordBatch.from_arrays(arrays, names=names + [f.name for f in fields])

    return df.mapInArrow(run, schema)


def decode_records(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Message columns plus ok, data_type and the 11 features."""
    return _append(messages, RECORD_FIELDS, protobuf.decode_record_values, value_col)


def decode_models(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Message columns plus ok, name, description, data_type, model_type, content, location."""
    return _append(messages, MODEL_FIELDS, protobuf.decode_model_values, value_col)


def encode_records(records: DataFrame, id_col: str = "record_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """id (and ``keep`` columns) with the canonical WineRecord bytes of each record."""
    ids = [id_col, *keep]
    src = records.select(*ids, "data_type", *[F.col(f).cast("double") for f in FEATURES])
    schema = T.StructType([src.schema[c] for c in ids] + [T.StructField("value", T.BinaryType())])

    def run(batches):
        for b in batches:
            values = protobuf.encode_record_batch([b.column(f) for f in FEATURES],
                                                  b.column("data_type"))
            yield pa.RecordBatch.from_arrays([b.column(c) for c in ids] + [values],
                                             names=ids + ["value"])

    return src.mapInArrow(run, schema)


def encode_models(models: DataFrame, id_col: str = "version") -> DataFrame:
    """id and the canonical ModelDescriptor bytes of each model row."""
    cols = ["name", "description", "data_type", "model_type", "content", "location"]
    src = models.select(F.col(id_col), *cols)
    schema = T.StructType([src.schema[id_col], T.StructField("value", T.BinaryType())])

    def run(batches):
        for b in batches:
            data = [b.column(c).to_pylist() for c in cols]
            values = [protobuf.encode_model_row(*(d[i] for d in data)) for i in range(b.num_rows)]
            yield pa.RecordBatch.from_arrays([b.column(id_col), pa.array(values, pa.binary())],
                                             names=[id_col, "value"])

    return src.mapInArrow(run, schema)


MESSAGE_KEYS = ["kafka_partition", "kafka_offset", "msg_ts"]


def decode_topics(messages: DataFrame, model_topic: str) -> DataFrame:
    """Messages of the record topic and of ``model_topic``, decoded in one step that keeps them together.

    Message keys and value, is_model, ok, the columns of both decoders (null for
    the other topic), and for models whether they are admitted: valid, reason.
    """
    from .admission import admit
    fields = [T.StructField("is_model", T.BooleanType())] + RECORD_FIELDS + [
        f for f in MODEL_FIELDS if f.name not in {r.name for r in RECORD_FIELDS}] + [
        T.StructField("valid", T.BooleanType()), T.StructField("reason", T.StringType())]
    src = messages.select(*MESSAGE_KEYS, "value", F.coalesce(F.col("topic") == model_topic, F.lit(False)).alias("is_model"))
    schema = T.StructType(src.schema.fields[:-1] + fields)
    types = {"string": pa.string(), "double": pa.float64(), "int": pa.int32(), "binary": pa.binary(),
             "boolean": pa.bool_()}

    def models(values: pa.Array) -> dict[str, pa.Array]:
        cols = protobuf.decode_model_values(values)
        verdicts = [admit(*row) if ok else (False, None) for ok, *row in zip(
            *(cols[c].to_pylist() for c in ("ok", "model_type", "content", "location")))]
        return cols | {"valid": pa.array([v for v, _ in verdicts], pa.bool_()),
                       "reason": pa.array([r for _, r in verdicts], pa.string())}

    def run(batches):
        for batch in batches:
            for chosen, decode in ((pc.invert(batch.column("is_model")), protobuf.decode_record_values),
                                   (batch.column("is_model"), models)):
                part = batch.filter(chosen)
                if not part.num_rows:
                    continue
                cols = dict(zip(part.schema.names, part.columns)) | decode(part.column("value"))
                yield pa.RecordBatch.from_arrays(
                    [cols[f.name] if f.name in cols else pa.nulls(part.num_rows, types[f.dataType.simpleString()])
                     for f in schema.fields], names=schema.names)

    return src.mapInArrow(run, schema)


def split_bad_messages(record_messages: DataFrame, model_messages: DataFrame) -> DataFrame:
    """stage, kafka_partition, kafka_offset, msg_ts, value of every undecodable message."""
    r = decode_records(record_messages.select(*MESSAGE_KEYS, "value"))
    m = decode_models(model_messages.select(*MESSAGE_KEYS, "value"))
    bad = lambda df, stage: df.filter(~F.col("ok")).select(F.lit(stage).alias("stage"),
                                                          *MESSAGE_KEYS, "value")
    return bad(r, "records").unionByName(bad(m, "models"))


def decoded_model_log(model_messages: DataFrame) -> DataFrame:
    """Decoded model messages as model-log rows, one per distinct message.

    The version packs the message position as partition * 2^40 + offset and ts
    is the message time. Redelivered messages are identical copies, so they are
    dropped by position before decoding.
    """
    d = decode_models(model_messages.dropDuplicates(["kafka_partition", "kafka_offset"])
                      .select(*MESSAGE_KEYS, "value"))
    return d.filter("ok").select(
        (F.col("kafka_partition").cast("bigint") * F.lit(1 << 40) + F.col("kafka_offset"))
        .alias("version"),
        F.col("msg_ts").alias("ts"), "data_type", "name", "description", "model_type", "content",
        "location", "kafka_partition", "kafka_offset")


def reject_summary(record_messages: DataFrame, model_messages: DataFrame) -> DataFrame:
    """Rejected and total counts for the stages records, models and admission."""
    from . import admission
    r = decode_records(record_messages.select("value")).groupBy().agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(~F.col("ok"), 1)).alias("rejected"))
    m = decode_models(model_messages.select("value")).groupBy().agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(~F.col("ok"), 1)).alias("rejected"))
    a = admission.inspected(decoded_model_log(model_messages)).groupBy().agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(~F.col("valid"), 1)).alias("rejected"))
    pick = lambda df, s: df.select(F.lit(s).alias("stage"), F.col("rejected").cast("bigint"),
                                   F.col("total").cast("bigint"))
    return pick(r, "records").unionByName(pick(m, "models")).unionByName(pick(a, "admission"))
