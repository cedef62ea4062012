"""How much a broadcast serving job hands to a Python worker at once."""

import pyarrow as pa
from pyspark.sql import functions as F

from sommelier.session import BATCH_BYTES
from sommelier.streaming import broadcast, keyed


def test_large_models_reach_python_in_small_batches(spark, tmp_path):
    # Made-up models of 100 kB each, which no record asks for.
    fields = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in keyed.UNION_FIELDS}
    fields.update(kind=F.lit(keyed.MODEL).alias("kind"), data_type=F.lit("wine").alias("data_type"),
                  ts=F.timestamp_seconds("id").alias("ts"), id_a=F.col("id").alias("id_a"),
                  content=F.repeat(F.lit("x"), 100_000).cast("binary").alias("content"), valid=F.lit(True).alias("valid"))
    rows = spark.range(0, 150, 1, 1).select(*fields.values())
    rows.write.parquet(f"{tmp_path}/models")

    def note_size(batches):
        for b in batches:
            at = b.schema.get_field_index("model_type")
            yield b.set_column(at, b.schema.field(at), pa.array([b.nbytes] * b.num_rows, pa.int32()))

    stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/models").mapInArrow(note_size, rows.schema)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    broadcast.run_broadcast(spark, stream, {}, f"{tmp_path}/history", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    seen = spark.read.parquet(f"{tmp_path}/history").agg(F.count("*"), F.max("model_type")).first()
    assert seen[0] == 150 and seen[1] < 1.2 * BATCH_BYTES
    assert spark.conf.get(setting, None) == before
