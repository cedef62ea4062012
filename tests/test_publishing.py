"""Published files come back as topics that a serving job can read."""

from sommelier.plans import ingest, jobs
from sommelier.session import scratch_path

from test_swap_trace import linear


def test_published_models_serve_published_records(spark):
    work = scratch_path(spark, "publishing")
    files = spark.createDataFrame(
        [("file:/drop/batch-1/five.pmml", 5), ("file:/drop/batch-1/notes.txt", 6)], "path string, n int"
    ).rdd.map(lambda r: (r.path, None, 1, bytearray(linear(r.n)))).toDF(
        "path string, modification_time timestamp, length long, content binary")
    lines = spark.createDataFrame([("a.csv", i, ";".join(["1.5"] * 12)) for i in range(5)] + [("a.csv", 9, "no")],
                                  "path string, line_no long, line string")
    for _ in range(2):  # the second run adds nothing
        assert ingest.model_publisher_job(spark, files, f"{work}/models").count() == 1
        assert ingest.record_publisher_job(spark, lines, f"{work}/records").count() == 5
    assert spark.read.parquet(f"{work}/records/quarantine").count() == 1
    served = jobs.keyed_serving_job(spark, f"{work}/records/topic", f"{work}/models/topic", {"alcohol": "alcohol"},
                                    f"{work}/serving")
    assert [r.prediction for r in served.collect()] == [5.0] * 5
