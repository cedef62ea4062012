"""The as-of join against a brute-force statement of the rule, on the shared tables."""

import duckdb
import pytest

from sommelier import tables
from sommelier.operators import admission, asof, stats

# For each record, the admitted version of its key with the largest (ts, version)
# among those at or before the record's time.
BRUTE_FORCE = """
SELECT r.record_id, r.data_type, r.ts,
       (SELECT m.version FROM admitted m
         WHERE m.data_type = r.data_type AND m.ts <= r.ts
         ORDER BY m.ts DESC, m.version DESC LIMIT 1) AS version
FROM records r
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_keyed_and_broadcast_equal_brute_force(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    records = tables.table(spark, folder, "wine_records")
    log = tables.table(spark, folder, "model_log")
    valid = admission.admit_models(log).filter("valid").select("version").toPandas()
    con = duckdb.connect()
    con.register("valid", valid)
    con.execute(f"CREATE VIEW records AS SELECT * FROM '{folder}/wine_records.parquet'")
    con.execute(f"""CREATE VIEW admitted AS SELECT DISTINCT l.version, l.data_type, l.ts
                    FROM '{folder}/model_log.parquet' l JOIN valid USING (version)""")
    want = con.execute(
        f"SELECT record_id, version FROM ({BRUTE_FORCE}) WHERE version IS NOT NULL").fetchall()
    keyed = asof.asof_join_keyed(records, log).select("record_id", "version").collect()
    broad = asof.asof_join_broadcast(records, log).select("record_id", "version").collect()
    assert sorted(map(tuple, keyed)) == sorted(want)
    assert sorted(map(tuple, broad)) == sorted(want)
    unserved = asof.unserved_records(records, log).count()
    assert unserved + len(want) == records.count()


def test_serving_stats_equal_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    records = tables.table(spark, folder, "wine_records")
    log = tables.table(spark, folder, "model_log")
    asof.asof_join_keyed(records, log).createOrReplaceTempView("served")
    want = spark.sql("""SELECT data_type, version, count(*) AS usage,
                               sum(cast(record_id % 17 AS double)) AS total_ms,
                               min(cast(record_id % 17 AS double)) AS min_ms,
                               max(cast(record_id % 17 AS double)) AS max_ms
                        FROM served GROUP BY data_type, version""").collect()
    got = stats.serving_stats(records, log).select(
        "data_type", "version", "usage", "total_ms", "min_ms", "max_ms").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    running = stats.running_stats(records, log)
    last = running.groupBy("data_type", "version").agg({"usage": "max"}).collect()
    assert {(r[0], r[1], r[2]) for r in last} == {(r[0], r[1], r[2]) for r in want}


def test_running_stats_equal_a_single_window(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    folder = f"{data_dir}/sf0.01"
    records = tables.table(spark, folder, "wine_records")
    log = tables.table(spark, folder, "model_log")
    served = asof.asof_join_keyed(records, log).withColumn(
        "d", (F.col("record_id") % 17).cast("double"))
    w = Window.partitionBy("data_type", "version").orderBy("ts", "record_id").rowsBetween(
        Window.unboundedPreceding, 0)
    want = served.select("record_id", "data_type", "version", F.count(F.lit(1)).over(w),
                         F.sum("d").over(w), F.min("d").over(w), F.max("d").over(w)).collect()
    got = stats.running_stats(records, log).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_the_joined_table_does_not_grow_with_the_time_a_version_holds(spark):
    from pyspark.sql import functions as F
    at = F.timestamp_seconds(F.col("id") % 100 * 86_400)
    log = spark.range(500).select((F.col("id") % 250).alias("data_type"), at.alias("ts"), F.col("id").alias("version"))
    records = spark.range(1000).select((F.col("id") % 300).alias("data_type"), (F.col("id") * 3).alias("day"))
    places = records.select(F.col("data_type").alias("_key"), F.col("day").alias("_b"))
    assert asof.bucketed(asof.intervals(log), places, 86_400_000_000).count() <= 500 + 1000
