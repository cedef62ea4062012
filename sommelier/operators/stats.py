"""Serving statistics per model version, and the lifecycle of versions.

Statistics belong to a version: a republished model starts again at zero. They
are plain aggregates over served rows, so Spark computes them with partial
(map-side) aggregation and a shuffle of one row per version and partition.
Measured durations are not reproducible, so every function takes the duration
as a column; ``stand_in_duration`` is the fixed one used for reports and checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import admission, asof



def stand_in_duration() -> Column:
    """A reproducible stand-in for measured scoring time, in milliseconds."""
    return (F.col("record_id") % 17).cast("double")


def served_rows(records: DataFrame, model_log: DataFrame, duration: Column | None = None,
                admitted: DataFrame | None = None) -> DataFrame:
    """record_id, data_type, ts, version, duration_ms of every served record."""
    adm = admitted if admitted is not None else admission.admitted(model_log)
    duration = stand_in_duration() if duration is None else duration
    r = records.select("record_id", "data_type", "ts", duration.alias("duration_ms"))
    return asof.join_intervals(r, asof.intervals(adm))


def aggregate(served: DataFrame) -> DataFrame:
    """usage, total_ms, min_ms, max_ms per (data_type, version)."""
    return (served.groupBy("data_type", "version")
            .agg(F.count(F.lit(1)).alias("usage"), F.sum("duration_ms").alias("total_ms"),
                 F.min("duration_ms").alias("min_ms"), F.max("duration_ms").alias("max_ms")))


def serving_stats(records: DataFrame, model_log: DataFrame,
                  duration: Column | None = None) -> DataFrame:
    """Per served version: name, description, kind, since (received), usage and timings."""
    adm = admission.admitted(model_log)
    agg = aggregate(served_rows(records, model_log, duration, adm))
    info = adm.select("version", "name", "description", "model_type", F.col("ts").alias("since"))
    return (agg.join(info, "version")
            .select("data_type", "version", "name", "description", "model_type", "since", "usage",
                    "total_ms", "min_ms", "max_ms"))


def running_stats(records: DataFrame, model_log: DataFrame,
                  duration: Column | None = None, bucket_seconds: int = 60) -> DataFrame:
    """The per-version figures as they stand after each served record.

    A hot version must not be sorted in one task, so the running aggregate is
    computed in two levels: per (version, time bucket) totals are combined into
    prefixes over the buckets (a small table), and each bucket's rows are then
    windowed on their own and offset by the prefix of the buckets before.
    Counts, sums, minima and maxima combine exactly this way.
    """
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    width = F.lit(int(bucket_seconds) * 1_000_000)
    served = served_rows(records, model_log, duration).withColumn(
        "_bucket", ((micros - F.pmod(micros, width)) / width).cast("long"))
    keys = ["data_type", "version"]
    buckets = (served.groupBy(*keys, "_bucket")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("duration_ms").alias("_s"),
                    F.min("duration_ms").alias("_lo"), F.max("duration_ms").alias("_hi")))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = buckets.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pn"),
                            F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_ps"),
                            F.min("_lo").over(before).alias("_plo"),
                            F.max("_hi").over(before).alias("_phi"))
    within = Window.partitionBy(*keys, "_bucket").orderBy("ts", "record_id").rowsBetween(
        Window.unboundedPreceding, 0)
    j = served.join(prefix, [*keys, "_bucket"])
    return j.select(
        "record_id", "data_type", "version",
        (F.col("_pn") + F.count(F.lit(1)).over(within)).alias("usage"),
        (F.col("_ps") + F.sum("duration_ms").over(within)).alias("total_ms"),
        F.least(F.col("_plo"), F.min("duration_ms").over(within)).alias("min_ms"),
        F.greatest(F.col("_phi"), F.max("duration_ms").over(within)).alias("max_ms"))


def lifecycle(records: DataFrame, model_log: DataFrame, cutoff=None) -> DataFrame:
    """version, data_type, received, first_served, last_served, status, usage.

    status is 'rejected' for versions admission rejects; among a key's admitted
    versions 'current' for the last that served, 'retired' for earlier ones
    that served, 'pending' for the key's last admitted version when it never
    served, and 'superseded' for the others that never served.
    """
    if cutoff is not None:
        c = F.lit(cutoff).cast("timestamp")
        records = records.filter(F.col("ts") <= c)
        model_log = model_log.filter(F.col("ts") <= c)
    insp = admission.inspected(model_log.select(
        "version", "data_type", "ts", "name", "description", "model_type", "content", "location"))
    adm = insp.filter("valid")
    served = (asof.join_intervals(records.select("record_id", "data_type", "ts"),
                                  asof.intervals(adm))
              .groupBy("version")
              .agg(F.min("ts").alias("first_served"), F.max("ts").alias("last_served"),
                   F.count(F.lit(1)).alias("usage")))
    v = insp.select("version", "data_type", F.col("ts").alias("received"), "valid").join(
        served, "version", "left")
    k = Window.partitionBy("data_type")
    order = F.struct("received", "version")
    last_admitted = F.max(F.when(F.col("valid"), order)).over(k)
    last_served = F.max(F.when(F.col("valid") & F.col("first_served").isNotNull(), order)).over(k)
    status = (F.when(~F.col("valid"), "rejected")
              .when(F.col("first_served").isNotNull() & (order == last_served), "current")
              .when(F.col("first_served").isNotNull(), "retired")
              .when(order == last_admitted, "pending")
              .otherwise("superseded"))
    return v.select("version", "data_type", "received", "first_served", "last_served",
                    status.alias("status"), F.coalesce("usage", F.lit(0)).alias("usage"))


def model_lifecycle(records: DataFrame, model_log: DataFrame) -> DataFrame:
    return lifecycle(records, model_log).drop("usage")


def state_snapshot(records: DataFrame, model_log: DataFrame, cutoff=None) -> DataFrame:
    """Per key at ``cutoff``: current and pending version, current since and usage."""
    lc = lifecycle(records, model_log, cutoff)
    return (lc.filter(F.col("status").isin("current", "pending"))
            .groupBy("data_type")
            .agg(F.max(F.when(F.col("status") == "current", F.col("version"))).alias("current_version"),
                 F.max(F.when(F.col("status") == "pending", F.col("version"))).alias("pending_version"),
                 F.max(F.when(F.col("status") == "current", F.col("received"))).alias("current_since"),
                 F.max(F.when(F.col("status") == "current", F.col("usage"))).alias("usage")))


def stats_report(records: DataFrame, model_log: DataFrame, keys: list[str] | None = None,
                 duration: Column | None = None) -> DataFrame:
    """For listed keys with a current version: its name, description, since and timings.

    A key's current version is the newest (by received time, then version) of
    the versions that served its records, so it is picked from the statistics
    table itself with one aggregate per key; pending versions never appear.
    """
    stats = serving_stats(records, model_log, duration)
    if keys is not None:
        stats = stats.filter(F.col("data_type").isin(list(keys)))
    cols = ["version", "name", "description", "since", "usage", "total_ms", "min_ms", "max_ms"]
    current = (stats.groupBy("data_type")
               .agg(F.max_by(F.struct(*cols), F.struct("since", "version")).alias("c"))
               .select("data_type", "c.*"))
    return current.select(
        "data_type", "version", "name", "description",
        F.date_format("since", "yyyy/MM/dd HH:mm:ss").alias("since"),
        F.expr("cast(total_ms as bigint) div usage").alias("avg_ms"), "min_ms", "max_ms")


def key_coverage(records: DataFrame, model_log: DataFrame) -> DataFrame:
    """Per key: records, served, unserved, versions, admitted and used."""
    insp = admission.inspected(model_log.select(
        "version", "data_type", "ts", "model_type", "content", "location"))
    adm = insp.filter("valid")
    r = records.select("record_id", "data_type", "ts").filter(F.col("data_type").isNotNull())
    rec = r.groupBy("data_type").agg(F.count(F.lit(1)).alias("records"))
    srv = (asof.join_intervals(r, asof.intervals(adm))
           .groupBy("data_type", "version").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy("data_type").agg(F.sum("_n").alias("served"), F.count(F.lit(1)).alias("used")))
    ver = insp.groupBy("data_type").agg(F.count(F.lit(1)).alias("versions"),
                                        F.count(F.when(F.col("valid"), 1)).alias("admitted"))
    keys = rec.select("data_type").union(ver.select("data_type")).distinct()
    out = keys.join(rec, "data_type", "left").join(srv, "data_type", "left").join(
        ver, "data_type", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select("data_type", z("records").alias("records"), z("served").alias("served"),
                      (z("records") - z("served")).alias("unserved"), z("versions").alias("versions"),
                      z("admitted").alias("admitted"), z("used").alias("used"))
