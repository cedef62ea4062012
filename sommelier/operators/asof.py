"""The as-of join of records to the model in force for their key.

Within a key (an exact string; null keys match nothing) records and admitted
models are ordered by time, models before records at equal times, then by
version or record sequence. A record is served by the latest admitted version
at or before it; records before their key's first admitted version are not
served.

Both physical forms work on *validity intervals*: each admitted version holds
from its time until the next admitted version of its key. A record falls in
exactly one interval of its key, or before the first one. Building the
intervals needs a window over the model log only, which is small next to the
records, so records are never sorted per key and a hot key never lands in one
window task.

Time is cut into buckets (a day by default) and the join key is (key, bucket),
with the exact time range as a residual condition. A version stands in the
bucket it starts in, and the version in force at the start of a bucket is carried
into it if the key has records there. The table to join thus has one row for each
version and for each (key, bucket) pair with records, however long a version
holds:

- ``keyed``: a shuffled sort-merge join of records and bucketed versions.
  A hot key's records spread over its buckets, and adaptive execution splits
  any remaining hot (key, bucket) partition (skew join), so a key holding a
  third of all records is spread over many tasks.
- ``broadcast``: the bucketed versions are copied to every executor and
  records stay where they are (no record shuffle). Used only when the
  table is below a row limit that is checked before planning; above it the
  keyed form is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import admission

# Intervals above this many rows are not broadcast (about 100 bytes each).
BROADCAST_INTERVAL_LIMIT = 2_000_000


def intervals(admitted_models: DataFrame, key: str = "data_type", ts: str = "ts",
              version: str = "version") -> DataFrame:
    """key, version, valid_from, valid_to (null for the latest) per admitted version."""
    w = Window.partitionBy("_key").orderBy("_from", "_version")
    return (admitted_models
            .select(F.col(key).alias("_key"), F.col(version).alias("_version"),
                    F.col(ts).alias("_from"))
            .withColumn("_to", F.lead("_from").over(w)))


# Width of the time buckets that the join meets in.
BUCKET_SECONDS = 86_400


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def _bucket(micros: Column, width_us: int) -> Column:
    """Floor division in whole numbers, also for times before 1970."""
    return ((micros - F.pmod(micros, F.lit(width_us))) / F.lit(width_us)).cast("long")


def bucketed(iv: DataFrame, places: DataFrame, width_us: int) -> DataFrame:
    """The intervals of each bucket: those that start in it, and the one in force at its start.

    ``places`` has the (_key, _b) pairs with records. Each puts a mark at the start
    of its bucket into the key's sequence of versions and takes the version before
    it. Empty intervals (two versions at one instant) are left out.
    """
    own = F.struct("_version", "_from", "_to")
    marks = places.distinct().select("_key", (F.col("_b") * width_us).alias("_at"), F.lit(0).alias("_kind"),
                                     F.lit(None).cast(iv.select(own.alias("x")).schema["x"].dataType).alias("_own"))
    starts = iv.select("_key", _micros(F.col("_from")).alias("_at"), F.lit(1).alias("_kind"), own.alias("_own"))
    so_far = (Window.partitionBy("_key").orderBy("_at", "_kind", "_own._version")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (marks.union(starts).withColumn("_own", F.last("_own", ignorenulls=True).over(so_far))
            .filter("_own is not null and (_own._to is null or _own._to > _own._from)")
            .select("_key", _bucket(F.col("_at"), width_us).alias("_b"), "_own.*"))


def join_intervals(records: DataFrame, iv: DataFrame, key: str = "data_type", ts: str = "ts",
                   strategy: str = "keyed", how: str = "inner",
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Records with the ``version`` in force; ``how='left'`` keeps unserved records.

    Both sides are joined on (key, time bucket) with the exact time range as a
    residual condition, so a record is compared only with the versions of its
    bucket however long the key's history is, and a hot key's records spread over
    many join keys.
    """
    width = int(bucket_seconds) * 1_000_000
    rb = records.withColumn("_rb", _bucket(_micros(F.col(ts)), width))
    places = rb.select(F.col(key).alias("_key"), F.col("_rb").alias("_b")).dropna()
    ivb = bucketed(iv, places, width)
    if strategy == "broadcast" and ivb.limit(BROADCAST_INTERVAL_LIMIT + 1).count() <= BROADCAST_INTERVAL_LIMIT:
        ivb = F.broadcast(ivb)
    else:
        ivb = ivb.hint("shuffle_merge")
    cond = ((rb[key] == ivb["_key"]) & (rb["_rb"] == ivb["_b"])
            & (rb[ts] >= ivb["_from"]) & (ivb["_to"].isNull() | (rb[ts] < ivb["_to"])))
    joined = rb.join(ivb, cond, how)
    return (joined.drop("_key", "_from", "_to", "_b", "_rb")
            .withColumnRenamed("_version", "version"))


def asof_join(records: DataFrame, model_log: DataFrame, strategy: str = "keyed",
              key: str = "data_type", ts: str = "ts", how: str = "inner") -> DataFrame:
    """Pair records with the admitted version in force for their key."""
    iv = intervals(admission.admitted(model_log.select(
        "version", "data_type", "ts", "model_type", "content", "location")))
    return join_intervals(records, iv, key, ts, strategy, how)


def asof_join_keyed(records: DataFrame, model_log: DataFrame) -> DataFrame:
    """record_id, data_type, ts, version for every served record (shuffled by key)."""
    r = records.select("record_id", "data_type", "ts")
    return asof_join(r, model_log, "keyed").select("record_id", "data_type", "ts", "version")


def asof_join_broadcast(records: DataFrame, model_log: DataFrame) -> DataFrame:
    """The same rows with the intervals broadcast and records left in place."""
    r = records.select("record_id", "data_type", "ts")
    return asof_join(r, model_log, "broadcast").select("record_id", "data_type", "ts", "version")


def first_admitted(model_log: DataFrame) -> DataFrame:
    """Per key, the time of its first admitted version."""
    return (admission.admitted(model_log.select(
                "version", "data_type", "ts", "model_type", "content", "location"))
            .groupBy("data_type").agg(F.min("ts").alias("_first_ts")))


def unserved_records(records: DataFrame, model_log: DataFrame) -> DataFrame:
    """Records the as-of join drops, with the reason: no key, no model or too early.

    Intervals of a key cover every time from its first admitted version on, so
    a record is served exactly when its key has an admitted version at or
    before it. One row per key is joined, not the intervals.
    """
    first = first_admitted(model_log)
    r = records.select("record_id", "data_type", "ts")
    j = r.join(first, "data_type", "left")
    reason = (F.when(F.col("data_type").isNull(), "no key")
              .when(F.col("_first_ts").isNull(), "no model")
              .when(F.col("ts") < F.col("_first_ts"), "too early"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("record_id", "data_type", "ts", "reason"))
