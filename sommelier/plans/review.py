"""Looking back at what was served: withdrawn models, changed data, what drives models, and how well they predict."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import admission, asof, catalog, scoring, stats
from ..session import scratch_path
from ..sources import csv_lines
from ..tables import FEATURES


def roll_back_models(records: DataFrame, model_log: DataFrame, field_map: dict[str, str],
                     withdrawn: DataFrame | None = None) -> DataFrame:
    """Score again the records that withdrawn versions served, as if those had never been there.

    ``withdrawn`` has a column ``version``; by default it is every key's current
    version. Each affected record is paired with the version that was in force
    once the withdrawn ones are left out, also one that never served. Returns
    record_id, data_type, ts, withdrawn_version, old_prediction, version and
    prediction; the last two are null when nothing else was in force. Only
    affected records are scored.
    """
    admitted = admission.admitted(model_log)
    if withdrawn is None:
        withdrawn = stats.model_lifecycle(records, model_log).filter("status = 'current'")
    withdrawn = withdrawn.select("version").distinct()
    served = asof.join_intervals(records.select("record_id", "data_type", "ts", *FEATURES), asof.intervals(admitted))
    old = scoring.score_versions(served.join(withdrawn, "version", "left_semi"), model_log, field_map, admitted)
    affected = old.select("record_id", "data_type", "ts", *FEATURES, F.col("version").alias("withdrawn_version"),
                          F.col("prediction").alias("old_prediction"))
    left = admitted.join(withdrawn, "version", "left_anti")
    again = scoring.score_versions(asof.join_intervals(affected, asof.intervals(left), how="left"), model_log, field_map,
                                   admitted)
    return again.select("record_id", "data_type", "ts", "withdrawn_version", "old_prediction", "version", "prediction")


def input_drift(records: DataFrame, model_log: DataFrame) -> DataFrame:
    """How far the records of each served version differ from those its predecessor served, by feature.

    Per version with a served predecessor of its key and per feature: records,
    missing (null or NaN), the means of both sides, and ``distance``, the largest
    difference between the shares of values up to any number. Means and distance
    are null without values.

    Equal values are counted before they are shuffled. The counts are then dealt
    to tasks by ranges of values; each task adds up its own range and starts from
    the totals of the ranges before it, so a version that served most of the
    records is spread over many tasks.
    """
    spark = records.sparkSession
    admitted = admission.admitted(model_log)
    served = asof.join_intervals(records.select("data_type", "ts", *FEATURES), asof.intervals(admitted))
    features = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None))
                                            .alias("value")) for f in FEATURES]))
    path = scratch_path(spark, "input-drift")
    (served.select("data_type", "version", features.alias("_f")).groupBy("data_type", "version", "_f.feature", "_f.value")
     .count().write.parquet(f"{path}/counts"))
    counts = spark.read.parquet(f"{path}/counts")
    order = Window.partitionBy("data_type").orderBy("ts", "version")
    pairs = (admitted.select("version", "ts").join(counts.select("data_type", "version").distinct(), "version")
             .withColumn("previous_version", F.lag("version").over(order)).drop("ts")
             .filter("previous_version is not null"))
    # Each version's counts stand once for itself and once as the past of its successor.
    none = F.lit(0).cast("long")
    now = counts.join(pairs.drop("data_type"), "version").select(
        "data_type", "version", "previous_version", "feature", "value", F.col("count").alias("now"), none.alias("past"))
    past = counts.select(F.col("version").alias("previous_version"), "feature", "value", F.col("count").alias("past")).join(
        pairs, "previous_version").select(
        "data_type", "version", "previous_version", "feature", "value", none.alias("now"), "past")
    group = ["data_type", "version", "previous_version", "feature"]
    sides = now.union(past).groupBy(*group, "value").agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
    (sides.repartitionByRange("version", "feature", "value").withColumn("part", F.spark_partition_id())
     .write.parquet(f"{path}/sides"))
    return _distances(spark.read.parquet(f"{path}/sides"), group)


def _distances(sides: DataFrame, group: list[str]) -> DataFrame:
    """The result rows of ``input_drift`` from counts per value in ranges of values (``part``)."""
    valued = F.col("value").isNotNull()
    totals = sides.groupBy(*group).agg(
        F.sum("now").alias("records"), F.coalesce(F.sum(F.when(~valued, F.col("now"))), F.lit(0)).alias("missing"),
        *[F.coalesce(F.sum(F.when(valued, F.col(side))), F.lit(0)).alias(f"{side}_values") for side in ("now", "past")],
        *[F.sum(F.col("value") * F.col(side)).alias(f"{side}_sum") for side in ("now", "past")])
    parts = sides.filter(valued).groupBy(*group, "part").agg(F.sum("now").alias("n"), F.sum("past").alias("p"))
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*group, "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_start") for c in "np"])
    inside = Window.partitionBy(*group, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = (sides.filter(valued).withColumn("n", F.sum("now").over(inside)).withColumn("p", F.sum("past").over(inside))
               .join(starts, [*group, "part"]).join(totals.select(*group, "now_values", "past_values"), group))
    gap = F.abs(F.try_divide(F.col("n") + F.col("n_start"), F.col("now_values"))
                - F.try_divide(F.col("p") + F.col("p_start"), F.col("past_values")))
    return totals.join(running.groupBy(*group).agg(F.max(gap).alias("distance")), group, "left").select(
        *group, "records", "missing", F.try_divide("now_sum", "now_values").alias("mean"),
        F.try_divide("past_sum", "past_values").alias("previous_mean"), "distance")


def _finite(name: str) -> Column:
    return F.coalesce(F.abs(name) < float("inf"), F.lit(False))


def _rounded(name: str) -> Column:
    """The nearest whole number, halves up."""
    floor = F.floor(name).cast("double")
    return F.when(F.col(name) - floor >= 0.5, floor + 1).otherwise(floor)


def usual_values(served: DataFrame) -> DataFrame:
    """version, feature and ``usual``: the smallest value that at least half of the version's values don't exceed.

    Null and NaN are left out. Equal values are counted first; the counts are dealt
    to tasks by ranges of values, and only the range that holds the middle is sorted.
    """
    path = scratch_path(served.sparkSession, "usual-values")
    features = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None))
                                            .alias("value")) for f in FEATURES]))
    (served.select("version", features.alias("_f")).select("version", "_f.*").dropna().groupBy("version", "feature", "value")
     .count().repartitionByRange("version", "feature", "value").withColumn("part", F.spark_partition_id())
     .write.parquet(path))
    counts = served.sparkSession.read.schema(
        "version long, feature string, value double, count long, part int").parquet(path)
    group = ["version", "feature"]
    in_order = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    middle = (counts.groupBy(*group, "part").agg(F.sum("count").alias("n"))
              .withColumn("reached", F.sum("n").over(in_order)).withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
              .filter("2 * reached >= total and 2 * (reached - n) < total")
              .select(*group, "part", "total", (F.col("reached") - F.col("n")).alias("before")))
    inside = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(middle, [*group, "part"]).withColumn("reached", F.col("before") + F.sum("count").over(inside))
            .filter("2 * reached >= total").groupBy(*group).agg(F.min("value").alias("usual")))


def input_influence(records: DataFrame, model_log: DataFrame, field_map: dict[str, str]) -> DataFrame:
    """How far the predictions of each served PMML model move when one input is set to its usual value.

    Per version and input: ``usual``, the lower median of its values in the version's
    records (null without any); ``compared``, the records with finite predictions both
    times; over these the mean absolute change and the share that rounds to another
    whole number (halves up), null without any. Inputs that no record column feeds
    read as 0.0 and move nothing.
    """
    spark = records.sparkSession
    admitted = admission.admitted(model_log)
    scored_by = admitted.filter(F.col("model_type") == 2)
    path = scratch_path(spark, "input-influence")
    served = asof.join_intervals(records.select("data_type", "ts", *FEATURES), asof.intervals(admitted))
    served.join(scored_by.select("version"), "version", "left_semi").select("version", *FEATURES).write.parquet(path)
    served = spark.read.parquet(path)

    columns = spark.createDataFrame(list(field_map.items()), "field string, feature string")
    inputs = (catalog.model_inputs(scored_by).select("version", "field").distinct().join(columns, "field", "left")
              .join(usual_values(served), ["version", "feature"], "left")
              .select("version", "field", F.when(F.col("feature").isNull(), 0.0).otherwise(F.col("usual")).alias("usual"))
              .groupBy("version").agg(F.sort_array(F.collect_list(F.struct("field", "usual"))).alias("settings")))
    inputs.write.parquet(f"{path}-usual")
    inputs = spark.read.parquet(f"{path}-usual")
    # The inputs travel with the model, so that a record meets all of its changes in one place.
    models = scored_by.join(inputs, "version").select(
        "version", "model_type", F.struct("content", "settings").alias("content"))

    def score_group(rows: pd.DataFrame, versions: np.ndarray, table: dict) -> list[pa.Array]:
        version = int(versions[0])
        model_type, model = table[version]
        own = pd.DataFrame({name: rows[feature] for name, feature in field_map.items()})
        same = {name: name for name in own.columns}

        def predictions(frame: pd.DataFrame) -> np.ndarray:
            return scoring.predict(frame, version, model_type, model["content"], same)

        before = predictions(own)
        changed = [predictions(own.assign(**{i["field"]: np.nan if i["usual"] is None else i["usual"]}))
                   if i["field"] in same else before for i in model["settings"]]
        ends = np.arange(len(rows) + 1, dtype=np.int32) * len(changed)
        flat = np.stack(changed, axis=1).ravel() if changed else np.zeros(0)
        return [pa.array(before), pa.ListArray.from_arrays(ends, flat)]

    extra = [T.StructField("before", T.DoubleType()), T.StructField("changed", T.ArrayType(T.DoubleType()))]
    both = _finite("before") & _finite("prediction")
    return (scoring.cogroup_by_version(served, models, extra, score_group, stored=True)
            .select("version", "before", F.posexplode("changed").alias("at", "prediction")).groupBy("version", "at")
            .agg(F.count_if(both).alias("compared"),
                 F.avg(F.when(both, F.abs(F.col("prediction") - F.col("before")))).alias("mean_change"),
                 F.avg(F.when(both, (_rounded("prediction") != _rounded("before")).cast("double"))).alias("moved"))
            .join(inputs.select("version", F.posexplode("settings").alias("at", "input")), ["version", "at"])
            .select("version", "input.field", "input.usual", "compared", "mean_change", "moved"))


def prediction_errors(labelled: DataFrame, versions: list[int], models: DataFrame, field_map: dict[str, str]) -> DataFrame:
    """Per version with labelled records: lines, scored (with a finite prediction), and over these mae, rmse and accuracy."""
    each = labelled.withColumn("version", F.explode(F.array(*[F.lit(v).cast("long") for v in versions])
                                                    if versions else F.lit([]).cast("array<long>")))
    scored = scoring.score_versions(each, models, field_map, models)
    finite = _finite("prediction")
    error = F.when(finite, F.col("prediction") - F.col("quality"))
    return scored.groupBy("version").agg(
        F.count("*").alias("lines"), F.count(error).alias("scored"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.when(finite, (_rounded("prediction") == F.col("quality")).cast("double"))).alias("accuracy"))


def evaluate_models(lines: DataFrame, model_log: DataFrame, field_map: dict[str, str],
                    versions: list[int] | None = None) -> DataFrame:
    """How well models predict the quality that record lines hold in their 12th cell.

    ``versions`` are the models to compare; by default the newest admitted version
    of key ``wine`` in each family. Every labelled line is read once and scored by
    all of them. Returns version, family, lines, scored (those with a finite
    prediction) and over these mae, rmse and accuracy, the share whose prediction
    rounds to the quality (halves up); the three are null when nothing is scored.
    """
    spark = lines.sparkSession
    admitted = admission.admitted(model_log)
    if versions is None:
        newest = (admitted.filter(F.col("data_type") == "wine").groupBy("family")
                  .agg(F.max(F.struct("ts", "version")).alias("newest")))
        versions = [r[0] for r in newest.select("newest.version").collect()]
    chosen = spark.createDataFrame([(v,) for v in versions], "version long").join(
        admitted.select("version", "family"), "version")
    wanted = admitted.join(chosen.select("version"), "version", "left_semi")
    measured = prediction_errors(csv_lines.labelled_records(lines), versions, wanted, field_map)
    return chosen.join(measured, "version", "left").select(
        "version", "family", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "scored")],
        "mae", "rmse", "accuracy")
