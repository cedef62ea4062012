"""Scoring records with admitted models.

Two ways, chosen by what the plan can hold:

- One linear model, GLM or tree: the model becomes a Spark Column
  (``functions.columns``) and the scan, binding and scoring run in one
  generated-code stage with no Python. Forests and networks are scored in
  NumPy batches instead: as Columns they exceed the generated-code method
  size and fall back to slow interpreted evaluation.
- Many versions (``score_versions``): after the as-of join each record carries
  the version in force; batches are scored with NumPy (``functions.batch``) in
  ``mapInArrow``. The admitted models reach the executors either as a broadcast
  variable, when their total size is below a limit checked first, or, above it,
  through a co-group of records and models on (version, salt): each version's
  records are split into salts sized from their count and the model row is
  copied once per salt, so no group is larger than ``GROUP_ROWS`` records.
"""

from __future__ import annotations

import functools
import time
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import batch, columns, graph, pmml
from ..session import scratch_path
from ..tables import FEATURES
from . import admission, asof

# Admitted models are broadcast only below this total content size.
BROADCAST_MODEL_BYTES = 64 << 20
# Upper bound of records per co-group when models are not broadcast.
GROUP_ROWS = 200_000

FAMILY_CHECKS = {
    "RegressionModel": lambda m: isinstance(m, pmml.Linear) and not m.logistic,
    "GeneralRegressionModel": lambda m: isinstance(m, pmml.Glm),
    "TreeRegression": lambda m: isinstance(m, pmml.Tree) and not m.classification,
    "TreeClassification": lambda m: isinstance(m, pmml.Tree) and m.classification,
    "MiningModel": lambda m: isinstance(m, pmml.Forest) and m.classification,
    "NeuralNetwork": lambda m: isinstance(m, pmml.Network),
}


def pick_model(model_log: DataFrame, kind: str | None = None,
               version: int | None = None) -> tuple[int, pmml.Loaded]:
    """One admitted PMML model: ``version``, or the smallest version of ``kind``.

    Only the chosen document reaches the driver. Candidates are filtered by
    the family element name in the JVM before any content is collected.
    """
    cands = admission.admitted(model_log).filter(F.col("model_type") == 2)
    if version is not None:
        cands = cands.filter(F.col("version") == version)
    elif kind is not None:
        element = {"TreeRegression": "TreeModel", "TreeClassification": "TreeModel"}.get(kind, kind)
        cands = cands.filter(F.col("family") == element)
        if kind == "TreeClassification":
            cands = cands.filter(F.col("function") == "classification")
        elif kind == "TreeRegression":
            cands = cands.filter(~F.col("function").eqNullSafe("classification"))
    check = FAMILY_CHECKS.get(kind, lambda m: True) if kind else (lambda m: True)
    versions = [r["version"] for r in cands.select("version").orderBy("version").collect()]
    for v in versions:
        content = (model_log.filter(F.col("version") == v).select("content").first()["content"])
        loaded = pmml.load(bytes(content))
        if check(loaded.model):
            return v, loaded
    raise LookupError(f"no admitted model of kind {kind or 'any'}"
                      + ("" if version is None else f" with version {version}"))


def score_single(records: DataFrame, model_log: DataFrame, field_map: dict[str, str],
                 kind: str, version: int | None = None, with_label: bool = False) -> DataFrame:
    """record_id, version, [label,] prediction for one model, as Columns or NumPy."""
    v, loaded = pick_model(model_log, kind, version)
    if not columns.has_column_form(loaded):
        out = score_with(records.select("record_id", *FEATURES), loaded, field_map, v)
    else:
        out = (columns.score_frame(records, loaded, field_map, ["record_id"])
               .select("record_id", F.lit(v).cast("bigint").alias("version"), "label",
                       "prediction"))
    return out if with_label else out.drop("label")


def score_with(records: DataFrame, loaded: pmml.Loaded, field_map: dict[str, str],
               version: int) -> DataFrame:
    """Score with one model in NumPy batches: record_id, version, label, prediction."""
    schema = T.StructType([T.StructField("record_id", T.LongType()),
                           T.StructField("version", T.LongType()),
                           T.StructField("label", T.StringType()),
                           T.StructField("prediction", T.DoubleType())])

    def run(batches):
        for b in batches:
            frame = _frame(b)
            s = batch.score(loaded, frame, field_map)
            yield pa.RecordBatch.from_arrays(
                [b.column("record_id"), pa.array(np.full(b.num_rows, version), pa.int64()),
                 pa.array(list(s.labels), pa.string()),
                 pa.array(s.prediction, pa.float64(), mask=s.null)], schema=_arrow(schema))

    return records.mapInArrow(run, schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _frame(b: pa.RecordBatch) -> pd.DataFrame:
    data = {}
    for name in b.schema.names:
        col = b.column(name)
        if pa.types.is_floating(col.type) or pa.types.is_integer(col.type):
            data[name] = pc.fill_null(col.cast(pa.float64(), safe=False), np.nan).to_numpy(zero_copy_only=False)
    return pd.DataFrame(data, index=pd.RangeIndex(b.num_rows))


def class_probabilities(records: DataFrame, model_log: DataFrame, field_map: dict[str, str],
                        version: int | None = None) -> DataFrame:
    """record_id, version, class, position, probability for one classifier."""
    if version is None:
        v, loaded = _first_classifier(model_log)
    else:
        v, loaded = pick_model(model_log, None, version)
    classes = list(loaded.info.classes)
    if not columns.has_column_form(loaded):
        schema = "record_id bigint, probs array<double>"

        def run(batches):
            for b in batches:
                s = batch.score(loaded, _frame(b), field_map)
                probs = s.probabilities
                null = pd.isna(pd.Series(list(s.labels), dtype=object)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [b.column("record_id"),
                     pa.array([None if null[i] else list(probs[i]) for i in range(b.num_rows)],
                              pa.list_(pa.float64()))], names=["record_id", "probs"])

        probs = records.select("record_id", *FEATURES).mapInArrow(run, schema)
        arr = F.col("probs")
    else:
        probs = (columns.score_frame(records, loaded, field_map, ["record_id"], probabilities=True)
                 .select("record_id", F.when(F.col("label").isNotNull(), F.col("probs"))
                         .alias("probs")))
        arr = F.col("probs")
    classes_col = F.array(*[F.lit(c) for c in classes])
    return (probs
            .select("record_id", arr.alias("probs"), F.posexplode(classes_col).alias("pos", "class"))
            .select("record_id", F.lit(v).cast("bigint").alias("version"), "class",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.get("probs", F.col("pos")).alias("probability")))


def _first_classifier(model_log: DataFrame):
    cands = []
    for kind in ("TreeClassification", "MiningModel", "NeuralNetwork"):
        try:
            cands.append(pick_model(model_log, kind))
        except LookupError:
            pass
    if not cands:
        raise LookupError("no admitted classifier")
    return min(cands, key=lambda c: c[0])


def extract_prediction(records: DataFrame, model_log: DataFrame, field_map: dict[str, str],
                       version: int | None = None) -> DataFrame:
    """record_id, version, label, prediction of any admitted PMML model."""
    v, loaded = pick_model(model_log, None, version)
    if not columns.has_column_form(loaded):
        return score_with(records.select("record_id", *FEATURES), loaded, field_map, v)
    return (columns.score_frame(records, loaded, field_map, ["record_id"])
            .select("record_id", F.lit(v).cast("bigint").alias("version"), "label", "prediction"))


def bind_features(records: DataFrame, model_log: DataFrame, field_map: dict[str, str],
                  version: int | None = None) -> DataFrame:
    """record_id, position, field, value: each model input read from its record column."""
    _, loaded = pick_model(model_log, None, version)
    x = columns.bound_inputs(loaded.info.inputs, field_map, nan_as_null=False)
    items = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("field"),
                      x[name].alias("value"))
             for i, name in enumerate(loaded.info.inputs, start=1)]
    return (records.select("record_id", F.explode(F.array(*items)).alias("b"))
            .select("record_id", "b.position", "b.field", "b.value"))


# DuckDB statement of assemble_tensor over a table or view named wine_records.
ASSEMBLE_TENSOR_SQL = """
SELECT record_id, [fixed_acidity::FLOAT, volatile_acidity::FLOAT, citric_acid::FLOAT,
       residual_sugar::FLOAT, chlorides::FLOAT, free_sulfur_dioxide::FLOAT,
       total_sulfur_dioxide::FLOAT, density::FLOAT, pH::FLOAT, sulphates::FLOAT,
       alcohol::FLOAT] AS tensor
FROM wine_records
"""


def assemble_tensor(records: DataFrame) -> DataFrame:
    """record_id and the 11 features as a float32 vector, in field order."""
    return records.select("record_id", F.array(*[F.col(c).cast("float") for c in FEATURES])
                          .alias("tensor"))


# DuckDB statement of argmax_class over a table or view named embeddings.
ARGMAX_CLASS_SQL = """
SELECT vec_id,
       CASE WHEN m IS NULL THEN NULL ELSE (list_position(embedding, m) - 1)::DOUBLE END AS class
FROM (SELECT vec_id, embedding,
             list_max(list_filter(embedding, lambda x: x IS NOT NULL AND NOT isnan(x))) AS m
      FROM embeddings)
"""


def argmax_class(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Zero-based index of each vector's largest element as a double.

    NaN and null elements never win and the first of equal maxima wins; an
    empty, null or all-missing vector gives null. Built-in array functions only.
    """
    v = F.col(vec_col)
    clean = F.filter(v, lambda e: e.isNotNull() & ~F.isnan(e))
    top = F.array_max(clean)
    pos = F.array_position(v, top)
    cls = F.when(top.isNull(), F.lit(None)).otherwise((pos - 1).cast("double"))
    return vectors.select(F.col(id_col).alias(id_col), cls.alias("class"))


# --- many versions ----------------------------------------------------------

@functools.lru_cache(maxsize=256)
def _load(version: int, model_type: int, content: bytes):
    if model_type == 2:
        loaded = pmml.load(content)
        return loaded.family, loaded
    return "graph", graph.DenseGraph(graph.check(content))


def _score_batch(frame: pd.DataFrame, versions: np.ndarray, lookup, field_map):
    """family, label, prediction, null mask and duration for a batch of several versions.

    The duration of a row is the wall-clock time spent scoring its version's
    rows in this batch divided by their number, in milliseconds. Loading the
    model and decoding are outside the timed span.
    """
    n = len(frame)
    fam = np.full(n, None, dtype=object)
    lab = np.full(n, None, dtype=object)
    pred = np.full(n, np.nan)
    null = np.ones(n, dtype=bool)
    dur = np.zeros(n)
    for v in pd.unique(versions):
        rows = np.flatnonzero(versions == v)
        model_type, content = lookup(int(v))
        family, scorer = _load(int(v), model_type, content)
        sub = frame.iloc[rows].reset_index(drop=True)
        fam[rows] = family
        started = time.perf_counter()
        _score_rows(family, scorer, sub, rows, field_map, lab, pred, null)
        dur[rows] = (time.perf_counter() - started) * 1000.0 / len(rows)
    return fam, lab, pred, null, dur


def _score_rows(family, scorer, sub, rows, field_map, lab, pred, null):
    """Score one version's rows into the output arrays at ``rows``."""
    if family == "graph":
        out = scorer(sub[list(FEATURES)].to_numpy(dtype=np.float32))
        if out is not None:
            idx = batch.argmax_index(list(out))
            pred[rows] = idx
            null[rows] = np.isnan(idx)
        return
    s = batch.score(scorer, sub, field_map)
    lab[rows] = s.labels
    pred[rows] = s.prediction
    null[rows] = s.null


def predict(frame: pd.DataFrame, version: int, model_type: int, content: bytes, field_map: dict[str, str]) -> np.ndarray:
    """One model's predictions for a batch, NaN where it gives none."""
    _, _, pred, null, _ = _score_batch(frame, np.full(len(frame), version), lambda _: (model_type, content), field_map)
    return np.where(null, np.nan, pred)


SCORED_FIELDS = [T.StructField("family", T.StringType()), T.StructField("label", T.StringType()),
                 T.StructField("prediction", T.DoubleType()),
                 T.StructField("duration_ms", T.DoubleType())]


def score_versions(served: DataFrame, model_log: DataFrame, field_map: dict[str, str],
                   admitted: DataFrame | None = None) -> DataFrame:
    """Add family, label and prediction to rows carrying the ``version`` in force.

    Rows with a null version get nulls. The features must be columns of
    ``served``; other columns pass through unchanged.
    """
    spark = served.sparkSession
    models = (admitted if admitted is not None else admission.admitted(model_log)) \
        .select("version", "model_type", "content")
    size = models.agg(F.coalesce(F.sum(F.length("content")), F.lit(0)).alias("b")).first()["b"]
    if size <= BROADCAST_MODEL_BYTES:
        return _score_broadcast(spark, served, models, field_map)
    return _score_cogroup(served, models, field_map)


def packed_models(models: DataFrame) -> dict[int, tuple[int, bytes]]:
    """Kind and compressed content by version: every Python worker holds this table, and models are mostly text."""
    return {r["version"]: (r["model_type"], zlib.compress(r["content"], 1)) for r in models.collect()}


def _score_broadcast(spark: SparkSession, served: DataFrame, models: DataFrame, field_map):
    shared = spark.sparkContext.broadcast(packed_models(models))
    schema = T.StructType(served.schema.fields + SCORED_FIELDS)
    arrow_schema = _arrow(schema)

    def run(batches):
        table = shared.value

        def lookup(version: int) -> tuple[int, bytes]:
            model_type, content = table[version]
            return model_type, zlib.decompress(content)

        for b in batches:
            versions = b.column("version")
            has = pc.is_valid(versions).to_numpy(zero_copy_only=False)
            n = b.num_rows
            fam = np.full(n, None, dtype=object)
            lab = np.full(n, None, dtype=object)
            pred = np.full(n, np.nan)
            null = np.ones(n, dtype=bool)
            dur = np.zeros(n)
            if has.any():
                rows = np.flatnonzero(has)
                sub = b.take(pa.array(rows))
                f, lb, p, nl, du = _score_batch(
                    _frame(sub), sub.column("version").to_numpy(zero_copy_only=False), lookup,
                    field_map)
                fam[rows], lab[rows], pred[rows], null[rows], dur[rows] = f, lb, p, nl, du
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(list(fam), pa.string()), pa.array(list(lab), pa.string()),
                                   pa.array(pred, pa.float64(), mask=null),
                                   pa.array(dur, pa.float64(), mask=~has)], schema=arrow_schema)

    return served.mapInArrow(run, schema)


def cogroup_by_version(served: DataFrame, models: DataFrame, extra: list, score_group,
                       group_rows: int | None = None, stored: bool = False) -> DataFrame:
    """Score rows with their version's model without broadcasting the models.

    Each version's rows are split into salts sized from the version's row
    count, so no group holds more than ``group_rows`` rows however hot the
    version is; the version's model row (``version``, ``model_type``,
    ``content``) is copied once per salt. ``score_group(records, versions,
    table)`` returns the ``extra`` columns for the numeric columns of a group,
    where ``table`` maps versions to (model_type, content). Rows without a version are not grouped and get nulls.
    The rows are written to a table first, unless they are read from one (``stored``): they are read several
    times, and what made them may be long.
    """
    group_rows = group_rows or GROUP_ROWS
    if not stored:
        path = scratch_path(served.sparkSession, "versioned-rows")
        served.write.parquet(path)
        served = served.sparkSession.read.schema(served.schema).parquet(path)
    unserved = served.filter(F.col("version").isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    served = served.filter(F.col("version").isNotNull())
    counts = (served.groupBy("version")
              .agg(F.ceil(F.count(F.lit(1)) / F.lit(group_rows)).cast("int").alias("_salts")))
    # Only versions with more than one salt, at most one for every ``group_rows`` rows.
    hot = F.broadcast(counts.filter("_salts > 1"))
    keyed = (served.join(hot, "version", "left")
             .withColumn("_salt", F.pmod(F.xxhash64(*served.columns, F.monotonically_increasing_id()),
                                         F.coalesce(F.col("_salts"), F.lit(1))).cast("int"))
             .drop("_salts"))
    salted = (models.select("version", "model_type", "content").join(counts, "version")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
              .drop("_salts"))
    schema = T.StructType(served.schema.fields + list(extra))
    names = served.columns

    arrow_schema = _arrow(schema)

    def run(recs: pa.Table, mods: pa.Table) -> pa.Table:
        if recs.num_rows == 0:
            return arrow_schema.empty_table()
        recs = recs.select(names)
        table = {m["version"]: (m["model_type"], m["content"]) for m in mods.to_pylist()}
        extra_columns = score_group(_frame(recs), recs.column("version").to_numpy(), table)
        return pa.Table.from_arrays([*recs.columns, *extra_columns], schema=arrow_schema)

    # A number of partitions that stays: few rows may need many models, whose work their size does not show.
    partitions = int(served.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed, salted = (side.repartition(partitions, "version", "_salt") for side in (keyed, salted))
    return (keyed.groupBy("version", "_salt")
            .cogroup(salted.groupBy("version", "_salt"))
            .applyInArrow(run, schema).unionByName(unserved))


def _score_cogroup(served: DataFrame, models: DataFrame, field_map):
    def score_group(recs: pd.DataFrame, versions: np.ndarray, table: dict) -> list[pa.Array]:
        fam, lab, pred, null, dur = _score_batch(recs, versions, table.__getitem__, field_map)
        return [pa.array(list(fam), pa.string()), pa.array(list(lab), pa.string()),
                pa.array(pred, pa.float64(), mask=null), pa.array(dur, pa.float64())]

    return cogroup_by_version(served, models, SCORED_FIELDS, score_group)


def score_mixed_models(records: DataFrame, model_log: DataFrame, field_map: dict[str, str],
                       strategy: str = "keyed") -> DataFrame:
    """record_id, data_type, version, family, label, prediction for served records."""
    adm = admission.admitted(model_log)
    iv = asof.intervals(adm)
    served = asof.join_intervals(records.select("record_id", "data_type", "ts", *FEATURES),
                                 iv, strategy=strategy)
    scored = score_versions(served, model_log, field_map, adm)
    return scored.select("record_id", "data_type", "version", "family", "label", "prediction")
