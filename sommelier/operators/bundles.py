"""Saved model bundles named by model locations: their tags and signatures.

Each model update given by location is resolved to the bundle's model file
(``admission.resolve_locations``, a join with the file listing). The file is
read as a ``SavedModel``: the tags of every meta-graph (the first meta-graph
is the one served) and, for the served meta-graph, every signature input and
output with its alias, tensor name, dtype and shape. Files that are not a
``SavedModel`` give one row with the parse error, so nothing is dropped
silently.
"""

from __future__ import annotations

import pandas as pd
from google.protobuf.message import DecodeError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions import batch, graph, protobuf
from ..tables import FEATURES
from . import admission

# TensorFlow DataType codes and their names (public enum of tensorflow/core/framework/types.proto).
DTYPES = {1: "float32", 2: "float64", 3: "int32", 4: "uint8", 5: "int16", 6: "int8", 7: "string",
          8: "complex64", 9: "int64", 10: "bool", 14: "bfloat16", 17: "uint16", 18: "complex128",
          19: "float16", 22: "uint32", 23: "uint64"}

SIGNATURE = "serving_default"

TAG_ROWS = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("meta_graph", T.IntegerType()), T.StructField("position", T.IntegerType()),
        T.StructField("tag", T.StringType())])))])

SIGNATURE_ROWS = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("signatures", T.ArrayType(T.StructType([
        T.StructField("signature", T.StringType()), T.StructField("direction", T.StringType()),
        T.StructField("alias", T.StringType()), T.StructField("tensor", T.StringType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("shape", T.ArrayType(T.LongType()))])))])


def _parse(content):
    if content is None:
        return None, "no model file in the location's folder"
    try:
        return protobuf.saved_model(bytes(content)), None
    except (DecodeError, ValueError, RuntimeError) as exc:
        return None, f"not a saved model: {exc}"


def tags_of(content) -> tuple[str | None, list[dict]]:
    model, error = _parse(content)
    if model is None:
        return error, []
    rows = [{"meta_graph": g, "position": p, "tag": tag}
            for g, mg in enumerate(model.meta_graphs, start=1)
            for p, tag in enumerate(mg.meta_info_def.tags, start=1)]
    return (None if rows else "no meta-graph tags"), rows


def signatures_of(content) -> tuple[str | None, list[dict]]:
    model, error = _parse(content)
    if model is None:
        return error, []
    if not model.meta_graphs:
        return "no meta-graphs", []
    rows = []
    served = model.meta_graphs[0]
    for name in sorted(served.signature_def):
        sig = served.signature_def[name]
        for direction, infos in (("input", sig.inputs), ("output", sig.outputs)):
            for alias in sorted(infos):
                info = infos[alias]
                dims = [d.size for d in info.tensor_shape.dim]
                rows.append({"signature": name, "direction": direction, "alias": alias,
                             "tensor": info.name.split(":", 1)[0],
                             "dtype": DTYPES.get(info.dtype, str(info.dtype)), "shape": dims})
    return None, rows


@pandas_udf(TAG_ROWS)
def _tags_udf(content: pd.Series) -> pd.DataFrame:
    out = [tags_of(c) for c in content]
    return pd.DataFrame({"error": [e for e, _ in out], "tags": [r for _, r in out]})


@pandas_udf(SIGNATURE_ROWS)
def _signatures_udf(content: pd.Series) -> pd.DataFrame:
    out = [signatures_of(c) for c in content]
    return pd.DataFrame({"error": [e for e, _ in out], "signatures": [r for _, r in out]})


def bundle_tags(model_log: DataFrame, model_files: DataFrame) -> DataFrame:
    """version, location, path, meta_graph, position, tag, served, error per bundle tag."""
    resolved = admission.resolve_locations(
        model_log.filter(F.col("model_type") == 1), model_files)
    parsed = resolved.withColumn("_p", _tags_udf("content"))
    return (parsed.select("version", "location", "path", F.col("_p.error").alias("error"),
                          F.explode_outer("_p.tags").alias("t"))
            .select("version", "location", "path", F.col("t.meta_graph").alias("meta_graph"),
                    F.col("t.position").alias("position"), F.col("t.tag").alias("tag"),
                    (F.col("t.meta_graph") == 1).alias("served"), "error"))


def bundle_signatures(model_log: DataFrame, model_files: DataFrame) -> DataFrame:
    """One row per signature input or output of each bundle's served meta-graph."""
    resolved = admission.resolve_locations(
        model_log.filter(F.col("model_type") == 1), model_files)
    parsed = resolved.withColumn("_p", _signatures_udf("content"))
    return (parsed.select("version", "location", "path", F.col("_p.error").alias("error"),
                          F.explode_outer("_p.signatures").alias("s"))
            .select("version", "location", "path", "s.signature", "s.direction", "s.alias",
                    "s.tensor", "s.dtype", "s.shape", "error"))


class BundleKind:
    """Saved bundles opened under their first tag by ``open_bundle``.

    ``open_bundle(saved_model, tag)`` receives the parsed ``SavedModel`` and the
    tag of its first meta-graph and returns a scorer: a function from a pandas
    batch of records to predictions (null where the scorer gives NaN). It raises
    to reject a bundle.
    """

    family = "bundle"

    def __init__(self, open_bundle):
        self.open_bundle = open_bundle

    def create(self, content: bytes):
        model = protobuf.saved_model(content)
        if not model.meta_graphs or not model.meta_graphs[0].meta_info_def.tags:
            raise ValueError("bundle has no tagged meta-graph")
        return self.open_bundle(model, model.meta_graphs[0].meta_info_def.tags[0])

    def restore(self, content: bytes):
        return self.create(content)

    def score(self, model, frame):
        import numpy as np
        pred = np.asarray(model(frame), dtype=float)
        return pred, np.isnan(pred)

    def cleanup(self, model) -> None:
        close = getattr(model, "close", None)
        if close is not None:
            close()


def open_dense(saved_model, tag):
    """The default opener: dense graphs with constant weights, fed and read as their signature says.

    The record tensor goes to the single input of ``serving_default``. The
    prediction is the index of the largest element of its output ``scores``, or
    of its only output. Bundles of another form are rejected.
    """
    served = saved_model.meta_graphs[0]
    if SIGNATURE not in served.signature_def:
        raise ValueError(f"no signature {SIGNATURE!r} under tag {tag!r}")
    inputs, outputs = served.signature_def[SIGNATURE].inputs, served.signature_def[SIGNATURE].outputs
    output = "scores" if "scores" in outputs else next(iter(outputs), None)
    if len(inputs) != 1 or output is None or (output != "scores" and len(outputs) != 1):
        raise ValueError(f"signature {SIGNATURE!r} does not name one input and one output of scores")
    feed, fetch = (info.name.split(":", 1)[0] for info in (*inputs.values(), outputs[output]))
    missing = {feed, fetch} - {n.name for n in served.graph_def.node}
    if missing:
        raise ValueError(f"graph does not define {sorted(missing)}")
    model = graph.DenseGraph(served.graph_def.node, feed, fetch)

    def score(frame: pd.DataFrame):
        out = model(frame[list(FEATURES)].to_numpy(dtype="float32"))
        return batch.argmax_index([None] * len(frame) if out is None else list(out))

    return score


def score_bundle(records: DataFrame, model_log: DataFrame, model_files: DataFrame,
                 open_bundle=open_dense, strategy: str = "keyed") -> DataFrame:
    """Serve records with saved bundles, each opened by ``open_bundle`` under its first tag.

    Bundle updates (kind 1) are resolved to their model file; a bundle serves
    when its file is a ``SavedModel`` with a tagged meta-graph and the opener
    accepts it. Records are paired with the servable bundle in force for their
    key by the as-of join. Output: record_id, data_type, version, family,
    prediction, duration_ms for every served record.
    """
    from . import asof, kinds
    updates = admission.distinct_versions(
        model_log.filter(F.col("model_type") == 1).select("version", "data_type", "ts",
                                                         "model_type", "location"))
    resolved = admission.resolve_locations(updates, model_files).select("version", "content")
    models = updates.join(resolved, "version").filter(F.col("content").isNotNull())
    kind = {1: BundleKind(open_bundle)}
    servable = kinds.admit_with(models.select("version", "data_type", "ts", "model_type", "content"),
                                kind).filter("valid")
    served = asof.join_intervals(records.select("record_id", "data_type", "ts", *FEATURES),
                                 asof.intervals(servable), strategy=strategy)
    return (kinds.score_with_kinds(served, servable, kind)
            .select("record_id", "data_type", "version", "family", "prediction", "duration_ms"))
