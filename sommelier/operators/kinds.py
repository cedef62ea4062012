"""User-written model kinds: create, restore, score and cleanup hooks.

A kind serves one model-type code. ``create`` builds a live model from the
bytes of a model update and raises to reject it; ``restore`` rebuilds it from
stored bytes (a restart or another executor); ``score`` turns a pandas batch of
records into predictions; ``cleanup`` releases a model that is no longer used.
A resolver (a dict from code to kind) picks the kind of every model version,
so one job serves different kinds across keys and over time.

Kinds run on the executors inside ``mapInArrow``: each Python worker keeps a
small cache of live models, cleaning up the ones it evicts and, at the end of
each partition, all of them. The admitted models reach the executors as a
broadcast variable after a size check; above the limit, records and models
are co-grouped on (version, salt) as in ``scoring.score_versions``.
"""

from __future__ import annotations

import time
from collections import OrderedDict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions import batch, graph, pmml
from ..tables import FEATURES


class ModelKind:
    """Hooks of a model kind. Subclasses override ``create`` and ``score``."""

    family = "custom"

    def create(self, content: bytes):
        raise NotImplementedError

    def restore(self, content: bytes):
        return self.create(content)

    def score(self, model, frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """(predictions, null mask) for the rows of ``frame``."""
        raise NotImplementedError

    def cleanup(self, model) -> None:
        return None


class PmmlKind(ModelKind):
    """PMML documents of the served families, scored in NumPy batches."""

    family = "pmml"

    def __init__(self, field_map: dict[str, str]):
        self.field_map = dict(field_map)

    def create(self, content: bytes):
        return pmml.load(content)

    def score(self, model, frame):
        s = batch.score(model, frame, self.field_map)
        return s.prediction, s.null


class GraphKind(ModelKind):
    """Dense frozen graphs; the prediction is the index of the largest output."""

    family = "graph"

    def create(self, content: bytes):
        return graph.DenseGraph(graph.check(content))

    def score(self, model, frame):
        out = model(frame[list(FEATURES)].to_numpy(dtype=np.float32))
        if out is None:
            return np.full(len(frame), np.nan), np.ones(len(frame), dtype=bool)
        idx = batch.argmax_index(list(out))
        return idx, np.isnan(idx)


def default_kinds(field_map: dict[str, str]) -> dict[int, ModelKind]:
    return {2: PmmlKind(field_map), 0: GraphKind()}


CHECK = T.StructType([T.StructField("valid", T.BooleanType()),
                      T.StructField("reason", T.StringType())])


def admit_with(model_log: DataFrame, kinds: dict[int, ModelKind]) -> DataFrame:
    """Distinct versions with ``valid`` and ``reason`` decided by the kinds' ``create`` hooks."""

    @pandas_udf(CHECK)
    def check(model_type: pd.Series, content: pd.Series) -> pd.DataFrame:
        rows = []
        for mt, ct in zip(model_type, content):
            kind = kinds.get(None if pd.isna(mt) else int(mt))
            if kind is None:
                rows.append((False, f"no kind serves model type {mt}"))
            elif ct is None:
                rows.append((False, "no inline content"))
            else:
                try:
                    kind.cleanup(kind.create(bytes(ct)))
                    rows.append((True, None))
                except Exception as exc:  # a failed create is a rejection
                    rows.append((False, f"{type(exc).__name__}: {exc}"))
        return pd.DataFrame(rows, columns=["valid", "reason"])

    d = model_log.dropDuplicates(["version"])
    return d.withColumn("_c", check("model_type", "content")).select("*", "_c.*").drop("_c")


class _LiveModels:
    """A bounded per-worker cache of live models that cleans up what it evicts."""

    def __init__(self, kinds, table, capacity=32):
        self.kinds, self.table, self.capacity = kinds, table, capacity
        self.live: OrderedDict[int, tuple] = OrderedDict()

    def get(self, version: int):
        if version in self.live:
            self.live.move_to_end(version)
            return self.live[version]
        model_type, content = self.table[version]
        kind = self.kinds[model_type]
        entry = (kind, kind.restore(content))
        self.live[version] = entry
        if len(self.live) > self.capacity:
            _, (old_kind, old) = self.live.popitem(last=False)
            old_kind.cleanup(old)
        return entry

    def close(self):
        for kind, model in self.live.values():
            kind.cleanup(model)
        self.live.clear()


BROADCAST_MODEL_BYTES = 64 << 20


def score_with_kinds(served: DataFrame, models: DataFrame, kinds: dict[int, ModelKind]) -> DataFrame:
    """Add ``family``, ``prediction`` and ``duration_ms`` to rows carrying a ``version``.

    ``models`` holds the admitted versions with ``model_type`` and ``content``;
    their total size is checked before they are broadcast.
    """
    size = models.agg(F.coalesce(F.sum(F.length("content")), F.lit(0)).alias("b")).first()["b"]
    extra = [T.StructField("family", T.StringType()), T.StructField("prediction", T.DoubleType()),
             T.StructField("duration_ms", T.DoubleType())]
    if size > BROADCAST_MODEL_BYTES:
        from .scoring import cogroup_by_version

        def score_group(recs: pd.DataFrame, versions: np.ndarray, table: dict) -> list[pa.Array]:
            live = _LiveModels(kinds, table)
            try:
                fam = np.full(len(recs), None, dtype=object)
                pred, null, dur = np.full(len(recs), np.nan), np.ones(len(recs), dtype=bool), np.zeros(len(recs))
                for v in pd.unique(versions):
                    rows = np.flatnonzero(versions == v)
                    kind, model = live.get(int(v))
                    frame = recs.iloc[rows][list(FEATURES)].astype(float).reset_index(drop=True)
                    started = time.perf_counter()
                    p, nl = kind.score(model, frame)
                    per = (time.perf_counter() - started) * 1000.0 / len(rows)
                    fam[rows], pred[rows], null[rows], dur[rows] = kind.family, p, nl, per
                return [pa.array(list(fam), pa.string()), pa.array(pred, pa.float64(), mask=null),
                        pa.array(dur, pa.float64())]
            finally:
                live.close()

        return cogroup_by_version(served, models, extra, score_group)
    table = {r["version"]: (r["model_type"], bytes(r["content"]))
             for r in models.select("version", "model_type", "content").collect()}
    shared = served.sparkSession.sparkContext.broadcast(table)
    schema = T.StructType(served.schema.fields + extra)
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(schema)
    from .scoring import _frame

    def run(batches):
        live = _LiveModels(kinds, shared.value)
        try:
            for b in batches:
                n = b.num_rows
                versions = b.column("version").to_pylist()
                fam = np.full(n, None, dtype=object)
                pred = np.full(n, np.nan)
                null = np.ones(n, dtype=bool)
                dur = np.zeros(n)
                frame = _frame(b)
                groups: dict[int, list[int]] = {}
                for i, v in enumerate(versions):
                    if v is not None:
                        groups.setdefault(v, []).append(i)
                for v, idx in groups.items():
                    rows = np.asarray(idx)
                    kind, model = live.get(v)
                    started = time.perf_counter()
                    p, nl = kind.score(model, frame.iloc[rows].reset_index(drop=True))
                    dur[rows] = (time.perf_counter() - started) * 1000.0 / len(rows)
                    fam[rows], pred[rows], null[rows] = kind.family, p, nl
                has = np.array([v is not None for v in versions], dtype=bool)
                yield pa.RecordBatch.from_arrays(
                    list(b.columns) + [pa.array(list(fam), pa.string()),
                                       pa.array(pred, pa.float64(), mask=null),
                                       pa.array(dur, pa.float64(), mask=~has)], schema=arrow_schema)
        finally:
            live.close()

    return served.mapInArrow(run, schema)


def score_custom_model(records: DataFrame, model_log: DataFrame, kinds: dict[int, ModelKind],
                       strategy: str = "keyed") -> DataFrame:
    """Serve records with models whose kinds are user-written hooks.

    Admission is each kind's ``create``; records are paired with the admitted
    version in force for their key by the as-of join and scored by that
    version's kind. Output: record_id, data_type, version, family, prediction,
    duration_ms for every served record.
    """
    from . import asof
    adm = admit_with(model_log.select("version", "data_type", "ts", "model_type", "content"),
                     kinds).filter("valid")
    served = asof.join_intervals(records.select("record_id", "data_type", "ts", *FEATURES),
                                 asof.intervals(adm), strategy=strategy)
    return (score_with_kinds(served, adm, kinds)
            .select("record_id", "data_type", "version", "family", "prediction", "duration_ms"))


def score_tensor_graph(records: DataFrame, model_log: DataFrame) -> DataFrame:
    """Records served by an admitted frozen graph: the graph's output vector and its argmax.

    The record tensor (11 features as float32) is fed to ``dense_1_input`` and
    ``dense_3/Sigmoid`` is fetched. Records whose model in force is of another
    kind give no row.
    """
    from . import admission, asof
    adm = admission.admitted(model_log)
    served = asof.join_intervals(records.select("record_id", "data_type", "ts", *FEATURES),
                                 asof.intervals(adm))
    graphs = adm.filter(F.col("model_type") == 0).select("version", "content")
    on_graph = served.join(graphs.select("version"), "version", "left_semi")
    table_size = graphs.agg(F.coalesce(F.sum(F.length("content")), F.lit(0))).first()[0]
    if table_size > BROADCAST_MODEL_BYTES:
        return _graphs_cogrouped(on_graph, graphs)
    table = {r["version"]: bytes(r["content"]) for r in graphs.collect()}
    shared = records.sparkSession.sparkContext.broadcast(table)
    schema = T.StructType([T.StructField("record_id", T.LongType()),
                           T.StructField("version", T.LongType()),
                           T.StructField("outputs", T.ArrayType(T.FloatType())),
                           T.StructField("class", T.DoubleType())])

    def run(batches):
        cache = {}
        from .scoring import _frame
        for b in batches:
            vers = b.column("version").to_pylist()
            tensor = _frame(b)[list(FEATURES)].to_numpy(dtype=np.float32)
            outs: list = [None] * b.num_rows
            for v in set(vers):
                if v not in cache:
                    cache[v] = graph.DenseGraph(graph.check(shared.value[v]))
                rows = [i for i, x in enumerate(vers) if x == v]
                out = cache[v](tensor[rows])
                if out is not None:
                    for i, o in zip(rows, out):
                        outs[i] = [float(x) for x in np.ravel(o)]
            cls = batch.argmax_index(outs)
            yield pa.RecordBatch.from_arrays(
                [b.column("record_id"), b.column("version"),
                 pa.array(outs, pa.list_(pa.float32())),
                 pa.array(cls, pa.float64(), mask=np.isnan(cls))],
                names=["record_id", "version", "outputs", "class"])

    return on_graph.select("record_id", "version", *FEATURES).mapInArrow(run, schema)


def _graph_outputs(scorer, tensor: np.ndarray) -> list:
    out = scorer(tensor)
    if out is None:
        return [None] * len(tensor)
    return [[float(x) for x in np.ravel(o)] for o in out]


def _graphs_cogrouped(on_graph: DataFrame, graphs: DataFrame) -> DataFrame:
    """The graph outputs with records and graphs co-grouped on (version, salt)."""
    from .scoring import cogroup_by_version
    extra = [T.StructField("outputs", T.ArrayType(T.FloatType())),
             T.StructField("class", T.DoubleType())]

    def score_group(recs: pd.DataFrame, versions: np.ndarray, table: dict) -> list[pa.Array]:
        outs: list = [None] * len(recs)
        for v in pd.unique(versions):
            rows = np.flatnonzero(versions == v)
            scorer = graph.DenseGraph(graph.check(table[int(v)][1]))
            tensor = recs.iloc[rows][list(FEATURES)].to_numpy(dtype=np.float32)
            for i, o in zip(rows, _graph_outputs(scorer, tensor)):
                outs[i] = o
        classes = batch.argmax_index(outs)
        return [pa.array(outs, pa.list_(pa.float32())), pa.array(classes, pa.float64(), mask=np.isnan(classes))]

    models = graphs.withColumn("model_type", F.lit(0))
    served = on_graph.select("record_id", "version", *FEATURES)
    return (cogroup_by_version(served, models, extra, score_group)
            .select("record_id", "version", "outputs", "class"))
