"""Frozen graphs, saved bundles and user-written model kinds, on inputs built here."""

import datetime as dt

import numpy as np
import pytest

from sommelier.functions import graph, protobuf
from sommelier.operators import bundles, kinds
from sommelier.tables import FEATURES


def dense_graph(w1, b1, w2, b2) -> bytes:
    """A made-up two-layer graph: relu(x @ w1 + b1) @ w2 + b2, then a sigmoid."""
    g = protobuf.GraphDef()

    def node(name, op, inputs=(), value=None):
        n = g.node.add(name=name, op=op)
        n.input.extend(inputs)
        if value is not None:
            t = n.attr["value"].tensor
            t.dtype = 1
            for d in value.shape:
                t.tensor_shape.dim.add(size=d)
            t.tensor_content = value.astype("<f4").tobytes()

    node("dense_1_input", "Placeholder")
    node("w1", "Const", value=w1)
    node("b1", "Const", value=b1)
    node("dense_1/MatMul", "MatMul", ["dense_1_input", "w1"])
    node("dense_1/BiasAdd", "BiasAdd", ["dense_1/MatMul", "b1"])
    node("dense_1/Relu", "Relu", ["dense_1/BiasAdd"])
    node("w2", "Const", value=w2)
    node("b2", "Const", value=b2)
    node("dense_3/MatMul", "MatMul", ["dense_1/Relu:0", "w2"])
    node("dense_3/BiasAdd", "BiasAdd", ["dense_3/MatMul", "b2"])
    node("dense_3/Sigmoid", "Sigmoid", ["dense_3/BiasAdd"])
    return g.SerializeToString()


def test_dense_graph_matches_numpy():
    rng = np.random.default_rng(7)
    w1, b1 = rng.normal(size=(11, 4)).astype(np.float32), rng.normal(size=4).astype(np.float32)
    w2, b2 = rng.normal(size=(4, 3)).astype(np.float32), rng.normal(size=3).astype(np.float32)
    model = graph.DenseGraph(graph.check(dense_graph(w1, b1, w2, b2)))
    x = rng.normal(size=(5, 11)).astype(np.float32)
    want = 1 / (1 + np.exp(-(np.maximum(x @ w1 + b1, 0) @ w2 + b2)))
    assert np.allclose(model(x), want, atol=1e-6)


def test_graph_admission_needs_both_nodes():
    g = protobuf.GraphDef()
    g.node.add(name="dense_1_input", op="Placeholder")
    with pytest.raises(graph.GraphError):
        graph.check(g.SerializeToString())
    with pytest.raises(graph.GraphError):
        graph.check(b"")


def saved_bundle() -> bytes:
    """A small bundle with one meta-graph tagged 'serve' and one signature of an image classifier."""
    m = protobuf.SavedModel(saved_model_schema_version=1)
    mg = m.meta_graphs.add()
    mg.meta_info_def.tags.append("serve")
    sig = mg.signature_def["serving_default"]
    sig.inputs["inputs"].name = "image_tensor:0"
    sig.inputs["inputs"].dtype = 4
    for d in (-1, -1, -1, 3):
        sig.inputs["inputs"].tensor_shape.dim.add(size=d)
    for alias, dims in (("detection_classes", (-1, 100)), ("num_detections", (-1,))):
        sig.outputs[alias].name = f"{alias}:0"
        sig.outputs[alias].dtype = 1
        for d in dims:
            sig.outputs[alias].tensor_shape.dim.add(size=d)
    return m.SerializeToString()


def test_bundle_tags_and_signatures(spark):
    log = spark.createDataFrame(
        [(1, "wine", dt.datetime(2026, 3, 1), "b", "", 1, None, "/srv/b1"),
         (2, "wine", dt.datetime(2026, 3, 2), "b", "", 1, None, "/srv/empty")],
        "version long, data_type string, ts timestamp, name string, description string, "
        "model_type int, content binary, location string")
    files = spark.createDataFrame(
        [("file:/srv/b1/saved_model.pb", dt.datetime(2026, 3, 1), 1, saved_bundle()),
         ("file:/srv/b1/variables/variables.index", dt.datetime(2026, 3, 1), 1, b"x"),
         ("file:/srv/empty/README", dt.datetime(2026, 3, 1), 1, b"x")],
        "path string, modification_time timestamp, length long, content binary")
    tags = {(r["version"], r["tag"], r["served"], r["error"] is None)
            for r in bundles.bundle_tags(log, files).collect()}
    assert tags == {(1, "serve", True, True), (2, None, None, False)}
    sigs = {(r["direction"], r["alias"], r["tensor"], r["dtype"], tuple(r["shape"]))
            for r in bundles.bundle_signatures(log, files).filter("version = 1").collect()}
    assert sigs == {("input", "inputs", "image_tensor", "uint8", (-1, -1, -1, 3)),
                    ("output", "detection_classes", "detection_classes", "float32", (-1, 100)),
                    ("output", "num_detections", "num_detections", "float32", (-1,))}


class ConstantKind(kinds.ModelKind):
    """A made-up kind whose model bytes are one decimal number, the prediction."""

    family = "constant"

    def create(self, content):
        return float(content.decode())

    def score(self, model, frame):
        return np.full(len(frame), model), np.zeros(len(frame), dtype=bool)


def test_user_kind_serves_by_key_and_time(spark):
    cols = ", ".join(f"{f} double" for f in FEATURES)
    records = spark.createDataFrame(
        [(i, "a", dt.datetime(2026, 3, 1, 0, 0, s), *([1.0] * 11)) for i, s in
         ((1, 1), (2, 5), (3, 9))], f"record_id long, data_type string, ts timestamp, {cols}")
    log = spark.createDataFrame(
        [(10, "a", dt.datetime(2026, 3, 1, 0, 0, 2), 5, b"1.5"),
         (11, "a", dt.datetime(2026, 3, 1, 0, 0, 6), 5, b"not a number"),
         (12, "a", dt.datetime(2026, 3, 1, 0, 0, 8), 5, b"2.5")],
        "version long, data_type string, ts timestamp, model_type int, content binary")
    out = kinds.score_custom_model(records, log, {5: ConstantKind()})
    got = sorted((r["record_id"], r["version"], r["prediction"]) for r in out.collect())
    assert got == [(2, 10, 1.5), (3, 12, 2.5)]


def test_mixed_scoring_serves_an_admitted_graph(spark):
    from sommelier.operators import scoring
    rng = np.random.default_rng(3)
    w1, b1 = rng.normal(size=(11, 4)).astype(np.float32), rng.normal(size=4).astype(np.float32)
    w2, b2 = rng.normal(size=(4, 3)).astype(np.float32), rng.normal(size=3).astype(np.float32)
    content = dense_graph(w1, b1, w2, b2)
    cols = ", ".join(f"{f} double" for f in FEATURES)
    feats = rng.normal(size=(6, 11))
    records = spark.createDataFrame(
        [(i, "g", dt.datetime(2026, 3, 1, 1), *map(float, feats[i])) for i in range(6)],
        f"record_id long, data_type string, ts timestamp, {cols}")
    log = spark.createDataFrame(
        [(1, "g", dt.datetime(2026, 3, 1), "graph", "", 0, content, None)],
        "version long, data_type string, ts timestamp, name string, description string, "
        "model_type int, content binary, location string")
    got = {r["record_id"]: (r["family"], r["prediction"]) for r in
           scoring.score_mixed_models(records, log, {}).collect()}
    x = feats.astype(np.float32)
    want = np.argmax(1 / (1 + np.exp(-(np.maximum(x @ w1 + b1, 0) @ w2 + b2))), axis=1)
    assert got == {i: ("graph", float(want[i])) for i in range(6)}


def first_signature_output(saved_model, tag):
    """A made-up opener: predicts the number of outputs of the served signature."""
    sig = saved_model.meta_graphs[0].signature_def["serving_default"]
    count = float(len(sig.outputs))
    return lambda frame: np.full(len(frame), count)


def test_score_bundle_opens_under_first_tag(spark):
    cols = ", ".join(f"{f} double" for f in FEATURES)
    records = spark.createDataFrame(
        [(1, "w", dt.datetime(2026, 3, 1, 1), *([1.0] * 11)),
         (2, "w", dt.datetime(2026, 2, 1), *([1.0] * 11))],
        f"record_id long, data_type string, ts timestamp, {cols}")
    log = spark.createDataFrame(
        [(7, "w", dt.datetime(2026, 3, 1), "b", "", 1, None, "/srv/b1")],
        "version long, data_type string, ts timestamp, name string, description string, "
        "model_type int, content binary, location string")
    files = spark.createDataFrame(
        [("file:/srv/b1/saved_model.pb", dt.datetime(2026, 3, 1), 1, saved_bundle())],
        "path string, modification_time timestamp, length long, content binary")
    got = [(r["record_id"], r["version"], r["family"], r["prediction"]) for r in
           bundles.score_bundle(records, log, files, first_signature_output).collect()]
    assert got == [(1, 7, "bundle", 2.0)]
    assert bundles.score_bundle(records, log, files).count() == 0


def test_bundles_of_the_tables_serve_their_dense_graphs(spark, data_dir):
    from sommelier.plans import on_tables
    folder = f"{data_dir}/sf0.01"
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{folder}/bundle_files.parquet").collect()
             if r.path.endswith("/saved_model.pb")}
    places = {r.version: r.location for r in spark.read.parquet(f"{folder}/tensor_models.parquet").collect()}
    records = {r.record_id: r for r in spark.read.parquet(f"{folder}/wine_records.parquet").collect()}
    rows = on_tables.score_bundle(spark, folder).collect()
    assert len({r.version for r in rows if r.prediction is not None}) > 1
    for r in rows[::max(1, len(rows) // 50)]:
        served = protobuf.saved_model(files[f"file:{places[r.version].rstrip('/')}/saved_model.pb"]).meta_graphs[0]
        nodes = {n.name: n for n in served.graph_def.node}

        def constant(name):
            node = nodes[name.split(":")[0]]
            return graph._const(node) if node.op == "Const" else constant(node.input[0])

        x = np.array([[records[r.record_id][f] for f in FEATURES]], dtype=np.float32)
        for layer in ("dense_1", "dense_2", "dense_3"):
            product, bias = nodes[f"{layer}/MatMul"], nodes[f"{layer}/BiasAdd"]
            x = x @ constant(product.input[1]) + constant(bias.input[1])
            active = {n.op for n in nodes.values() if n.name.startswith(f"{layer}/")}
            x = np.maximum(x, 0) if "Relu" in active else np.tanh(x) if "Tanh" in active else (
                1 / (1 + np.exp(-x)) if "Sigmoid" in active else x)
        assert r.prediction == (None if np.isnan(x).all() else float(np.argmax(x)))


def test_user_kinds_without_broadcast_give_the_same_rows(spark, monkeypatch):
    cols = ", ".join(f"{f} double" for f in FEATURES)
    records = spark.createDataFrame(
        [(i, "a", dt.datetime(2026, 3, 1, 0, 0, s), *([1.0] * 11)) for i, s in
         ((1, 1), (2, 5), (3, 9), (4, 9))], f"record_id long, data_type string, ts timestamp, {cols}")
    log = spark.createDataFrame(
        [(10, "a", dt.datetime(2026, 3, 1, 0, 0, 2), 5, b"1.5"),
         (12, "a", dt.datetime(2026, 3, 1, 0, 0, 8), 5, b"2.5")],
        "version long, data_type string, ts timestamp, model_type int, content binary")
    want = sorted((r["record_id"], r["version"], r["prediction"]) for r in
                  kinds.score_custom_model(records, log, {5: ConstantKind()}).collect())
    monkeypatch.setattr(kinds, "BROADCAST_MODEL_BYTES", 0)
    got = sorted((r["record_id"], r["version"], r["prediction"]) for r in
                 kinds.score_custom_model(records, log, {5: ConstantKind()}).collect())
    assert got == want == [(2, 10, 1.5), (3, 12, 2.5), (4, 12, 2.5)]


def test_graph_outputs_without_broadcast_match(spark, monkeypatch):
    rng = np.random.default_rng(9)
    w1, b1 = rng.normal(size=(11, 4)).astype(np.float32), rng.normal(size=4).astype(np.float32)
    w2, b2 = rng.normal(size=(4, 3)).astype(np.float32), rng.normal(size=3).astype(np.float32)
    cols = ", ".join(f"{f} double" for f in FEATURES)
    feats = rng.normal(size=(5, 11))
    records = spark.createDataFrame(
        [(i, "g", dt.datetime(2026, 3, 1, 1), *map(float, feats[i])) for i in range(5)],
        f"record_id long, data_type string, ts timestamp, {cols}")
    log = spark.createDataFrame(
        [(1, "g", dt.datetime(2026, 3, 1), "graph", "", 0, dense_graph(w1, b1, w2, b2), None)],
        "version long, data_type string, ts timestamp, name string, description string, "
        "model_type int, content binary, location string")
    want = sorted((r["record_id"], r["class"], tuple(r["outputs"])) for r in
                  kinds.score_tensor_graph(records, log).collect())
    monkeypatch.setattr(kinds, "BROADCAST_MODEL_BYTES", 0)
    got = sorted((r["record_id"], r["class"], tuple(r["outputs"])) for r in
                 kinds.score_tensor_graph(records, log).collect())
    assert got == want and len(got) == 5
