"""Frozen TensorFlow graphs: admission and dense feed-forward scoring.

A frozen graph is a serialized ``GraphDef``. Serving feeds the record tensor to
the node ``dense_1_input`` and fetches ``dense_3/Sigmoid``. Without a TensorFlow
runtime, graphs made of constant weights, ``MatMul``, ``BiasAdd``/``Add`` and
element-wise activations are evaluated with NumPy in float32; other graphs are
admitted when they define both nodes but score to null.
"""

from __future__ import annotations

import numpy as np
from google.protobuf.message import DecodeError

from .protobuf import graph_nodes

FEED = "dense_1_input"
FETCH = "dense_3/Sigmoid"


class GraphError(ValueError):
    """A graph that cannot be admitted, with the reason as message."""


def check(content: bytes | None):
    """Nodes of an admissible frozen graph, else ``GraphError``."""
    if content is None:
        raise GraphError("no inline content")
    if len(content) == 0:
        raise GraphError("empty graph")
    try:
        nodes = graph_nodes(content)
    except (DecodeError, ValueError, RuntimeError) as exc:
        raise GraphError(f"not a serialized graph: {exc}") from None
    names = {n.name for n in nodes}
    for needed in (FEED, FETCH):
        if needed not in names:
            raise GraphError(f"graph does not define node {needed!r}")
    return nodes


def _const(node) -> np.ndarray:
    t = node.attr["value"].tensor
    dims = [d.size for d in t.tensor_shape.dim]
    if t.tensor_content:
        arr = np.frombuffer(t.tensor_content, dtype="<f4").astype(np.float32)
    else:
        arr = np.asarray(t.float_val, dtype=np.float32)
        if dims and arr.size == 1:
            arr = np.full(int(np.prod(dims)), arr[0], dtype=np.float32)
    return arr.reshape(dims) if dims else arr


_UNARY = {
    "Sigmoid": lambda a: (1.0 / (1.0 + np.exp(-a))).astype(np.float32),
    "Relu": lambda a: np.maximum(a, np.float32(0)),
    "Tanh": np.tanh,
    "Identity": lambda a: a,
    "Softmax": lambda a: (np.exp(a - a.max(axis=1, keepdims=True))
                          / np.exp(a - a.max(axis=1, keepdims=True)).sum(axis=1, keepdims=True)),
}


class DenseGraph:
    """A graph evaluated node by node from the fetch back to the feed."""

    def __init__(self, nodes, feed: str = FEED, fetch: str = FETCH):
        self.nodes = {n.name: n for n in nodes}
        self.feed, self.fetch = feed, fetch

    def __call__(self, tensor: np.ndarray) -> np.ndarray | None:
        cache: dict[str, np.ndarray] = {self.feed: tensor.astype(np.float32)}

        def ev(name: str) -> np.ndarray:
            name = name.split(":")[0].lstrip("^")
            if name in cache:
                return cache[name]
            node = self.nodes[name]
            if node.op == "Const":
                out = _const(node)
            elif node.op == "MatMul":
                out = ev(node.input[0]) @ ev(node.input[1])
            elif node.op in ("BiasAdd", "Add", "AddV2"):
                out = ev(node.input[0]) + ev(node.input[1])
            elif node.op in _UNARY:
                out = _UNARY[node.op](ev(node.input[0]))
            else:
                raise GraphError(f"op {node.op!r} is not supported")
            cache[name] = out.astype(np.float32)
            return cache[name]

        try:
            return ev(self.fetch)
        except (GraphError, KeyError, ValueError, IndexError):
            return None
