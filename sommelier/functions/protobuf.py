"""Protobuf messages of the two topics, built from descriptors in code.

The record topic carries ``WineRecord`` values and the model topic
``ModelDescriptor`` values, both proto3. Parsing and serialising use the
``protobuf`` runtime, so wire rules (unknown fields skipped, the last of a
repeated field wins, any field order, open enums) are the runtime's. The
functions here work on whole Arrow batches and are called from ``mapInArrow``;
nothing here touches Spark.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError

from ..tables import FEATURES

_F = descriptor_pb2.FieldDescriptorProto


def _build_pool():
    fd = descriptor_pb2.FileDescriptorProto(name="sommelier_wire.proto", package="sommelier",
                                            syntax="proto3")
    rec = fd.message_type.add(name="WineRecord")
    for i, name in enumerate(FEATURES, start=1):
        rec.field.add(name=name.lower(), number=i, type=_F.TYPE_DOUBLE, label=_F.LABEL_OPTIONAL)
    rec.field.add(name="dataType", number=12, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)

    enum = fd.enum_type.add(name="ModelType")
    for name, number in (("TENSORFLOW", 0), ("TENSORFLOWSAVED", 1), ("PMML", 2)):
        enum.value.add(name=name, number=number)

    md = fd.message_type.add(name="ModelDescriptor")
    md.oneof_decl.add(name="MessageContent")
    md.field.add(name="name", number=1, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    md.field.add(name="description", number=2, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    md.field.add(name="dataType", number=3, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    md.field.add(name="modeltype", number=4, type=_F.TYPE_ENUM, label=_F.LABEL_OPTIONAL,
                 type_name=".sommelier.ModelType")
    md.field.add(name="data", number=5, type=_F.TYPE_BYTES, label=_F.LABEL_OPTIONAL, oneof_index=0)
    md.field.add(name="location", number=6, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL,
                 oneof_index=0)

    # The parts of a TensorFlow GraphDef that admission and the dense-graph
    # scorer read: node name, op, inputs and attributes.
    tensor = fd.message_type.add(name="TensorProto")
    tensor.field.add(name="dtype", number=1, type=_F.TYPE_INT32, label=_F.LABEL_OPTIONAL)
    tensor.field.add(name="tensor_shape", number=2, type=_F.TYPE_MESSAGE, label=_F.LABEL_OPTIONAL,
                     type_name=".sommelier.TensorShape")
    tensor.field.add(name="tensor_content", number=4, type=_F.TYPE_BYTES, label=_F.LABEL_OPTIONAL)
    tensor.field.add(name="float_val", number=5, type=_F.TYPE_FLOAT, label=_F.LABEL_REPEATED)
    shape = fd.message_type.add(name="TensorShape")
    dim = shape.nested_type.add(name="Dim")
    dim.field.add(name="size", number=1, type=_F.TYPE_INT64, label=_F.LABEL_OPTIONAL)
    shape.field.add(name="dim", number=2, type=_F.TYPE_MESSAGE, label=_F.LABEL_REPEATED,
                    type_name=".sommelier.TensorShape.Dim")
    attr = fd.message_type.add(name="AttrValue")
    attr.field.add(name="s", number=2, type=_F.TYPE_BYTES, label=_F.LABEL_OPTIONAL)
    attr.field.add(name="type", number=6, type=_F.TYPE_INT32, label=_F.LABEL_OPTIONAL)
    attr.field.add(name="tensor", number=8, type=_F.TYPE_MESSAGE, label=_F.LABEL_OPTIONAL,
                   type_name=".sommelier.TensorProto")
    node = fd.message_type.add(name="NodeDef")
    entry = node.nested_type.add(name="AttrEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=_F.TYPE_MESSAGE, label=_F.LABEL_OPTIONAL,
                    type_name=".sommelier.AttrValue")
    node.field.add(name="name", number=1, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    node.field.add(name="op", number=2, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    node.field.add(name="input", number=3, type=_F.TYPE_STRING, label=_F.LABEL_REPEATED)
    node.field.add(name="attr", number=5, type=_F.TYPE_MESSAGE, label=_F.LABEL_REPEATED,
                   type_name=".sommelier.NodeDef.AttrEntry")
    graph = fd.message_type.add(name="GraphDef")
    graph.field.add(name="node", number=1, type=_F.TYPE_MESSAGE, label=_F.LABEL_REPEATED,
                    type_name=".sommelier.NodeDef")

    # The parts of a SavedModel that are listed and scored: meta-graph tags, the
    # graph and, per signature, the inputs and outputs as (tensor name, dtype, shape).
    tinfo = fd.message_type.add(name="TensorInfo")
    tinfo.field.add(name="name", number=1, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    tinfo.field.add(name="dtype", number=2, type=_F.TYPE_INT32, label=_F.LABEL_OPTIONAL)
    tinfo.field.add(name="tensor_shape", number=3, type=_F.TYPE_MESSAGE, label=_F.LABEL_OPTIONAL,
                    type_name=".sommelier.TensorShape")
    sig = fd.message_type.add(name="SignatureDef")
    for number, name in ((1, "inputs"), (2, "outputs")):
        e = sig.nested_type.add(name=f"{name.capitalize()}Entry")
        e.options.map_entry = True
        e.field.add(name="key", number=1, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
        e.field.add(name="value", number=2, type=_F.TYPE_MESSAGE, label=_F.LABEL_OPTIONAL,
                    type_name=".sommelier.TensorInfo")
        sig.field.add(name=name, number=number, type=_F.TYPE_MESSAGE, label=_F.LABEL_REPEATED,
                      type_name=f".sommelier.SignatureDef.{name.capitalize()}Entry")
    sig.field.add(name="method_name", number=3, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    info = fd.message_type.add(name="MetaInfoDef")
    info.field.add(name="tags", number=4, type=_F.TYPE_STRING, label=_F.LABEL_REPEATED)
    meta = fd.message_type.add(name="MetaGraphDef")
    se = meta.nested_type.add(name="SignatureDefEntry")
    se.options.map_entry = True
    se.field.add(name="key", number=1, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    se.field.add(name="value", number=2, type=_F.TYPE_MESSAGE, label=_F.LABEL_OPTIONAL,
                 type_name=".sommelier.SignatureDef")
    meta.field.add(name="meta_info_def", number=1, type=_F.TYPE_MESSAGE, label=_F.LABEL_OPTIONAL,
                   type_name=".sommelier.MetaInfoDef")
    meta.field.add(name="signature_def", number=5, type=_F.TYPE_MESSAGE, label=_F.LABEL_REPEATED,
                   type_name=".sommelier.MetaGraphDef.SignatureDefEntry")
    meta.field.add(name="graph_def", number=2, type=_F.TYPE_MESSAGE, label=_F.LABEL_OPTIONAL,
                   type_name=".sommelier.GraphDef")
    saved = fd.message_type.add(name="SavedModel")
    saved.field.add(name="saved_model_schema_version", number=1, type=_F.TYPE_INT64,
                    label=_F.LABEL_OPTIONAL)
    saved.field.add(name="meta_graphs", number=2, type=_F.TYPE_MESSAGE, label=_F.LABEL_REPEATED,
                    type_name=".sommelier.MetaGraphDef")

    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    get = lambda n: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"sommelier.{n}"))
    return (get("WineRecord"), get("ModelDescriptor"), get("GraphDef"), get("SavedModel"))


WineRecord, ModelDescriptor, GraphDef, SavedModel = _build_pool()
_FIELDS = tuple(name.lower() for name in FEATURES)


def decode_record_values_runtime(values: pa.Array) -> dict[str, pa.Array]:
    """Parse WineRecord values one by one with the protobuf runtime.

    Values that fail to parse give ``ok`` false and nulls; a decoded NaN stays NaN.
    """
    vals = values.to_pylist()
    n = len(vals)
    ok = np.zeros(n, dtype=bool)
    keys: list = [None] * n
    feats = np.zeros((n, len(FEATURES)))
    msg = WineRecord()
    for i, v in enumerate(vals):
        if v is None:
            continue
        try:
            msg.Clear()
            msg.ParseFromString(v)
        except (DecodeError, ValueError, RuntimeError):
            continue
        ok[i] = True
        keys[i] = msg.dataType
        feats[i] = [getattr(msg, f) for f in _FIELDS]
    out = {"ok": pa.array(ok), "data_type": pa.array(keys, pa.string())}
    for j, name in enumerate(FEATURES):
        out[name] = pa.array(feats[:, j], pa.float64(), mask=~ok)
    return out


_DOUBLE_TAGS = np.zeros(256, dtype=np.int64)
_DOUBLE_TAGS[[(f << 3) | 1 for f in range(1, len(FEATURES) + 1)]] = np.arange(1, len(FEATURES) + 1)
_KEY_TAG = 0x62


def decode_record_values(values: pa.Array) -> dict[str, pa.Array]:
    """Parse a batch of WineRecord values into ``ok``, ``data_type`` and features.

    Values that fail to parse give ``ok`` false and nulls; a decoded NaN stays
    NaN. Messages made only of the record's own fields (doubles 1 to 11 and a
    key shorter than 128 bytes, in any order, repeated or not) are read for
    the whole batch at once with NumPy, walking all messages one field at a
    time; any other message (unknown fields, other wire types, a cut field,
    a long key) is read by the protobuf runtime, so both give the same result.
    """
    values = values.cast(pa.binary())
    n = len(values)
    if n == 0:
        return decode_record_values_runtime(values)
    bufs = values.buffers()
    offs = np.frombuffer(bufs[1], dtype=np.int32)[values.offset:values.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    null = ~pc.is_valid(values).to_numpy(zero_copy_only=False)
    end = offs[1:]
    cursor = offs[:-1].copy()
    slow = np.zeros(n, dtype=bool)
    active = ~null & (cursor < end)
    feats = np.zeros((n, len(FEATURES)))
    key_at = np.zeros(n, dtype=np.int64)
    key_len = np.zeros(n, dtype=np.int64)
    steps = 0
    while active.any():
        steps += 1
        if steps > 4 * (len(FEATURES) + 1):
            slow |= active
            break
        idx = np.flatnonzero(active)
        c = cursor[idx]
        tag = data[c]
        field = _DOUBLE_TAGS[tag]
        is_double = (field > 0) & (c + 9 <= end[idx])
        lengths = np.where(c + 1 < end[idx], data[np.minimum(c + 1, len(data) - 1)], 255)
        is_key = (tag == _KEY_TAG) & (lengths < 0x80) & (c + 2 + lengths <= end[idx])
        other = ~(is_double | is_key)
        slow[idx[other]] = True
        active[idx[other]] = False
        d = idx[is_double]
        if len(d):
            cd = cursor[d]
            raw = data[cd[:, None] + np.arange(1, 9)]
            feats[d, field[is_double] - 1] = np.ascontiguousarray(raw).view("<f8")[:, 0]
            cursor[d] = cd + 9
        k = idx[is_key]
        if len(k):
            ck = cursor[k]
            key_len[k] = lengths[is_key]
            key_at[k] = ck + 2
            cursor[k] = ck + 2 + key_len[k]
        active &= cursor < end
    ok = ~null & ~slow
    # Keys of the messages read here, gathered into one Arrow array and checked as UTF-8.
    sizes = np.where(ok, key_len, 0)
    key_offs = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=key_offs[1:])
    total = int(key_offs[-1])
    src = np.repeat(key_at - key_offs[:-1], sizes) + np.arange(total)
    key_bytes = data[src] if total else np.zeros(0, np.uint8)
    keys = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(key_offs.astype(np.int32)),
                                                  pa.py_buffer(key_bytes.tobytes())])
    try:
        keys = keys.cast(pa.string())
    except pa.ArrowInvalid:
        return decode_record_values_runtime(values)
    keys = pc.if_else(pa.array(ok), keys, pa.scalar(None, pa.string()))
    out = {"ok": pa.array(ok), "data_type": keys}
    for j, name in enumerate(FEATURES):
        out[name] = pa.array(feats[:, j], pa.float64(), mask=~ok)
    if slow.any():
        rows = np.flatnonzero(slow)
        again = decode_record_values_runtime(values.take(pa.array(rows)))
        ok = ok.copy()
        ok[rows] = again["ok"].to_numpy(zero_copy_only=False)
        out["ok"] = pa.array(ok)
        out["data_type"] = pc.replace_with_mask(keys, pa.array(slow), again["data_type"])
        for j, name in enumerate(FEATURES):
            merged = feats[:, j].copy()
            merged[rows] = pc.fill_null(again[name], 0.0).to_numpy(zero_copy_only=False)
            out[name] = pa.array(merged, pa.float64(), mask=~ok)
    return out


_MODEL_COLUMNS = (("ok", pa.bool_()), ("name", pa.string()), ("description", pa.string()),
                  ("data_type", pa.string()), ("model_type", pa.int32()),
                  ("content", pa.binary()), ("location", pa.string()))


def decode_model_values(values: pa.Array) -> dict[str, pa.Array]:
    """Parse a batch of ModelDescriptor values; failures give ``ok`` false and nulls."""
    cols: list[list] = [[] for _ in _MODEL_COLUMNS]
    msg = ModelDescriptor()
    for v in values.to_pylist():
        row: tuple = (False, None, None, None, None, None, None)
        if v is not None:
            try:
                msg.Clear()
                msg.ParseFromString(v)
                if msg.WhichOneof("MessageContent") == "data":
                    content, location = bytes(msg.data), None
                else:
                    content, location = None, msg.location
                row = (True, msg.name, msg.description, msg.dataType, int(msg.modeltype),
                       content, location)
            except (DecodeError, ValueError, RuntimeError):
                pass
        for c, x in zip(cols, row):
            c.append(x)
    return {name: pa.array(c, t) for (name, t), c in zip(_MODEL_COLUMNS, cols)}


def encode_record_batch(features: list[pa.Array], keys: pa.Array) -> pa.Array:
    """Canonical WineRecord bytes for a whole batch, built with NumPy.

    The same bytes as ``encode_record`` row by row: each present feature (not
    null, not +0.0) is its tag byte and eight little-endian bytes, in field
    order, then the key as tag 0x62, a varint length and UTF-8 bytes when it is
    neither null nor ''. Offsets and a single byte buffer are computed for the
    whole batch and handed to Arrow without a per-row loop.
    """
    n = len(keys)
    vals = np.column_stack([pc.fill_null(f.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False)
                            for f in features]) if n else np.zeros((0, len(FEATURES)))
    vals = np.ascontiguousarray(vals, dtype="<f8")
    present = vals.view(np.uint64) != 0
    keys = pc.fill_null(keys.cast(pa.string()), "")
    key_bytes = pc.binary_length(keys.cast(pa.binary())).to_numpy(zero_copy_only=False).astype(np.int64)
    varint_len = np.ones(n, dtype=np.int64)
    for shift in (7, 14, 21, 28, 35):
        varint_len += key_bytes >= (1 << shift)
    key_total = np.where(key_bytes > 0, 1 + varint_len + key_bytes, 0)
    feat_count = present.sum(axis=1)
    lengths = 9 * feat_count + key_total
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    buf = np.zeros(int(offsets[-1]), dtype=np.uint8)
    raw = vals.view(np.uint8).reshape(n, len(FEATURES), 8)
    before = np.cumsum(present, axis=1) - present  # present features ahead of each one
    for j in range(len(FEATURES)):
        rows = np.flatnonzero(present[:, j])
        if len(rows) == 0:
            continue
        pos = offsets[rows] + 9 * before[rows, j]
        buf[pos] = (j + 1) << 3 | 1
        buf[pos[:, None] + np.arange(1, 9)] = raw[rows, j, :]
    rows = np.flatnonzero(key_bytes > 0)
    if len(rows):
        pos = offsets[rows] + 9 * feat_count[rows]
        buf[pos] = 0x62
        length = key_bytes[rows].copy()
        for k in range(int(varint_len[rows].max())):
            more = varint_len[rows] > k + 1
            write = varint_len[rows] > k
            byte = (length & 0x7F) | np.where(more, 0x80, 0)
            buf[(pos + 1 + k)[write]] = byte[write]
            length >>= 7
        start = pos + 1 + varint_len[rows]
        chunk = keys.cast(pa.binary()).take(pa.array(rows))
        data = np.frombuffer(chunk.buffers()[2], dtype=np.uint8) if chunk.buffers()[2] else \
            np.zeros(0, dtype=np.uint8)
        src_off = np.frombuffer(chunk.buffers()[1], dtype=np.int32)[chunk.offset:chunk.offset + len(rows) + 1]
        sizes = key_bytes[rows]
        dst = np.repeat(start - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        src = np.repeat(src_off[:-1].astype(np.int64) - np.concatenate([[0], np.cumsum(sizes)[:-1]]),
                        sizes) + np.arange(sizes.sum())
        buf[dst] = data[src]
    if offsets[-1] < 2 ** 31:
        return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32)),
                                                      pa.py_buffer(buf)])
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets),
                                                        pa.py_buffer(buf)]).cast(pa.binary())


def encode_record(features, data_type) -> bytes:
    """Canonical proto3 bytes of one record: fields in ascending number, defaults omitted.

    A feature is omitted when null or +0.0; -0.0 and NaN keep their bits. The key
    is omitted when null or ''. Bytes are written directly so that the bit
    patterns of doubles are preserved exactly.
    """
    parts = []
    for j, x in enumerate(features):
        if x is None:
            continue
        bits = struct.pack("<d", x)
        if bits == _ZERO:
            continue
        parts.append(_TAGS[j] + bits)
    if data_type:
        raw = data_type.encode("utf-8")
        parts.append(b"\x62" + _varint(len(raw)) + raw)
    return b"".join(parts)


_ZERO = bytes(8)
_TAGS = tuple(bytes([(j + 1) << 3 | 1]) for j in range(len(FEATURES)))


def _varint(n: int) -> bytes:
    if n < 0:
        n += 1 << 64
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _length_delimited(number: int, raw: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(raw)) + raw


def encode_model_row(name, description, data_type, model_type, content, location) -> bytes:
    """Canonical ModelDescriptor bytes: fields ascending, '' and kind 0 omitted.

    Content is written whenever it is not null, even when empty; otherwise the
    location is written whenever it is not null, even when ''.
    """
    parts = []
    for number, text in ((1, name), (2, description), (3, data_type)):
        if text:
            parts.append(_length_delimited(number, text.encode("utf-8")))
    if model_type is not None and int(model_type) != 0:
        parts.append(_varint(4 << 3) + _varint(int(model_type)))
    if content is not None:
        parts.append(_length_delimited(5, bytes(content)))
    elif location is not None:
        parts.append(_length_delimited(6, location.encode("utf-8")))
    return b"".join(parts)


def graph_nodes(content: bytes):
    """The NodeDefs of a serialized GraphDef; raises ``DecodeError`` when malformed."""
    g = GraphDef()
    g.ParseFromString(bytes(content))
    return list(g.node)


def saved_model(content: bytes):
    """A parsed SavedModel; raises ``DecodeError`` when the bytes are not one."""
    m = SavedModel()
    m.ParseFromString(bytes(content))
    return m
