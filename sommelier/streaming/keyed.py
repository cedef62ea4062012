"""Keyed serving on Structured Streaming.

Records and model updates of both streams are tagged and unioned, grouped by
routing key and handed to a stateful function (``applyInPandasWithState``).
Per key the state holds the current model, the pending model (each as kind,
version, time and bytes) and the current model's statistics. Within a
micro-batch a key's rows are ordered by time, models before records at equal
times, then by sequence. An admitted model becomes pending and replaces any
pending one, unless it is older than the pending or the current one, by time and
then version: messages may arrive late or again. The key's next record promotes
it, which restarts the statistics, and every record is scored by the current model.

Work inside a key is vectorised: records between two model updates form one
segment, scored as a NumPy batch by one model; only the model updates are
walked one by one. State is checkpointed with the query, so a restart resumes
with the same models, statistics and source positions. Statistics of the last
committed batch can be read from outside with the ``statestore`` reader
(``live_stats``) without touching the running query.

Before the shuffle, the records of a key that were read together are packed into
one row (``make_packer``). Handing a group to Python costs time for each column, so
with many small keys a few columns matter more than anything done inside them.

A key that holds many of the records is spread over several salts (``SALTS``), each
with its own state and the key's full model sequence, so it is served by many tasks;
the salts' statistics merge exactly.
"""

from __future__ import annotations

import functools
import tempfile
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import batch, graph, pmml
from ..operators import admission
from ..session import state_partitions
from ..tables import FEATURES

MODEL, RECORD = 0, 1
SEED = -1

UNION_FIELDS = [
    T.StructField("kind", T.IntegerType()), T.StructField("data_type", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
    T.StructField("id_a", T.LongType()), T.StructField("id_b", T.LongType()),
    T.StructField("model_type", T.IntegerType()), T.StructField("content", T.BinaryType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("seed_pending", T.LongType()), T.StructField("seed_usage", T.LongType()),
] + [T.StructField(f, T.DoubleType()) for f in FEATURES]

STATE = T.StructType([
    T.StructField("cur_version", T.LongType()), T.StructField("cur_type", T.IntegerType()),
    T.StructField("cur_content", T.BinaryType()), T.StructField("cur_since_us", T.LongType()),
    T.StructField("pend_version", T.LongType()), T.StructField("pend_type", T.IntegerType()),
    T.StructField("pend_content", T.BinaryType()), T.StructField("pend_since_us", T.LongType()),
    T.StructField("usage", T.LongType()), T.StructField("total_ms", T.DoubleType()),
    T.StructField("min_ms", T.DoubleType()), T.StructField("max_ms", T.DoubleType()),
])

OUTPUT = T.StructType([
    T.StructField("id_a", T.LongType()), T.StructField("id_b", T.LongType()),
    T.StructField("data_type", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("version", T.LongType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("duration_ms", T.DoubleType()),
])


def tag_records(records: DataFrame, seq: str, id_a: str, id_b: str | None = None) -> DataFrame:
    """Records as union rows: ``seq`` orders equal times, ``id_a``/``id_b`` identify the row."""
    cols = {f.name: F.lit(None).cast(f.dataType) for f in UNION_FIELDS}
    cols.update(kind=F.lit(RECORD), data_type=F.col("data_type"), ts=F.col("ts"),
                seq=F.col(seq).cast("long"), id_a=F.col(id_a).cast("long"),
                id_b=(F.col(id_b).cast("long") if id_b else F.lit(None).cast("long")),
                **{f: F.col(f).cast("double") for f in FEATURES})
    return records.filter(F.col("data_type").isNotNull()).select(
        *[cols[f.name].alias(f.name) for f in UNION_FIELDS])


def tag_models(models: DataFrame) -> DataFrame:
    """Model updates (version, data_type, ts, model_type, content, location) as union rows.

    Admission runs here, on each update as it arrives.
    """
    info = admission.inspect_models(F.col("model_type"), F.col("content"), F.col("location"))
    cols = {f.name: F.lit(None).cast(f.dataType) for f in UNION_FIELDS}
    cols.update(kind=F.lit(MODEL), data_type=F.col("data_type"), ts=F.col("ts"),
                seq=F.col("version"), id_a=F.col("version"), model_type=F.col("model_type"),
                content=F.col("content"), valid=info["valid"])
    return models.select(*[cols[f.name].alias(f.name) for f in UNION_FIELDS])


def seed_rows(snapshot: DataFrame, model_log: DataFrame, cutoff) -> DataFrame:
    """State-snapshot rows as union rows that restore each key's models and usage.

    A seed row sorts before every other row of its key and carries the current
    model (kind, version, bytes), the pending version and the usage so far; the
    pending model's bytes follow as an ordinary model row at the time it was received.
    """
    ml = admission.distinct_versions(model_log).select("version", "model_type", "content", "ts")
    cur = snapshot.join(ml.withColumnRenamed("version", "current_version"), "current_version", "left")
    cols = {f.name: F.lit(None).cast(f.dataType) for f in UNION_FIELDS}
    cols.update(kind=F.lit(SEED), data_type=F.col("data_type"), ts=F.lit(cutoff).cast("timestamp"),
                seq=F.lit(0).cast("long"), id_a=F.col("current_version"),
                model_type=F.col("model_type"), content=F.col("content"), valid=F.lit(True),
                seed_pending=F.col("pending_version"), seed_usage=F.col("usage"),
                id_b=F.unix_micros(F.col("ts")))
    seeds = cur.select(*[cols[f.name].alias(f.name) for f in UNION_FIELDS])
    pend = (snapshot.filter(F.col("pending_version").isNotNull())
            .join(admission.distinct_versions(model_log).withColumnRenamed("version", "pending_version")
                  .drop("data_type"), "pending_version")
            .select(F.col("pending_version").alias("version"), "data_type",
                    "ts", "model_type", "content", "location"))
    return seeds.unionByName(tag_models(pend))


# A packed row: these whole numbers and the features of each record, or the whole numbers of one update.
RECORD_NUMBERS = ("ts", "seq", "id_a", "id_b")
UPDATE_NUMBERS = (*RECORD_NUMBERS, "kind", "model_type", "seed_usage")
PACKED = T.StructType([
    T.StructField("data_type", T.StringType()), T.StructField("_salt", T.IntegerType()),
    T.StructField("packed", T.BinaryType()), T.StructField("content", T.BinaryType()),
])
# Stands for null in packed whole numbers.
NULL = np.iinfo(np.int64).min


def _numbers(rows: pa.Table, names) -> list[np.ndarray]:
    return [pc.fill_null(rows[name].cast(pa.int64()), NULL).to_numpy() for name in names]


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The rows of a matrix of 8-byte values as binary values, each up to the next of ``starts``."""
    ends = np.append(starts, len(values)) * values.shape[1] * 8
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _packed_records(rows: pa.Table, salts: int) -> list:
    """One row for each key and salt; a key's records stay together up to ``TOGETHER``, then more salts take part."""
    keys = rows["data_type"].combine_chunks().dictionary_encode(null_encoding="encode")
    code = keys.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    code, count = code[order], np.bincount(code)
    nth = np.arange(len(code)) - (np.cumsum(count) - count)[code]
    share = np.maximum(TOGETHER, -(-count // salts))[code]
    starts = np.flatnonzero(nth % share == 0)
    values = np.empty((len(code), len(RECORD_NUMBERS) + len(FEATURES)), dtype=np.int64)
    for i, column in enumerate(_numbers(rows, RECORD_NUMBERS)):
        values[:, i] = column
    for i, name in enumerate(FEATURES, start=len(RECORD_NUMBERS)):
        values[:, i] = pc.fill_null(rows[name], np.nan).to_numpy().view(np.int64)
    return [keys.dictionary.take(pa.array(code[starts])), pa.array((nth // share)[starts], pa.int32()),
            _binary(values[order], starts), pa.nulls(len(starts), pa.binary())]


def _packed_updates(rows: pa.Table, salts: int) -> list:
    """Each seed and model update once for every salt; a seed's usage counts in the first one only."""
    n = len(rows)
    values = np.repeat(np.stack(_numbers(rows, UPDATE_NUMBERS), axis=1), salts, axis=0)
    salt = np.tile(np.arange(salts), n)
    values[salt > 0, UPDATE_NUMBERS.index("seed_usage")] = 0
    every = pa.array(np.repeat(np.arange(n), salts))
    data_type, content = (rows[name].combine_chunks().take(every) for name in ("data_type", "content"))
    return [data_type, pa.array(salt, pa.int32()), _binary(values, np.arange(n * salts)), content]


def make_packer(salts: int):
    """The function that packs union rows before they are grouped; rejected models are left out."""
    def packed(batches: list):
        rows = pa.Table.from_batches(batches)
        is_record = pc.equal(rows["kind"], RECORD)
        records = rows.filter(is_record)
        if len(records):
            yield pa.RecordBatch.from_arrays(_packed_records(records, salts), names=PACKED.names)
        updates = rows.filter(pc.and_(pc.invert(is_record), pc.fill_null(rows["valid"], False)))
        # Each update is copied for every salt with its model, so only a few are copied at once.
        for at in range(0, len(updates), PACK_UPDATES):
            yield pa.RecordBatch.from_arrays(_packed_updates(updates.slice(at, PACK_UPDATES), salts), names=PACKED.names)

    def run(batches):
        held, n, size = [], 0, 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            size += batch.nbytes
            if n >= PACK_ROWS or size >= PACK_BYTES:
                yield from packed(held)
                held, n, size = [], 0, 0
        if n:
            yield from packed(held)
            held.clear()
        # The worker stays for later tasks and would keep what these rows took.
        pa.default_memory_pool().release_unused()

    return run


def unpacked(frames):
    """The columns of packed rows: those of the records of a frame, then those of its updates."""
    for frame in frames:
        sizes = frame["packed"].str.len().to_numpy()
        is_update = sizes == len(UPDATE_NUMBERS) * 8
        if not is_update.all():
            values = np.frombuffer(b"".join(frame["packed"].to_numpy()[~is_update]), dtype=np.int64).reshape(
                -1, len(RECORD_NUMBERS) + len(FEATURES))
            yield {"kind": np.full(len(values), RECORD), **dict(zip(RECORD_NUMBERS, values.T)),
                   **dict(zip(FEATURES, values[:, len(RECORD_NUMBERS):].view(np.float64).T))}
        if is_update.any():
            values = np.frombuffer(b"".join(frame["packed"].to_numpy()[is_update]), dtype=np.int64).reshape(
                -1, len(UPDATE_NUMBERS))
            yield {**dict(zip(UPDATE_NUMBERS, values.T)), "content": frame["content"].to_numpy()[is_update],
                   "valid": np.ones(len(values), dtype=bool)}


@functools.lru_cache(maxsize=128)
def _scorer(version: int, model_type: int, content: bytes):
    if model_type == 2:
        return "pmml", pmml.load(content)
    return "graph", graph.DenseGraph(graph.check(content))


def _whole(column) -> np.ndarray:
    """Whole numbers, or times in microseconds, with ``NULL`` for missing ones."""
    if isinstance(column, np.ndarray):
        return column
    if pd.api.types.is_datetime64_any_dtype(column.dtype):
        return pd.DatetimeIndex(column).as_unit("us").asi8
    return column.astype("Int64").to_numpy(dtype=np.int64, na_value=NULL)


class Features:
    """The features of a group's records, held once in blocks and read in any order.

    Full blocks lie in temporary files, so a key's records need not fit in memory with their features.
    """

    def __init__(self):
        self.blocks, self.fresh, self.fresh_rows = [], [], 0

    def add(self, rows: np.ndarray) -> None:
        self.fresh.append(rows)
        self.fresh_rows += len(rows)
        if self.fresh_rows >= BLOCK_ROWS:
            with tempfile.TemporaryFile() as file:
                for part in self.fresh:
                    file.write(np.ascontiguousarray(part))
                file.flush()
                # The mapping outlives the file's name and is given back with the group.
                self._close(np.memmap(file, dtype=float, mode="r", shape=(self.fresh_rows, len(FEATURES))))

    def _close(self, block: np.ndarray) -> None:
        self.blocks.append(block)
        self.fresh, self.fresh_rows = [], 0

    def take(self, at: np.ndarray) -> np.ndarray:
        """The rows at these places, counted in the order in which they were added."""
        if self.fresh:
            self._close(np.concatenate(self.fresh))
        rows, start, lo = np.empty((len(at), len(FEATURES))), 0, 0
        by_place = np.argsort(at)
        places = at[by_place]
        for block in self.blocks:
            hi = int(np.searchsorted(places, start + len(block)))
            rows[by_place[lo:hi]] = block[places[lo:hi] - start]
            start, lo = start + len(block), hi
        return rows


def _sorted_rows(frames) -> tuple[dict, list[tuple]]:
    """A group's records as sorted arrays, and its seeds and model updates in their order.

    A frame maps names to columns. Frames are taken one at a time and only what a record needs is kept of it. The
    features, most of a large group, stay where they are: ``order`` tells the place of
    each sorted record in ``x``.
    """
    parts, features, updates = [], Features(), []
    for frame in frames:
        kind = np.asarray(frame["kind"])
        is_record = kind == RECORD
        if is_record.any():
            parts.append({c: _whole(frame[c])[is_record] for c in RECORD_NUMBERS})
            features.add(np.stack([np.asarray(frame[f], dtype=float)[is_record] for f in FEATURES], axis=1))
        if not is_record.all():
            numbers = {c: _whole(frame[c]) for c in UPDATE_NUMBERS if c in frame}
            content, valid = np.asarray(frame["content"]), np.asarray(frame["valid"])
            for at in np.flatnonzero(~is_record):
                if kind[at] == SEED or bool(valid[at]):
                    row = {c: None if v[at] == NULL else int(v[at]) for c, v in numbers.items()}
                    updates.append((kind[at] != SEED, numbers["ts"][at], numbers["seq"][at], {**row, "content": content[at]}))
    updates.sort(key=lambda u: u[:3])
    if not parts:
        return {}, updates
    records = {}
    for name in list(parts[0]):
        records[name] = np.concatenate([p.pop(name) for p in parts])
    order = np.lexsort((records.pop("seq"), records["ts"]))
    for name in records:
        records[name] = records[name][order]
    return {**records, "order": order, "x": features}, updates


def make_processor(field_map: dict[str, str]):
    """The per-key stateful function, closed over the model-field map."""

    def score(version, model_type, content, features):
        kind, scorer = _scorer(int(version), int(model_type), bytes(content))
        n = len(features)
        started = time.perf_counter()
        if kind == "graph":
            out = scorer(features.astype(np.float32))
            pred = np.full(n, np.nan) if out is None else batch.argmax_index(list(out))
            null = np.isnan(pred)
        else:
            s = batch.score(scorer, pd.DataFrame(features, columns=list(FEATURES)), field_map)
            pred, null = s.prediction, s.null
        elapsed = (time.perf_counter() - started) * 1000.0
        return np.asarray(pred, dtype=float), np.asarray(null, dtype=bool), np.full(n, elapsed / max(n, 1))

    def process(key, frames, state):
        records, updates = _sorted_rows(frames)
        if not updates and not state.exists:
            return  # a key without a model serves nothing and needs no state
        st = dict(zip(STATE.names, state.get)) if state.exists else {n: None for n in STATE.names}
        n = len(records["ts"]) if records else 0
        scored = []

        def flush(lo, hi):
            """Serve the records from ``lo`` to ``hi``, the first of which promotes the pending model.

            Yields the scored rows as soon as there are enough to hand on.
            """
            if st["pend_version"] is not None:
                for part in ("version", "type", "content", "since_us"):
                    st[f"cur_{part}"] = st[f"pend_{part}"]
                    st[f"pend_{part}"] = None
                st.update(usage=0, total_ms=0.0, min_ms=None, max_ms=None)
            if st["cur_version"] is None:
                return
            for at in range(lo, hi, SEGMENT_ROWS):
                to = min(at + SEGMENT_ROWS, hi)
                pred, null, dur = score(st["cur_version"], st["cur_type"], st["cur_content"],
                                       records["x"].take(records["order"][at:to]))
                st["usage"] = int(st["usage"] or 0) + to - at
                st["total_ms"] = float(st["total_ms"] or 0.0) + float(dur.sum())
                lo_ms, hi_ms = float(dur.min()), float(dur.max())
                st["min_ms"] = lo_ms if st["min_ms"] is None else min(st["min_ms"], lo_ms)
                st["max_ms"] = hi_ms if st["max_ms"] is None else max(st["max_ms"], hi_ms)
                scored.append((at, to, np.full(to - at, st["cur_version"], dtype=np.int64), pred, null, dur))
                if to - scored[0][0] >= SEGMENT_ROWS:
                    yield rows()

        def rows():
            """The rows scored so far; segments without a gap follow each other in one frame."""
            lo, hi = scored[0][0], scored[-1][1]
            version, pred, null, dur = (np.concatenate(c) for c in list(zip(*scored))[2:])
            scored.clear()
            ids = {c: pd.arrays.IntegerArray(records[c][lo:hi], records[c][lo:hi] == NULL) for c in ("id_a", "id_b")}
            return pd.DataFrame({
                **ids, "data_type": key[0],
                "ts": records["ts"][lo:hi].view("datetime64[us]"), "version": version,
                "prediction": pd.arrays.FloatingArray(pred, null), "duration_ms": dur})

        # A model update stands before the records of its time.
        served = 0
        for is_model, ts, _, r in updates:
            upto = int(np.searchsorted(records["ts"], ts)) if n and is_model else 0
            if upto > served:
                yield from flush(served, upto)
                served = upto
            if not is_model:
                if r["content"] is not None and r["id_a"] is not None:
                    st.update(cur_version=r["id_a"], cur_type=r["model_type"], cur_content=bytes(r["content"]),
                              cur_since_us=r["id_b"], usage=r["seed_usage"] or 0, total_ms=0.0)
                continue
            v, since_us = r["id_a"], int(ts)
            held = [(st[f"{part}_since_us"] or 0, st[f"{part}_version"]) for part in ("cur", "pend")
                    if st[f"{part}_version"] is not None]
            if all((since_us, v) > other for other in held):
                st.update(pend_version=v, pend_type=r["model_type"],
                          pend_content=bytes(r["content"]), pend_since_us=since_us)
        if n > served:
            yield from flush(served, n)
        state.update(tuple(st[n_] for n_ in STATE.names))
        if scored:
            yield rows()

    return process


# Records scored and handed on at once.
SEGMENT_ROWS = 10_000
# Records whose features are held in memory; more go to a file, so many at a time.
BLOCK_ROWS = 50_000
# The records of a hot key are spread over this many groups, so it is served by many tasks.
SALTS = 8
# Union rows packed at once, and how many records of one key among them go to the same group.
PACK_ROWS = 20_000
TOGETHER = 200
# Models make rows large: what is held before packing ends at this size too, and so many updates are copied at once.
PACK_BYTES = 4 << 20
PACK_UPDATES = 10


def serve_stream(union: DataFrame, field_map: dict[str, str], salts: int = SALTS) -> DataFrame:
    """Scored rows of a tagged union stream: id_a, id_b, data_type, ts, version, prediction, duration_ms.

    State is kept per (key, salt). Model updates and seed rows are copied to every
    salt (a seed's usage only to salt 0), so every salt sees the key's whole model
    sequence in the same order and serves any of its records with the same versions.
    Records may thus go to any salt: all to the first one, unless the key has many of
    those read together. Statistics are counts, sums, minima and maxima, so the salts'
    figures merge exactly (``live_stats``).
    """
    process = make_processor(field_map)
    # One pass over the rows, so that a streaming source is read once and its batches stay whole.
    return (union.mapInArrow(make_packer(salts), PACKED).groupBy("data_type", "_salt")
            .applyInPandasWithState(lambda key, frames, state: process(key, unpacked(frames), state), OUTPUT, STATE,
                                    "append", GroupStateTimeout.NoTimeout))


def run_to_end(scored: DataFrame, sink: str, checkpoint: str, query_name: str | None = None):
    """Write a stream to a parquet folder until its sources are read to the end."""
    writer = (scored.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    with state_partitions(scored.sparkSession):
        q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def live_stats(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each key's current-model statistics as last committed by a keyed serving query.

    Read with the ``statestore`` source, which reads the checkpoint's committed
    state files and neither stops nor slows the query. A key's current model is
    the newest version any of its salts has promoted; its figures merge the
    salts that serve it.
    """
    st = spark.read.format("statestore").load(checkpoint)
    value = st.schema["value"].dataType
    v = F.col("value.groupState") if "groupState" in value.names else F.col("value")
    per_salt = st.filter(v["cur_version"].isNotNull()).select(
        F.col("key")["data_type"].alias("data_type"), v["cur_version"].alias("version"),
        v["cur_since_us"].alias("since_us"), v["usage"].alias("usage"),
        v["total_ms"].alias("total_ms"), v["min_ms"].alias("min_ms"), v["max_ms"].alias("max_ms"))
    newest = (per_salt.groupBy("data_type")
              .agg(F.max(F.struct("since_us", "version")).alias("_newest")))
    return (per_salt.join(newest, "data_type")
            .filter((F.col("since_us") == F.col("_newest.since_us"))
                    & (F.col("version") == F.col("_newest.version")))
            .groupBy("data_type", "version")
            .agg(F.timestamp_micros(F.first("since_us")).alias("since"),
                 F.sum("usage").alias("usage"), F.sum("total_ms").alias("total_ms"),
                 F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms")))


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A parquet table (a folder, or a single file) read as a stream with its own schema."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(stream_glob(spark, path))


def stream_glob(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file is named by a glob matching it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
