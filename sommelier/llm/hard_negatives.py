"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Rows are put in the order of a Hilbert curve through their leading dimensions and
packed into blocks, one Parquet row each, with a zone map: the least and greatest
value in every dimension. What an anchor looks for is a window of scores. Interval
arithmetic on the zone map bounds the scores that a block can hold, and an anchor
reads only the blocks whose bounds meet one of its windows.

Anchors go through this twice. For positives the window is open at the top and
starts at the last positive that the anchor's own block offers. For negatives
there is a window below each positive. A block and a group of anchors are scored
at once and pass on the few best rows of each window, so no group grows with the
table. Zone maps say little about vectors without structure; then nearly every
block is read, and the result is the same.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sommelier.session import scratch_path, ship_package

SCALE = 256
BLOCK_ROWS, GROUP_ANCHORS, PAGE_BLOCKS = 2048, 256, 512
CURVE_DIMS, CURVE_BITS = 15, 4
# Components stay below this after scaling, so that scores fit 64 bits.
LARGEST = 1 << 26

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_ROW = "vec_id long, label long, vector array<int>, curve long"
_QUERY = f"{_ROW}, tags array<long>, lows array<long>, highs array<long>"


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (rows of coordinates below ``2**bits``)."""
    x = cells.astype(np.int64).T.copy()
    for top in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            upper = (axis & top) != 0
            swap = np.where(upper, 0, (x[0] ^ axis) & (top - 1))
            x[0] ^= np.where(upper, top - 1, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = functools.reduce(np.bitwise_xor, [np.where(x[-1] & (1 << b), (1 << b) - 1, 0) for b in range(1, bits)], 0)
    x ^= flip
    place = np.zeros(x.shape[1], np.int64)
    for bit, axis in itertools.product(range(bits - 1, -1, -1), x):
        place = place << 1 | axis >> bit & 1
    return place


def curve_places(vectors: np.ndarray) -> np.ndarray:
    """Curve positions by the leading dimensions, each measured in parts of the vector's own spread."""
    spread = np.sqrt((vectors.astype(np.float64) ** 2).mean(axis=1, keepdims=True)) + 1e-9
    half = 1 << (CURVE_BITS - 1)
    cells = np.clip(np.floor(vectors[:, :CURVE_DIMS] / spread * (half / 2)) + half, 0, 2 * half - 1)
    return hilbert(cells, CURVE_BITS)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``, in floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def packed(rows: DataFrame, size: int, columns: list[str]) -> DataFrame:
    """Up to ``size`` neighbours on the curve as one row: block, dims, low, high and ``columns`` as bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                groups, rest = [rest] if rest is not None else [], None
            else:
                batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
                if not len(batch):
                    continue
                dims = batch["vector"].map(len).to_numpy()
                at = np.arange(len(batch))
                start = np.maximum.accumulate(np.where(np.r_[True, dims[1:] != dims[:-1]], at, 0))
                cuts = np.flatnonzero((at - start) % size == 0)
                groups = [batch.iloc[a:b] for a, b in zip(cuts, cuts[1:])]
                rest = batch.iloc[cuts[-1]:]
            for group in groups:
                vectors = np.stack(group["vector"]).astype(np.int32)
                yield pd.DataFrame([{
                    "block": group["vec_id"].iloc[0], "dims": vectors.shape[1],
                    "low": vectors.min(axis=0).tobytes(), "high": vectors.max(axis=0).tobytes(),
                    "vector": vectors.tobytes(),
                    **{c: np.array(group[c].to_list(), dtype=np.int64).tobytes() for c in columns}}])

    order = [F.size("vector"), F.col("curve"), F.col("vec_id")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        pack, "block long, dims int, low binary, high binary, vector binary, "
        + ", ".join(f"{c} binary" for c in columns))


def _matrix(data: bytes, dims: int, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, dims)


def first_of(scores: np.ndarray, ids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``wanted`` best scores of each row, ties by smaller id; ``_LEAST`` takes no part."""
    if scores.shape[1] > wanted:
        least = np.partition(scores, -wanted, axis=1)[:, -wanted]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > _LEAST))
    else:
        row, column = np.nonzero(scores > _LEAST)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    start = np.maximum.accumulate(np.where(np.r_[True, row[1:] != row[:-1]], np.arange(len(row)), 0)) if len(row) else 0
    best = np.arange(len(row)) - start < wanted
    return row[best], column[best]


def anchors_with_floor(blocks: DataFrame, wanted: int) -> DataFrame:
    """Every anchor with one window: from the last of ``wanted`` positives in its own block upwards."""

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in itertools.chain.from_iterable(b.itertuples() for b in batches):
            vectors = _matrix(block.vector, block.dims)
            ids, labels = np.frombuffer(block.vec_id, np.int64), np.frombuffer(block.label, np.int64)
            at = np.flatnonzero(np.frombuffer(block.anchor, np.int64))
            if not len(at):
                continue
            scores = np.where((labels[at, None] == labels) & (ids[at, None] != ids), products(vectors[at], vectors), _LEAST)
            floor = np.partition(scores, -wanted, axis=1)[:, -wanted] if len(ids) >= wanted else np.full(len(at), _LEAST)
            yield pd.DataFrame({"vec_id": ids[at], "label": labels[at], "vector": list(vectors[at]),
                                "curve": curve_places(vectors[at]), "tags": [[0]] * len(at),
                                "lows": [[f] for f in floor], "highs": [[_MOST]] * len(at)})

    return blocks.mapInPandas(own, _QUERY)


def best_in_windows(queries: DataFrame, blocks: DataFrame, wanted: int, same_label: bool) -> DataFrame:
    """The first ``wanted`` rows in each window of each query: vec_id, tag, found, score and rank."""
    names = ["vec_id", "label", "tags", "lows", "highs"]
    groups = packed(queries, GROUP_ANCHORS, names)
    pages = -(-blocks.count() // PAGE_BLOCKS)
    zones = (blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page"), "dims")
             .agg(F.collect_list(F.struct("block", "low", "high")).alias("zones")))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cut each group of queries down to those that need a block, for every block of the page."""
        for row in itertools.chain.from_iterable(b.itertuples() for b in batches):
            vectors = _matrix(row.vector, row.dims)
            sides = np.maximum(vectors, 0), np.minimum(vectors, 0)
            low, high = (np.concatenate([_matrix(z[side], row.dims) for z in row.zones]) for side in ("low", "high"))
            most = products(sides[0], high) + products(sides[1], low)
            least = products(sides[0], low) + products(sides[1], high)
            own = {n: np.frombuffer(getattr(row, n), np.int64).reshape(len(vectors), -1) for n in names}
            meets = ((own["lows"][:, None] <= most[..., None]) & (own["highs"][:, None] >= least[..., None])).any(axis=2)
            for zone, need in zip(row.zones, meets.T):
                if need.any():
                    yield pd.DataFrame([{"block": zone["block"], "queries": vectors[need].tobytes(),
                                         **{f"query_{n}": own[n][need].tobytes() for n in names}}])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in itertools.chain.from_iterable(b.itertuples() for b in batches):
            ids, labels = np.frombuffer(row.vec_id, np.int64), np.frombuffer(row.label, np.int64)
            scores = products(_matrix(row.queries, row.dims), _matrix(row.vector, row.dims))
            own = {n: np.frombuffer(getattr(row, f"query_{n}"), np.int64).reshape(len(scores), -1) for n in names}
            fits = ((own["label"] == labels) == same_label) & (own["vec_id"] != ids)
            for tag, low, high in zip(own["tags"].T, own["lows"].T, own["highs"].T):
                inside = np.where(fits & (scores >= low[:, None]) & (scores <= high[:, None]), scores, _LEAST)
                i, j = first_of(inside, ids, wanted)
                yield pd.DataFrame({"vec_id": own["vec_id"][i, 0], "tag": tag[i], "found": ids[j], "score": scores[i, j]})

    needed = (groups.drop("low", "high").withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(max(pages, 1) - 1))))
              .join(zones.withColumn("page", F.col("page").cast("int")), ["page", "dims"])
              .mapInPandas(choose, "block long, queries binary, " + ", ".join(f"query_{n} binary" for n in names)))
    order = Window.partitionBy("vec_id", "tag").orderBy(F.desc("score"), "found")
    return (needed.join(blocks.select("block", "dims", "vec_id", "label", "vector"), "block")
            .mapInPandas(read, "vec_id long, tag long, found long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted))


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    ``rows`` has vec_id, label and embedding; ``anchor`` tells which rows are
    anchors. Components become floor(256 * x), and a score is the inner product
    with the anchor; higher scores come first, ties by smaller vec_id. An
    anchor's positives are the first ``positives`` other rows of its label. Its
    negatives for one of them are the first ``negatives`` rows of other labels
    that score at most as high, and at least ``percent`` hundredths of it.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a pair without negatives has no row.

    Rows without id or label take no part, nor do vectors that are null, empty or
    hold null, non-finite or huge components (2**26 after scaling, where scores
    could pass 64 bits). Vectors of different lengths have no score. Of rows that
    repeat a vec_id the smallest label and vector counts. Other columns are
    ignored. Intermediate tables are kept below the checkpoint folder.
    """
    spark = rows.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "hard-negatives")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    usable = (rows.filter(whole & (F.size("embedding") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
              .select(F.col("vec_id").cast("long").alias("vec_id"), anchor.cast("long").alias("anchor"),
                      F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector"))
                      .alias("own"))
              .groupBy("vec_id").agg(F.max("anchor").alias("anchor"), F.min("own").alias("own"))
              .select("vec_id", "own.label", "own.vector", F.coalesce("anchor", F.lit(0)).alias("anchor")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                yield same.assign(curve=curve_places(np.stack(same["vector"])))

    packed(usable.mapInPandas(place, f"{_ROW}, anchor long"), BLOCK_ROWS, ["vec_id", "label", "anchor"]).write.parquet(
        f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    anchors_with_floor(blocks, positives).write.parquet(f"{path}/anchors")
    anchors = spark.read.parquet(f"{path}/anchors")
    best_in_windows(anchors, blocks, positives, True).write.parquet(f"{path}/positives")
    chosen = spark.read.parquet(f"{path}/positives").select(
        "vec_id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))

    # A window per positive; absent ones are empty, so that all anchors have the same number.
    lowest = F.ceil(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("long")
    windows = chosen.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", lowest.alias("lowest"), "positive_score")).alias("w"))

    def side(name: str, absent: int) -> Column:
        return F.concat(F.transform("w", lambda w: w[name]),
                        F.array_repeat(F.lit(absent).cast("long"), F.lit(positives) - F.size("w")))

    queries = anchors.drop("tags", "lows", "highs").join(windows, "vec_id").select(
        "vec_id", "label", "vector", "curve", side("positive_id", 0).alias("tags"),
        side("lowest", 1).alias("lows"), side("positive_score", 0).alias("highs"))
    found = best_in_windows(queries, blocks, negatives, False).withColumnRenamed("tag", "positive_id")
    return found.join(chosen, ["vec_id", "positive_id"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
