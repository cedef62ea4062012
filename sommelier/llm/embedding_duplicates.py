"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A vector is turned by a random rotation and kept as the signs of its
coordinates, with a correction factor: how well the signs stand for the vector.
From the code and the factor follow an unbiased estimate of the inner product
with any other vector and a bound of its error. Only pairs that may reach the
limit by that bound are computed exactly, in double precision.

Pairs to estimate come from hash tables whose keys are the signs under further
rotations. The number of key bits follows the number of vectors and the number
of tables follows the bits, so that a pair at the limit is missed in all tables
once in a thousand times. A pair is counted in the first table it shares.

Buckets of many vectors are cut into tiles. Every two tiles meet in a task of their
own, so a large group of similar vectors is compared by many tasks. Each task keeps
numbers of links and one link for each vector, never its pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.components import connected_components, cut_lineage, whole_groups
from sommelier.session import scratch_path, ship_package

COSINE = 0.95
MISSED = 0.001
# Width of the error bound in standard deviations of the estimate.
BOUND = 4.0
# Vectors estimated against a whole tile at once, and pairs checked at once.
BLOCK, PAIRS = 256, 100_000
# Vectors of a tile.
TILE = 8192
# A table of more large buckets than this is joined by a shuffle.
BROADCAST_BUCKETS = 500_000


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """(key bits, tables) for so many vectors: buckets of about 16 unrelated ones."""
    bits = min(28, max(4, round(math.log2(max(1, vectors))) - 4))
    same_side = 1 - math.acos(cosine) / math.pi
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same_side ** bits))


@functools.lru_cache(maxsize=4)
def rotations(size: int, count: int, seed: int) -> np.ndarray:
    """``count`` random directions, in groups of ``size`` that form a rotation each."""
    random = np.random.default_rng((seed, size))
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-count // size))]
    return np.concatenate(turns, axis=1)[:, :count]


def table_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The key of each vector (row) in each table (column)."""
    signs = unit @ rotations(unit.shape[1], bits * tables, seed=0) > 0
    return (signs.reshape(len(unit), tables, bits) @ (1 << np.arange(bits))).astype(np.int32)


def turned(unit: np.ndarray) -> np.ndarray:
    """The vectors under the rotation of the codes, which no table uses."""
    return (unit @ rotations(unit.shape[1], unit.shape[1], seed=1)).astype(np.float32)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    values = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def smallest_reachable(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the first one it is connected with."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def tile_links(group: pd.DataFrame, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a task: how many it links with (copies counted), and the first it is connected with.

    The rows are one tile, or two whose vectors are compared across only. Pairs
    that share an earlier table are left to it.
    """
    unit, copies, table = unit_vectors(group["embedding"]), group["copies"].to_numpy(), int(group["table"].iloc[0])
    earlier = np.stack(group["keys"])[:, :table]
    size, side = unit.shape[1], group["tile"].to_numpy()
    one_tile = group["first"].iloc[0] == group["second"].iloc[0]
    signs = np.unpackbits(np.frombuffer(b"".join(group["code"]), np.uint8).reshape(len(group), -1), axis=1, count=size)
    codes = signs.astype(np.float32) * 2 - 1
    factor = group["factor"].to_numpy()
    error = BOUND * np.sqrt(np.maximum(0, 1 - factor ** 2) / max(1, size - 1)) / factor
    places = np.arange(len(unit))
    links, root = np.zeros(len(unit), np.int64), places
    for at in range(0, len(unit), BLOCK):
        estimate = turned(unit[at:at + BLOCK]) @ codes.T / (math.sqrt(size) * factor)
        i, j = np.nonzero(estimate + error >= cosine - 1e-5)
        i = i + at
        wanted = (i < j) if one_tile else (i < j) & (side[i] != side[j])
        i, j = i[wanted], j[wanted]
        for k in range(0, len(i), PAIRS):
            a, b = i[k:k + PAIRS], j[k:k + PAIRS]
            new = ~(earlier[a] == earlier[b]).any(axis=1)
            a, b = a[new], b[new]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
            a, b = a[near], b[near]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            if len(a):
                root = smallest_reachable(len(unit), np.r_[a, places], np.r_[b, root])
    return links, root


def encode(items: DataFrame, bits: int, tables: int) -> DataFrame:
    """Adds to each vector its size, its key in every table, its packed code and the code's correction factor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].map(len)):
                unit = unit_vectors(same["embedding"])
                values = turned(unit)
                yield same.assign(size=size, keys=list(table_keys(unit, bits, tables)),
                                  code=[c.tobytes() for c in np.packbits(values > 0, axis=1)],
                                  factor=np.abs(values).sum(axis=1, dtype=np.float64) / math.sqrt(size))

    return items.select("embedding", "id", "copies").mapInPandas(
        run, "embedding array<double>, id long, copies long, size int, keys array<int>, code binary, factor double")


def bucket_links(items: DataFrame, bits: int, tables: int, cosine: float, tile: int = TILE) -> DataFrame:
    """Per task and vector with links: id, links (copies counted) and an id it is connected with."""
    spark, path = items.sparkSession, scratch_path(items.sparkSession, "vector-codes")
    encode(items, bits, tables).write.parquet(path)
    encoded = spark.read.parquet(path)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, task):
            links, root = tile_links(group, cosine)
            ids, some = group["id"].to_numpy(), links > 0
            if some.any():
                yield pd.DataFrame({"a": ids, "links": links, "b": ids[root]})[some]

    bucket, task = ["size", "table", "key"], ["size", "table", "key", "first", "second"]
    large = cut_lineage(encoded.select("size", F.posexplode("keys").alias("table", "key")).groupBy(*bucket).count()
                        .filter(F.col("count") > tile).select(*bucket, F.ceil(F.col("count") / tile).alias("tiles")))
    if large.count() <= BROADCAST_BUCKETS:
        large = F.broadcast(large)
    own = F.when(F.col("tiles").isNull(), 0).otherwise(F.pmod(F.xxhash64("id"), F.col("tiles"))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce(F.col("tiles").cast("int") - 1, F.lit(0)))
    placed = (encoded.select("*", F.posexplode("keys").alias("table", "key")).join(large, bucket, "left")
              .withColumn("tile", own).withColumn("other", F.explode(others))
              .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))
              .drop("tiles", "other"))
    return (placed.repartition(*task).sortWithinPartitions(*task).mapInPandas(search, "a long, links long, b long"))


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """Links of every vector with those at a cosine of at least ``cosine``.

    Returns, one row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable) and kept (whether it is this row's).
    Equal vectors are compared once. Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, nor do vectors of different
    lengths. A null vec_id has no component of its own. Other columns are ignored.
    """
    ship_package(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    items = cut_lineage(rows.filter("embedding is not null").groupBy("embedding")
                        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).filter("id is not null"))
    links = cut_lineage(bucket_links(items, *table_shape(items.count(), cosine), cosine, tile))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    classes = (items.join(counts, "id", "left").join(components, "id", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
