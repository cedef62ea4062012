"""Near-duplicate documents by MinHash bands and odd sketches.

1. Every text becomes a set of word shingles, described by MinHash samples: the
   samples in bands of ``ROWS`` are bucket keys, and all samples folded into a
   bitmap of parities are its odd sketch. Texts with equal sets are one item.
2. In each bucket the population count of two sketches' XOR estimates how many
   samples differ. Items that may be similar enough form candidate groups.
3. Inside a candidate group the full sets are compared. Large groups are cut
   into tiles that meet in pairs, so no task holds more than two tiles.

Buckets and groups pass on at most one link per item, never all pairs. Two
texts at the similarity limit share no band once in 300,000 times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.components import connected_components, cut_lineage, spanning_links, whole_groups
from sommelier.llm.shingles import mix, shingles
from sommelier.session import scratch_path, ship_package

WIDTH = 5
PERCENT = 80
BANDS, ROWS = 24, 4
SKETCH_BITS = 256
# Slack of the estimate: about four standard deviations of the samples.
SLACK = 0.17
# A tile holds this many items, or fewer when their sets are large.
TILE_ITEMS, TILE_SHINGLES = 128, 1_000_000

_SAMPLES = BANDS * ROWS
_FACTORS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def min_hashes(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    least = np.full(_SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 1 << 12):
        part = items[at:at + (1 << 12)]
        for i, factor in enumerate(_FACTORS):
            least[i] = min(least[i], (part * factor).min())
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in samples.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parities of how often each bit is named by a (function, sample) pair."""
    bits = mix(samples + np.arange(_SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1)


def most_odd_bits(similarity: float) -> float:
    """Expected XOR population count of two sketches at a similarity: each differing sample flips two bits."""
    flips = 2 * _SAMPLES * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)


def describe(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_hash, keys and sketch of every row; without words the last three are null."""

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                items = shingles(text, width)
                if len(items):
                    samples = min_hashes(items)
                    rows.append((len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(),
                                 band_keys(samples), odd_sketch(samples).tobytes()))
                else:
                    rows.append((0, None, None, None))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_shingles", "set_hash", "keys", "sketch"])], axis=1)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        signatures, "doc_id long, n_shingles long, set_hash binary, keys array<long>, sketch binary")


def candidate_links(items: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all items of a bucket whose sketches may be similar enough."""
    limit = most_odd_bits(percent / 100 - SLACK)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["key"]):
            ids, sizes = group["id"].to_numpy(), group["n_shingles"].to_numpy()
            sketches = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(group), -1)

            def near(item: int, others: np.ndarray) -> np.ndarray:
                odd = np.bitwise_count(sketches[others] ^ sketches[item]).sum(axis=1)
                small, large = np.minimum(sizes[others], sizes[item]), np.maximum(sizes[others], sizes[item])
                return (odd <= limit) & (100 * small >= percent * large)

            if links := spanning_links(len(group), near):
                yield pd.DataFrame({"a": ids[[a for a, _ in links]], "b": ids[[b for _, b in links]]})

    return (items.select(F.explode("keys").alias("key"), "id", "n_shingles", "sketch")
            .repartition("key").sortWithinPartitions("key").mapInPandas(search, "a long, b long").distinct())


def confirmed_links(docs: DataFrame, items: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between items of a group whose full sets are similar enough; they connect all such items."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["component", "first", "second"]):
            ids = group["id"].to_numpy()
            sets = [shingles(t, width) for t in group["text"]]
            sizes = np.array([len(s) for s in sets])
            ends = np.cumsum(sizes)
            names, numbers = np.unique(np.concatenate(sets), return_inverse=True)

            def near(item: int, others: np.ndarray) -> np.ndarray:
                own = np.zeros(len(names) + 1, np.int32)
                own[numbers[ends[item] - sizes[item]:ends[item]]] = 1
                shared = np.array([own[numbers[ends[o] - sizes[o]:ends[o]]].sum() for o in others])
                return 100 * shared >= percent * (sizes[others] + sizes[item] - shared)

            if links := spanning_links(len(group), near):
                yield pd.DataFrame({"a": ids[[a for a, _ in links]], "b": ids[[b for _, b in links]]})

    members = groups.join(items.select(F.col("id").alias("node"), "n_shingles"), "node")
    tiles = F.ceil(F.greatest(F.count("*") / TILE_ITEMS, F.sum("n_shingles") / TILE_SHINGLES))
    counts = members.groupBy("component").agg(tiles.alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    # With one tile an item meets itself's tile only; else its tile meets each other tile once.
    other = F.explode(F.when(F.col("tiles") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), F.col("tile"))))
    placed = (members.join(counts, "component").withColumn("tile", tile).withColumn("other", other)
              .select("node", "component", F.least("tile", "other").alias("first"),
                      F.greatest("tile", "other").alias("second")))
    key = ["component", "first", "second"]
    return (docs.select(F.col("doc_id").cast("long").alias("id"), "text")
            .join(placed, F.col("id") == F.col("node")).select("id", "text", *key)
            .repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked when their shingle sets share at least ``percent``
    of their union. Returns, one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable by links) and kept (whether the
    document is that one). Null or blank texts have no shingles and link with
    nothing. Rows that repeat a doc_id are one node of the graph; a null doc_id
    takes the component of an equal text, or null. Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "near-duplicates")
    describe(docs, width).write.parquet(path)
    described = spark.read.parquet(path)
    items = (described.filter("set_hash is not null").groupBy("set_hash")
             .agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "keys", "sketch")))
             .filter("id is not null"))
    groups = connected_components(candidate_links(items, percent))
    linked = connected_components(confirmed_links(docs, items.drop("keys", "sketch"), groups, width, percent))
    classes = (described.filter("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("node"))
               .join(linked, "node", "left")
               .select("set_hash", F.coalesce("component", "node").alias("component_id")))
    found = (described.select("doc_id", "n_shingles", "set_hash").join(classes, "set_hash", "left")
             .withColumn("component_id", F.when(F.col("set_hash").isNull(), F.col("doc_id"))
                         .otherwise(F.col("component_id"))))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
