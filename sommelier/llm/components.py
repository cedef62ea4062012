"""Connected components of a distributed graph, and searches inside small groups of it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); the component is its smallest node.

    Two steps alternate until nothing changes: every node passes the smallest
    node it sees on to its larger neighbours, then to its smaller ones. Each
    step costs a few shuffles of the edges and their number grows with the
    logarithm of the graph, whatever its shape.
    """
    edges = cut_lineage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .union(least.filter("a != least").select("a", F.col("least").alias("b"))))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = cut_lineage(smaller.union(least.select("a", F.col("least").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects among ``size`` items, at most one per item.

    ``near(i, others)`` says which of the others item i links with. Items that
    are reached already are not compared again.
    """
    links, left = [], np.arange(size)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            item = queue.pop()
            hit = near(item, left)
            links += [(item, other) for other in left[hit]]
            queue += list(left[hit])
            left = left[~hit]
    return links


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of two or more rows from batches that are sorted by ``key``."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(batch) else []
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                yield batch.iloc[start:end]
        rest = batch.iloc[starts[-1]:] if len(starts) else None
    if rest is not None and len(rest) > 1:
        yield rest
