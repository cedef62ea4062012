"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sommelier.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<double>, label int, score int"


def expected(rows, every, positives=5, negatives=5):
    usable = {i: ([math.floor(256 * x) for x in v], y) for i, v, y, _ in rows
              if i is not None and y is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (own, label) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, y) for i, (v, y) in usable.items()
                        if i != anchor and len(v) == len(own))
        for good, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and -80 * good <= -100 * s[0] <= -100 * good][:negatives]
            found |= {(anchor, positive, rank, i, -good, -bad) for rank, (bad, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block, group", [(2048, 256), (16, 3)])
def test_small_rows_match_all_scores(spark, monkeypatch, block, group):
    monkeypatch.setattr(hard, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard, "GROUP_ANCHORS", group)
    monkeypatch.setattr(hard, "PAGE_BLOCKS", 4)
    pick = random.Random(block)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + pick.gauss(0, .5) for c in pick.choice(centres)], pick.randrange(3), 0) for i in range(400)]
    rows += [(i, centres[0], i % 2, 0) for i in range(400, 440)]
    rows += [(500, None, 1, 0), (510, [], 1, 0), (520, [1.0, None], 1, 0), (530, [math.nan] * 6, 1, 0),
             (540, [math.inf] * 6, 1, 0), (550, centres[0], None, 0), (None, centres[0], 1, 0), (560, [0.0] * 6, 2, 0),
             (570, [1.0, 2.0], 1, 0), (580, [1.0, 2.0], 1, 0), (590, [1.0, 1.9], 0, 0)]
    table = spark.createDataFrame(rows + rows[:30], SCHEMA).repartition(3)
    found = hard.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows, 10)


def test_empty_table(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    places = hard.hilbert(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    path = cells[np.argsort(places)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
