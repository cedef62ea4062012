"""Near-duplicate vectors against the cosines of all pairs."""

import os

import numpy as np

from sommelier.llm import embedding_duplicates as near


def expected(rows):
    ids = [i for i, _ in rows]
    usable = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for _, v in rows]
    links = {k: set() for k in range(len(rows))}
    for a in range(len(rows)):
        for b in range(a):
            if usable[a] and usable[b] and len(rows[a][1]) == len(rows[b][1]):
                x, y = (np.array(rows[k][1], float) for k in (a, b))
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.95:
                    links[a].add(b)
                    links[b].add(a)
    result = []
    for k in links:
        seen, todo = {k}, [k]
        while todo:
            todo += [n for n in links[todo.pop()] if n not in seen and not seen.add(n)]
        least = min(ids[n] for n in seen)
        result.append((ids[k], len(links[k]), least, ids[k] == least))
    return sorted(result)


def test_made_up_vectors(spark):
    random = np.random.default_rng(5)
    rows = []
    for center in random.standard_normal((6, 24)):
        rows += [(center + random.standard_normal(24) * spread).tolist() for spread in [0, 0, .05, .1, .2, .25, .3] * 4]
    rows += [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [0.0] * 23, [2.0], [3.0],
             [-1.0], [1e200] * 24, [1e-200] * 24]
    rows = [(i + 3, v) for i, v in enumerate(rows)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n_links int")
    finite = [(i, v if v is None or None in v or not v or not np.isfinite(v).all() else (np.array(v) / (np.abs(v).max() or 1)).tolist())
              for i, v in rows]
    assert sorted(map(tuple, near.near_duplicate_vectors(table).collect())) == expected(finite)
    assert near.near_duplicate_vectors(table.limit(0)).count() == 0


def test_large_groups_are_compared_in_tiles(spark):
    random = np.random.default_rng(8)
    center = random.standard_normal(16)
    rows = [(i, (center + random.standard_normal(16) * .12).tolist()) for i in range(150)]
    rows += [(i, random.standard_normal(16).tolist()) for i in range(150, 200)] + [(200, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = expected(rows)
    assert sorted(map(tuple, near.near_duplicate_vectors(table, tile=20).collect())) == want
    assert max(links for _, links, _, _ in want) > 100


def test_recall_on_the_embeddings_table(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/embeddings.parquet")
    rows = table.select("vec_id", "embedding").orderBy("vec_id").collect()
    unit = np.array([r.embedding for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in near.near_duplicate_vectors(table).collect()}
    found = np.array([got[r.vec_id] for r in rows])
    assert (found <= want).all() and found.sum() >= 0.99 * want.sum()
