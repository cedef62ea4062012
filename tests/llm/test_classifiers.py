"""The text classifiers: accuracy on labels they have not seen, and odd rows."""

import os
import random
from zlib import crc32

import pytest

from sommelier.llm import on_tables, quality, toxicity

SCHEMA = "doc_id long, text string, score int"


def unseen(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def made():
    """Invented texts: every third is rude, every fifth is a run of symbols."""
    pick = random.Random(1)
    words = ["".join(pick.choice(["an", "the", "or", "ing", "st", "ou"]) for _ in range(pick.randint(1, 4)))
             for _ in range(400)]
    rows = []
    for i in range(600):
        text = [pick.choice(words) for _ in range(40)]
        if i % 3 == 0:
            text[pick.randrange(40)] = pick.choice(["blockhead", "nitwit", "dumbo"])
        if i % 5 == 0:
            text = [w + "###" for w in text]
        rows.append((i, " ".join(text), int(i % 5 != 0), int(i % 3 == 0)))
    return rows


@pytest.mark.parametrize("classifier, column, least", [(toxicity, 3, 0.93), (quality, 2, 0.97)])
def test_unseen_labels_and_odd_rows(spark, made, classifier, column, least):
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in made], "doc_id long, quality int, toxic int")
    odd = [(None, None, 1), (7000, "", 1), (7001, "12 34", 1), (7002, "the " * 90000, 1), (7002, "the " * 90000, 1)]
    docs = spark.createDataFrame([(r[0], r[1], 1) for r in made] + odd, SCHEMA)
    rows = classifier.score(docs, classifier.fit(docs, labels)).collect()
    assert len(rows) == len(made) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    tried = [(r.predicted, made[r.doc_id][column]) for r in rows if r.doc_id is not None and r.doc_id < 7000
             and unseen(r.doc_id)]
    assert sum(p == y for p, y in tried) >= least * len(tried)


@pytest.mark.parametrize("classifier", [toxicity, quality])
def test_without_labels_every_score_is_the_same(spark, classifier):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 0)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert len({r.score for r in classifier.score(docs, classifier.fit(docs, labels)).collect()}) == 1
    assert classifier.score(docs.limit(0), classifier.fit(docs.limit(0), labels)).count() == 0


def test_quality_of_the_documents_table(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = on_tables.quality_scores(spark, folder).filter("held_out")
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(unseen(r.doc_id) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.98 * len(rows)


def test_toxicity_of_the_documents_table(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = on_tables.toxicity_scores(spark, folder).filter("held_out")
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    assert sum(toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.02 * (len(rows) - len(toxic))
