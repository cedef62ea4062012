"""Exact duplicates against a plain grouping of the texts."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sommelier.llm import exact_duplicates as exact


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[folded(text)].append(doc_id)
    return sorted((i, max(groups[folded(t)]), len(groups[folded(t)]), i == max(groups[folded(t)])) for i, t in rows)


@pytest.mark.parametrize("hot_rows", [1000, 3])
def test_small_rows_match_a_plain_grouping(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(exact, "BLOCK_BYTES", 8)
    monkeypatch.setattr(exact, "HOT_ROWS", hot_rows)
    pick = random.Random(3)
    texts = ["".join(pick.choice(["ab", "AB", "é", "É", " ", "12345678"]) for _ in range(pick.choice([1, 2, 9, 30])))
             for _ in range(60)]
    texts += [t.swapcase() for t in texts[:30]] + [t + "x" for t in texts[30:40]] + texts[50:]
    texts += [None, "", " ", "x" * 8, "x" * 16, "x" * 24, "X" * 24, "12345678" * 9, "12345678" * 10] * 2
    pick.shuffle(texts)
    rows = list(enumerate(texts, 7))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, name string, row int")
    found = exact.exact_duplicates(docs, (F.col("name"),)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found] == expected(rows)
    assert {r.name for r in found} == {"x"}


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert exact.exact_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b"), (3, "c" * 100_000), (4, "C" * 100_000)]
    found = exact.exact_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True),
        (3, 4, 2, False), (4, 4, 2, True)]
