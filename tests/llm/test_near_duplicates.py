"""Near duplicates against a comparison of all pairs of full sets."""

import os
import random
import re

import pytest

from sommelier.llm import near_duplicates as near


def shingle_set(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width):
    """Components by comparing every pair."""
    sets = [(i, shingle_set(t, width)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and min(len(a), len(b)) * 100 >= 80 * max(len(a), len(b)) \
                    and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {(i, len(s), find(i), find(i) == i) for i, s in sets}


def edited(pick, words, share):
    return " ".join(pick.choice(["X", "y", "zz"]) + str(pick.random()) if pick.random() < share else w for w in words)


@pytest.mark.parametrize("width, tile", [(2, 128), (5, 7)])
def test_small_rows_match_all_pairs(spark, monkeypatch, width, tile):
    monkeypatch.setattr(near, "TILE_ITEMS", tile)
    pick = random.Random(width)
    base = [[pick.choice("abcdefghij") + str(pick.randrange(90)) for _ in range(120)] for _ in range(4)]
    texts = [edited(pick, b, share) for b in base for share in [0, 0, .005, .01, .02, .03, .04, .06, .1] * 3]
    texts += [None, "", " \n", "One", "one", "ONE ", "É", "é", "two words", "Two\twords", "long " * 20000]
    pick.shuffle(texts)
    rows = list(enumerate(texts, 5))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    assert {tuple(r) for r in near.near_duplicates(docs, width).collect()} == expected(rows, width)


def test_documents_table(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in near.near_duplicates(docs, 2).collect()} == expected(rows, 2)


def test_empty_table_null_ids_and_repeats(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d"), (None, None)],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 4, False), (4, 4, True), (4, 4, True), (None, None, False),
                                           (None, None, False)], key=str)
    assert near.near_duplicates(docs.limit(0)).count() == 0
