"""Source mixing against a plain computation of the targets and of what each document gives."""

import os
import re
from collections import defaultdict

import pytest

from sommelier.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, taken int"


def targets(sizes, weights=(1, 2, 3), most=3):
    """Share all words by weight; hand what exceeds a cap to the others until none does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s: weight[s] for s in names if s not in full}
        share = {s: (total - sum(full.values())) * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: most * sizes[s] for s in share if share[s] > most * sizes[s] + 1e-6}
        if not over:
            return full | share
        full |= over


def check(rows, texts, slot_words=2048):
    """Every source comes within a few slots of its target."""
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t, _ in texts]
    sources = defaultdict(int)
    for n, (_, s) in zip(size, texts):
        sources[s] += n
    want = targets(sources)
    assert sorted(r.size for r in rows) == sorted(size)
    got, total = defaultdict(int), defaultdict(set)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        got[r.source_size, round(r.target, 3)] += r.taken
        total[r.source_size, round(r.target, 3)].add(r.target)
    expected = defaultdict(int)
    for s, t in want.items():
        expected[sources[s], round(t, 3)] += int(t + 1e-6)
    slot = max(1, min(slot_words, sum(size) // mixing.SLOTS))
    for key, words in expected.items():
        assert abs(got[key] - words) <= 5 * slot, key


@pytest.mark.parametrize("slot_words", [3, 2048])
def test_small_mix_with_odd_rows(spark, slot_words):
    texts = ([("one two three four", "big")] * 40 + [("a b", "tiny"), (None, "tiny"), ("", None), ("x\ty\nz", None)]
             + [("long " * 500, "mid")] + [(" ", "blank")])
    docs = spark.createDataFrame([(i // 2, t, "en", s, 7) for i, (t, s) in enumerate(texts)], SCHEMA)
    check(mixing.mix_documents(docs, slot_words=slot_words).collect(), texts, slot_words)


def test_documents_table_and_rerun(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    rows = mixing.mix_documents(docs).collect()
    check(rows, [(r.text, r.source) for r in docs.select("text", "source").collect()])
    assert sorted(rows) == sorted(mixing.mix_documents(docs).collect())


def test_slots_follow_the_weights_everywhere(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "en", "abc"[i % 3], 0) for i in range(900)], SCHEMA)
    sources = mixing.source_targets(mixing.document_sizes(docs)).cache()
    slots = mixing.slot_schedule(sources, 900).orderBy("slot").collect()
    assert len(slots) == 900
    for start in range(0, 900, 150):
        part = [r.source_no for r in slots[start:start + 150]]
        assert [abs(part.count(n) - 25 * n) <= 3 for n in (1, 2, 3)] == [True] * 3


def test_another_schedule_gives_another_mix(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "en", "abc"[i % 3], 0) for i in range(90)], SCHEMA)

    def taken(**schedule):
        return {r.source_size: r.taken for r in mixing.mix_documents(docs.filter(
            "source != 'c' or doc_id < 60"), **schedule).groupBy("source_size").sum("taken").toDF(
            "source_size", "taken").collect()}

    assert taken() != taken(step=0.5)


def test_applied_mix_is_in_slot_order(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "en", "abc"[i % 3], i) for i in range(900)],
                                 SCHEMA.replace("taken", "slot"))
    order = [r.source for r in mixing.apply_mix(docs).collect()]
    assert order != sorted(order)
    for start in range(0, len(order) - 150, 150):
        share = order[start:start + 150].count("c") / 150
        assert 0.35 < share < 0.65


def test_applied_mix_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x", 5), (2, "c " * 60, "en", "y", 5), (None, None, "en", "y", 5)],
                                 SCHEMA)
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.collect()]
    assert ids.count(2) == 1 and ids.count(1) == 3 and None not in ids
    assert mixing.apply_mix(docs.limit(0)).count() == 0
