"""Leaked benchmark questions: exact, with other values, and texts that only look alike."""

import os
import re

from sommelier.llm import decontamination as leaks

QUESTION = "A train leaves Paris with 120 people and 35 of them get off in Lyon, how many stay on the train to Paris?"
OTHER = "The quick brown fox jumps over a lazy dog while the farmer counts his sheep twice every single night."
BENCHMARK = [(1, QUESTION, 0), (2, OTHER, 0), (3, None, 0), (4, "", 0), (5, "two words", 0), (None, OTHER, 0)]


def found(spark, texts, benchmark=BENCHMARK):
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(benchmark, "item_id long, text string, doc_id int")
    return {(r.doc_id, r.item_id): r.changed for r in leaks.find_leaks(docs, items).collect()}


def test_planted_questions(spark):
    swapped = QUESTION.replace("Paris", "Turin").replace("Lyon", "Milan").replace("120", "98").replace("35", "7")
    torn = QUESTION.replace("Paris with", "Turin with")
    texts = [(10, f"Before it all. {QUESTION} And after."), (11, f"so {swapped.upper()[:1]}{swapped[1:]} ok"),
             (12, f"{OTHER}\n{OTHER}"), (13, torn), (14, QUESTION[:50]), (15, None), (16, ""), (17, "two words!"),
             (18, "filler " * 50000 + OTHER), (None, OTHER), (19, "nothing to see here, move along please"),
             (12, f"{OTHER}\n{OTHER}")]
    assert found(spark, texts) == {(10, 1): False, (11, 1): True, (12, 2): False, (17, 5): False, (18, 2): False,
                                   (None, 2): False}


def test_copies_in_other_case_and_with_longer_numbers(spark):
    swapped = QUESTION.replace("120", "1,300").replace("35", "2.5")
    priced = "a box of red apples costs $5 and a box of green pears costs 3 more than that"
    texts = [(1, QUESTION.lower()), (2, QUESTION.upper()), (3, swapped), (4, f"see: {swapped.lower()}"),
             (5, QUESTION.replace("to Paris", "to paris")), (6, priced.replace("$5", "$2.50").replace("3", "1,300"))]
    assert found(spark, texts, [(1, QUESTION, 0), (2, priced, 0)]) == {
        (1, 1): False, (2, 1): False, (3, 1): True, (4, 1): True, (5, 1): False, (6, 2): True}


def test_questions_without_ordinary_words(spark):
    items = ["Who wrote Hamlet?", "What is 12 * 15?", "What is 25% of 80 dollars?", "Hamlet", "count 3 red apples",
             "Anna Ben Carl Dora 1 2 3 4"]
    texts = ["Quiz: who wrote Hamlet? Next one.", "So what is 12 * 15?", "Now, what is 25% of 80 dollars? Easy.",
             "Who wrote Faust?", "What is 12 * 16?", "Now, what is 25% of 90 dollars?", "count 5 red apples",
             "Please count 3 red apples", "Anna Ben Carl Dora 1 2 3 4 end", "Emil Finn Gerd Hans 5 6 7 8 end", "What is 12"]
    assert found(spark, enumerate(texts), [(i, t, 0) for i, t in enumerate(items)]) == {
        (0, 0): False, (0, 3): False, (1, 1): False, (2, 2): False, (6, 4): True, (7, 4): False, (8, 5): False}


def test_shuffled_join_finds_the_same(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BROADCAST_WINDOWS", 0)
    assert found(spark, [(1, QUESTION), (2, "x")]) == {(1, 1): False}


def test_empty_tables(spark):
    assert found(spark, []) == {} and found(spark, [(1, QUESTION)], []) == {}


def test_documents_table_against_plain_search(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    plain = lambda t: " " + " ".join(re.findall(r"\w+", t.lower())) + " "
    texts = [(r.doc_id, plain(r.text)) for r in docs.collect()]
    expected = {(d, r.item_id) for r in items.collect() for d, t in texts if plain(r.text) in t}
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()}
    assert expected and got == expected
    kept = leaks.remove_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in texts} - {d for d, _ in expected}
