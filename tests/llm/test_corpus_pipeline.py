"""The corpus pipeline: each stage's decisions take effect and clean documents stay."""

import random

import pytest

import corpus_pipeline

QUESTION = "how many of the 40 sheep does the farmer count twice before he goes to sleep at night"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: plain ones, one with junk, copies and a leaked question."""
    path = str(tmp_path_factory.mktemp("tables"))
    pick = random.Random(3)
    words = ["".join(pick.choice(["an", "the", "or", "ing", "st", "ou"]) for _ in range(3)) for _ in range(300)]
    text = lambda: " ".join(pick.choice(words) for _ in range(60))
    rows = [(i, text() if i % 4 else "### ".join(text().split()), "en", "ab"[i % 2], 0) for i in range(400)]
    rows += [(1000, rows[1][1], "en", "a", 0), (1001, rows[1][1] + " end", "en", "a", 0),
             (1002, f"{text()} {QUESTION} {text()}", "en", "b", 0), (1003, None, "en", "b", 0), (1004, "", None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(300)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_decide_and_keep_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        before, docs = docs, kept.cache()
        gone.append({r.doc_id for r in before.select("doc_id").collect()} - {r.doc_id for r in docs.collect()})
    assert {i for i in range(0, 400, 4)} <= gone[0] <= {*range(0, 400, 4), 1003, 1004}
    assert gone[1] == {1000, 1001}
    assert gone[2] == {1002}


def test_whole_run(spark, folder):
    index = corpus_pipeline.run(spark, folder).collect()
    assert index and [r.start for r in sorted(index, key=lambda r: r.start)][0] == 0
    assert {r.doc_id for r in index} <= {i for i in range(400) if i % 4} | {1003, 1004}


def test_odd_rows_pass_every_stage(spark, folder, tmp_path):
    """Repeated rows, missing ids and columns with unlucky names."""
    rows = [(1, "a b c", "x", 1)] * 3 + [(None, "one two three", "y", 1)] * 2 + [(None, None, None, None), (2, "", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies int")
    distinct = corpus_pipeline.distinct_documents(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in distinct) == [(0, ""), (0, "one two three"), (1, "a b c"), (2, "")]
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
