"""Token counts against the SentencePiece library itself."""

import os

import pytest
import sentencepiece

from sommelier.llm import on_tables, token_counts

MODEL = on_tables.tokenizer_file("piece_bpe_32k.model")
ODD = ["", " ", "  two  spaces  ", "a" * 300, "ab" * 200 + " " * 40 + "z", "日本語テキスト 😀", "\x00é\n\t\r",
       "</s><s>[INST] made-up control strings", "▁▁x ▁", "supercalifragilistic" * 9,
       "==== ----    def f(x):\n        return x"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def transducer():
    with open(MODEL, "rb") as f:
        return token_counts.TokenTransducer(f.read())


@pytest.mark.parametrize("chunk", [1, 7, 1 << 16])
def test_any_chunking_gives_the_library_count(library, transducer, chunk):
    for text in ODD:
        assert transducer.count(text, chunk) == len(library.encode(text)), text


def test_a_fresh_state_table_changes_nothing(library, transducer, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 5)
    assert [transducer.count(t, 11) for t in ODD] == [len(library.encode(t)) for t in ODD]


def test_documents_match_the_library(spark, library):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    counted = token_counts.count_tokens(docs, MODEL).collect()
    assert [r.n_tokens for r in counted] == [len(library.encode(r.text)) for r in counted]
    assert [r.n_bytes for r in counted] == [len(r.text.encode()) for r in counted]


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, 9), (1, None, 9), (None, "a b", 9), (2, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    counted = token_counts.count_tokens(docs, MODEL)
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in counted.collect()] == [
        (0, 0, False), (0, 0, False), (3, 2, False), (0, 0, False)]
    assert counted.limit(0).count() == 0
