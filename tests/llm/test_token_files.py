"""Token files: round trip, order and access to single documents, against the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from sommelier.llm import on_tables, token_files
from sommelier.session import scratch_path

VOCABULARY = on_tables.tokenizer_file("byte_bpe_50k.json")
ODD = ["", None, " a  b\n c \n d", "x<|endoftext|> y", "it's  don't \t x   y ", "日本語\u3000 😀 \x1c a\x85 b", "word " * 30000]


def ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def check(spark, docs, monkeypatch=None):
    library = Tokenizer.from_file(VOCABULARY)
    path = scratch_path(spark, "test-tokens")
    token_files.write_tokens(docs, path, VOCABULARY)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for row in rows:
        assert row.start == start and row.n_tokens == len(ids(row))
        start += row.n_tokens
    order = [r.doc_id for r in rows]
    assert order == sorted(order, key=lambda i: (i is not None, i))
    expected = sorted((str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids + [0])
                      for r in docs.collect())
    assert sorted((str(r.doc_id), ids(r)) for r in rows) == expected
    return path, rows


def test_odd_texts_ids_and_columns(spark, monkeypatch):
    monkeypatch.setattr(token_files, "MAX_PIECES", 3)
    rows = [(n, t, 5) for n, t in enumerate(ODD)] + [(None, "no id", 5), (3, "same id", 5), (3, "same id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    path, _ = check(spark, docs)
    library = Tokenizer.from_file(VOCABULARY)
    assert token_files.read_document(spark, path, 6) == library.encode(ODD[6], add_special_tokens=False).ids + [0]
    assert token_files.read_document(spark, path, 0) == [0]
    assert token_files.read_document(spark, path, 99) is None


def test_documents_table(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    path, rows = check(spark, docs)
    assert token_files.read_document(spark, path, rows[7].doc_id) == ids(rows[7])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert check(spark, docs)[1] == []


def test_words_before_punctuation_are_encoded_once():
    with open(VOCABULARY, encoding="utf-8") as f:
        writer = token_files.IdWriter(f.read())
    library, searched = writer.tokenizer, []

    class Spy:
        def encode_batch_fast(self, texts, **options):
            searched.extend(texts)
            return library.encode_batch_fast(texts, **options)

    writer.tokenizer = Spy()
    # Made-up words: letters, alone and before punctuation or another line.
    text = "a stone, Stone. stöne!\nstone; stone"
    assert writer.ids([text, text]) == [writer._serialized(library.encode(text).ids + [0])] * 2
    assert sorted(searched) == sorted(["a", ",", ".", "!\nstone;"])


def test_mixed_white_space_letters_and_marks_match_the_library():
    with open(VOCABULARY, encoding="utf-8") as f:
        writer = token_files.IdWriter(f.read())
    # Random made-up texts.
    parts = [*"ab  \n\t.,'s1²½éßÀ×÷ɐдא中́　\x1c\x85_", "I'm", "'re", "\n\n", "\r\n", "<|endoftext|>"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(5000)]
    expected = writer.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert writer.ids(texts) == [writer._serialized(e.ids + [0]) for e in expected]


def test_the_driver_needs_no_tokenizer(spark, monkeypatch):
    made = []
    monkeypatch.setattr(token_files.IdWriter, "_serialized", lambda self, ids: made.append(ids))
    docs = spark.createDataFrame([(1, "a stone")], "doc_id long, text string")
    path = scratch_path(spark, "test-tokens")
    token_files.write_tokens(docs, path, VOCABULARY)
    assert not made and token_files.read_tokens(spark, path).first().n_tokens == 3
