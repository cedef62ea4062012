"""Personal data against a plain search with the same patterns."""

import hashlib
import os
import re

from sommelier.llm import on_tables
from sommelier.llm import personal_data as personal

# All names and numbers are made up for the tests.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    spans = sorted((m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, p) in enumerate(PLAIN.items())
                   for m in re.finditer(p, text or "") if passes(k, m[0]))
    counts = [sum(s[1] == n for s in spans) for n in range(4)]
    return (*counts, hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest())


def check(docs):
    got = on_tables.personal_data_digests(docs).collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:6]) for r in got) == sorted(
        (str(r.doc_id), *expected(r.text)) for r in docs.select("doc_id", "text").collect())
    return got


def test_odd_texts(spark):
    texts = [None, "", "no data", "é😀 a@b.c_d@e.org, 1.2.3.4.5.6.7.8 256.1.1.1 001.0002.3.4", "x@y a.b+c@d-e.f.g@h.i",
             "4111 1111-1111 1111 then +1 (555) 010-9999.", "+49 30 123456 4111111111111111@mail.example 99999999999999999999.1.1.1",
             "4111111111111112 1-2 +1", "+" * 5000 + " ." * 5000, "1" * 20000, "a" * 20000 + "@", "12 " * 9000, "a.b@c" * 900,
             "(555) 010-9999 " * 3, "tel +1+1234567890 5500005555555559\n5500005555555559"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(3, texts[3], 1, "x"), (None, texts[5], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, kind string")
    check(docs)
    assert on_tables.personal_data_digests(docs.limit(0)).count() == 0


def test_documents_table(spark):
    rows = check(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet"))
    assert sum(r.n_email for r in rows) and sum(r.n_card for r in rows)


def test_trees_add_forms_that_usually_pass(spark):
    rows = [(i, f"call (030) +1 (555) 010-{1000 + i} now", 0) for i in range(60)]
    card = "5500 0055 5555 555"
    rows += [(100 + i, f"card {card}{9 if i else 8} end", 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    added = {r.doc_id: [(s.kind, s.start, s.end) for s in r.added] for r in personal.find_personal_data(docs).collect()}
    assert added[100] == [("card", 5, 24)] and not any(v for k, v in added.items() if k != 100)


def test_trees_add_phone_numbers_but_not_dates_or_amounts(spark):
    ways = ["Please call (555) 010-{} today.", "I am at (555) 010-{} most days.", "(555) 010-{}, ask for Ada",
            "Paid 12 500 {} on 2024-03-1{}.", "Order 2024{} of 2023-11-0{} came.", "Or +1 555 010 {} then."]
    texts = [way.format(1000 + i, i % 10) for i in range(100) for way in ways]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(docs)
    for r in personal.find_personal_data(docs).collect():
        found = [texts[r.doc_id][s.start:s.end] for s in r.added]
        assert found == ([f"(555) 010-{1000 + r.doc_id // 6}"] if r.doc_id % 6 < 3 else []), (texts[r.doc_id], found)


def test_cards_side_by_side_are_added(spark):
    card = "5500005555555559"
    texts = [f"it was {card} then"] * 50 + [f"both {card} {card} then", "the 1111111111111112 2222222222222223 lot"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.added] for r in personal.find_personal_data(docs).collect()}
    assert added[50] == [card, card] and sum(map(len, added.values())) == 2
