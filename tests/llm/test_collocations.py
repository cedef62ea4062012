"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from sommelier.llm import collocations as col


def expected(rows, least, top, percent=100):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]) for p, a in kept.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and 100 * a >= percent * counts[(p[0], *p[i:j])]}
    found = []
    for (lang, *words), a in kept.items():
        if (lang, *words) in inner:
            continue
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k in range(1, len(words)) for l, r in
                             [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])])
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("part, task, top", [(1 << 24, 1 << 20, 2000), (50, 40, 7)])
def test_small_rows_match_a_plain_count(spark, monkeypatch, part, task, top):
    monkeypatch.setattr(col, "PART_BYTES", part)
    monkeypatch.setattr(col, "TASK_SUFFIXES", task)
    pick = random.Random(part)
    words = ["the", "The", "new", "york", "York", "times", "of", "é", "É", "a\x00b", "a\x01", "a", "-", "|"]
    texts = ["".join(pick.choice(words) + pick.choice([" "] * 9 + ["\t", ", ", "\n", "  ", "!"])
                     for _ in range(pick.randrange(40))) for _ in range(80)]
    rows = [(pick.choice(["en", "fr", None, ""]), t) for t in [*texts, None, "", "...", "new york times of the " * 20]]
    rows += rows[:10]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    found = col.collocations(docs, least=4, top=top).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == expected(rows, 4, top)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert col.collocations(docs).count() == 0


def test_sorting_finds_all_frequent_beginnings():
    pick = random.Random(1)
    keys = [[pick.randrange(4) for _ in range(pick.randrange(1, 4))] for _ in range(300)]
    codes = col.np.array([k + [-1] * (3 - len(k)) for k in keys])
    n = col.np.array([pick.randrange(1, 4) for _ in keys])
    plain = Counter()
    for key, m in zip(keys, n):
        for size in range(1, len(key) + 1):
            plain[tuple(key[:size])] += m
    found = {tuple(keys[row][:size]): m for row, size, m in col.sort_suffixes(codes, n, 30)}
    assert found == {k: m for k, m in plain.items() if m >= 30}
