"""Phrases whose words occur together more often than chance.

Counting works on suffixes: every word starts one, cut to ``LONGEST`` words.

1. Pairs of neighbouring words are counted by hash. The hashes of frequent pairs
   form a bitmap of fixed size; a suffix ends before the first pair that is not
   in it, since no longer phrase over that pair can be frequent. Two pairs with
   one hash only let a suffix run on, so counts stay exact.
2. The suffixes are dealt to tasks by ranges of their leading words, so equal
   beginnings lie together and a very common beginning spreads over many tasks.
3. Each task sorts pointers to its suffixes by three-way quicksort, word by word.
   The size of a partition of equal words is the count of a phrase. Partitions
   below the least count are given up. Only the beginnings of a task's first and
   last suffix may go on in another task; their counts are added up afterwards.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sommelier.llm.shingles import mix
from sommelier.session import scratch_path, ship_package

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
# Text that is split into words at once, and suffixes that a task sorts.
PART_BYTES = 1 << 22
TASK_SUFFIXES = 1 << 18
BITMAP_BITS = 27

# Inside phrases words are joined by the smallest byte, so that byte order is
# word order. A zero byte in a word takes the place of the space meanwhile.
_JOIN = b"\x00"
_SWAP = bytes.maketrans(b" \x00", b"\x00 ")
_BREAK = b"\xff"
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\x00\t.,;:!?\n\v\f\r",
                        b"abcdefghijklmnopqrstuvwxyz\x00 " + _BREAK * 10)
_PAIR = 1 << 32


def parts(texts: Iterator[str | None]) -> Iterator[bytes]:
    """The texts in parts of about ``PART_BYTES``, words between spaces, with a break between pieces."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(_READ).replace(_BREAK, b" \xff ")
        at = 0
        while len(data) - at > PART_BYTES and (cut := data.find(b" ", at + PART_BYTES)) >= 0:
            yield b" ".join([*held, data[at:cut]])
            held, size, at = [], 0, cut
        held += [data[at:], _BREAK]
        size += len(data) - at
        if size >= PART_BYTES:
            yield b" ".join(held)
            held, size = [], 0
    yield b" ".join(held)


def numbered(texts: Iterator[str | None], ahead: int) -> Iterator[tuple[list[bytes], np.ndarray, int]]:
    """(names, words as numbers, starts) for each part: ``ahead`` words follow the last start. 0 is a break."""
    rest = []
    for part in parts(texts):
        words = rest + part.split()
        yield *_numbers(words), max(0, len(words) - ahead)
        rest = words[max(0, len(words) - ahead):]
    yield *_numbers(rest + [_BREAK] * ahead), len(rest)


def _numbers(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    number = defaultdict(count().__next__)
    number[_BREAK]
    found = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    return list(number), found


def pair_hashes(names: list[bytes], words: np.ndarray, lang: str) -> np.ndarray:
    """32-bit hashes of each word with the next one."""
    seed = zlib.crc32(lang.encode())
    own = np.fromiter((zlib.crc32(n, seed) for n in names), np.uint64, len(names))[words]
    return mix(own[:-1] * np.uint64(_PAIR) + own[1:]) >> np.uint64(32)


def by_lang(batch: pd.DataFrame) -> Iterator[tuple[str, Iterator[str | None]]]:
    for lang, rows in batch.groupby("lang", sort=False):
        yield lang, iter(rows["text"])


def frequent_pairs(docs: DataFrame, least: int) -> bytes:
    """A bitmap that marks the hashes of all pairs of neighbouring words with ``least`` occurrences or more."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in by_lang(batch):
                for names, words, starts in numbered(texts, 1):
                    both = (words[:-1] > 0) & (words[1:] > 0)
                    both[starts:] = False
                    hashes, counts = np.unique(pair_hashes(names, words, lang)[both], return_counts=True)
                    yield pd.DataFrame({"pair": hashes.astype(np.int64), "n": counts})

    bit = F.shiftright("pair", 32 - BITMAP_BITS) + 1
    rows = (docs.mapInPandas(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least).groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in rows:
        bits = np.frombuffer(row.bits, np.uint8)
        bitmap[(row.bucket - 1) * len(bits):row.bucket * len(bits)] = bits
    return bitmap.tobytes()


def suffixes(docs: DataFrame, bitmap: Broadcast) -> DataFrame:
    """(lang, words, phrase, n): every word, and every suffix of two words or more that may be frequent."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            for lang, texts in by_lang(batch):
                for names, words, starts in numbered(texts, LONGEST - 1):
                    own = np.bincount(words[:starts], minlength=len(names))
                    own[0] = 0
                    seen = np.flatnonzero(own)
                    yield pd.DataFrame({"lang": lang, "words": 1, "phrase": [names[i] for i in seen], "n": own[seen]})
                    bit = (pair_hashes(names, words, lang) >> np.uint64(32 - BITMAP_BITS)).astype(np.int64)
                    near = (marked[bit >> 3] >> (bit & 7) & 1).astype(bool) & (words[:-1] > 0) & (words[1:] > 0)
                    at = np.flatnonzero(near[:starts])
                    columns, open_ = [words[at], words[at + 1]], np.ones(len(at), bool)
                    for i in range(1, LONGEST - 1):
                        open_ = open_ & near[np.minimum(at + i, len(near) - 1)]
                        columns.append(np.where(open_, words[np.minimum(at + i + 1, len(words) - 1)], -1))
                    found = pd.DataFrame(dict(enumerate(columns))).groupby(list(range(LONGEST)), sort=False).size()
                    swapped = [n.translate(_SWAP) for n in names]
                    phrases = [_JOIN.join([swapped[i] for i in key if i >= 0]) for key in found.index]
                    yield pd.DataFrame({"lang": lang, "words": 2, "phrase": phrases, "n": found.to_numpy()})

    return docs.mapInPandas(cut, "lang string, words int, phrase binary, n long")


def sort_suffixes(codes: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, words, count) of every beginning of at least ``least`` occurrences; ``codes`` has -1 after the last word.

    Rows are pointers. Each partition is split by one word into smaller, equal
    and larger; the equal ones go on with the next word.
    """
    left = [(np.arange(len(codes)), 0)]
    while left:
        rows, depth = left.pop()
        if n[rows].sum() < least:
            continue
        words = codes[rows, depth]
        pivot = words[len(words) // 2]
        left += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        equal = rows[words == pivot]
        size = n[equal].sum()
        if pivot >= 0 and size >= least:
            yield equal[0], depth + 1, size
            if depth + 1 < codes.shape[1]:
                left.append((equal, depth + 1))


def phrase_counts(found: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of two words or more that occur ``least`` times at least."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"lang": [], "phrase": [], "n": []}), *batches], ignore_index=True)
        if not len(rows):
            return
        number = defaultdict(count().__next__)
        keys = [(lang.encode(), *phrase.split(_JOIN)) for lang, phrase in zip(rows["lang"], rows["phrase"])]
        codes = np.full((len(keys), LONGEST + 1), -1, np.int64)
        lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        codes[np.arange(LONGEST + 1) < lengths[:, None]] = [number[w] for key in keys for w in key]
        n = rows["n"].to_numpy(np.int64)
        edges = {}
        for key in (min(keys), max(keys)):
            own = [number[w] for w in key]
            for size in range(3, len(key) + 1):
                edges[key[:size]] = n[(codes[:, :size] == own[:size]).all(axis=1)].sum()
        counts = {keys[row][:size]: total for row, size, total in sort_suffixes(codes, n, least) if size > 2} | edges
        yield pd.DataFrame({"lang": [k[0].decode() for k in counts],
                            "phrase": [_JOIN.join(k[1:]).translate(_SWAP) for k in counts], "n": counts.values()})

    tasks = max(1, -(-found.count() // TASK_SUFFIXES))
    return (found.select("lang", "phrase", "n").repartitionByRange(tasks, "lang", "phrase")
            .mapInPandas(search, "lang string, phrase binary, n long")
            .groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, percent: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose parts attract each other most.

    Words are runs without space and tab, A-Z read as a-z; phrases do not cross
    punctuation or line ends. For a phrase that occurs ``a`` >= ``least`` times,
    cut into parts that occur ``l`` and ``r`` times among the language's ``n``
    words, the score is floor(1000*a*n / (l*r)); the cut with the lowest score
    counts, the first one on ties. A phrase inside a longer one that occurs at
    least ``percent`` hundredths as often is left out. Returns lang, rank (from 1:
    by score, then a, both falling, then phrase), phrase, a, l, r, n and score.

    A null ``lang`` is ``und``, a null text is empty, repeated rows all count and
    further columns are ignored. Intermediate tables are kept below the
    checkpoint folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bitmap = spark.sparkContext.broadcast(frequent_pairs(docs, least))
    path = scratch_path(spark, "collocations")
    suffixes(docs, bitmap).write.partitionBy("words").parquet(f"{path}/suffixes")
    bitmap.destroy()
    found = spark.read.schema("lang string, phrase binary, n long, words int").parquet(f"{path}/suffixes")
    words = (found.filter("words = 1").groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
             .agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = phrase_counts(found.filter("words > 1"), least)
    phrases.union(words.filter(F.col("n") >= least)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    return _best(_telling(_scored(counts, totals), percent), top)


def _scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, phrase, words, a, total and best (score, k, l, r) of every phrase of several words."""
    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = (counts.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1)
            .select("lang", "phrase", "words", F.col("n").alias("a"),
                    F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("first", part(F.lit(1), F.col("k")))
            .withColumn("rest", part(F.col("k") + 1, F.size("words") - F.col("k"))))
    parts_ = [counts.select("lang", F.col("phrase").alias(part_), F.col("n").alias(n))
              for part_, n in (("first", "l"), ("rest", "r"))]
    return (cuts.join(parts_[0], ["lang", "first"]).join(parts_[1], ["lang", "rest"]).join(totals, "lang")
            .withColumn("score", F.expr("(1000 * a * cast(total as decimal(19,0))) div (l * cast(r as decimal(19,0)))"))
            .groupBy("lang", "phrase", "words", "a", "total")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))


def _telling(scored: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases that hardly ever occur outside a longer one."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))))
    longer = (scored.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("outer")))
    return (scored.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("outer").isNull() | (100 * F.col("outer") < percent * F.col("a"))))


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` of each language, chosen among the first of each of many parts of it."""
    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    return (scored.withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r",
                    F.col("total").alias("n"), "best.score"))
