r"""Benchmark questions in documents, also with other numbers, names or units.

Texts are split into words, and numbers, names (capitalised words) and units
become typed placeholders. What is left is a template; windows of ``WIDTH``
template words are hashed and joined with those of the benchmark. A second
template keeps names as lower-case words, so that a copy in other case matches.
Matching windows that lie on one line, at the same distance in document and
question, belong to one occurrence. Windows with other values count if the
slots of the occurrence are consistent: each value of the question stands for a
single value in the document. Windows with the same values always count.

Questions whose windows hold too few ordinary words for a template, and those
shorter than a window, are found by their exact lower-case words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
SHARE = 0.8
# Templates with fewer ordinary words than this say too little and are left out.
LEAST_WORDS = 3
# Benchmark windows that are copied to every executor at most; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
UNITS = ("%", "$", "€", "£", "percent", "dollars", "euros", "pounds", "cents", "mm", "cm", "m", "km", "inches", "feet",
         "yards", "miles", "mg", "g", "kg", "tons", "ml", "l", "liters", "litres", "gallons", "seconds", "minutes",
         "hours", "days", "weeks", "months", "years", "mph", "kmh")
# Characters for private use, which texts do not hold.
NAME, NUMBER, UNIT = "\ue001", "\ue002", "\ue003"


def _words(text: Column) -> Column:
    """Lower-case words; a mark before the first letter tells a capitalised one.

    Points and commas between digits belong to the number.
    """
    marked = F.regexp_replace(text, r"(?<!\p{L})(?=\p{Lu}\p{Ll})", NAME)
    border = rf"[^\p{{L}}\p{{N}}%$€£{NAME}.,]+|[.,](?!\p{{N}})|(?<!\p{{N}})[.,]"
    return F.array_remove(F.split(F.lower(marked), border), "")


def _plain(word: Column) -> Column:
    """The word without the mark of a capitalised one."""
    return F.translate(word, NAME, "")


def _kind(word: Column) -> Column:
    """The word itself or the placeholder of its type."""
    amount = F.ltrim(word, F.lit("$€£"))
    return (F.when(word.startswith(NAME), F.lit(NAME)).when((amount >= "0") & (amount < ":"), F.lit(NUMBER))
            .when(word.isin(*UNITS), F.lit(UNIT)).otherwise(word))


def _word_lists(texts: DataFrame, key: str) -> DataFrame:
    """(key, size, _words, _plain, _uncased, _kinds) of every text that has words."""
    kind = lambda word, uncased: F.when(word.startswith(NAME), F.lit(NAME)).otherwise(uncased)
    return (texts.select(key, _words(F.col("text")).alias("_words")).withColumn("size", F.size("_words"))
            .filter("size > 0")
            .withColumn("_plain", F.transform("_words", _plain))
            .withColumn("_uncased", F.transform("_plain", _kind))
            .withColumn("_kinds", F.zip_with("_words", "_uncased", kind)))


def _hashed(words: str, width: int = WIDTH) -> Column:
    """The hash of the words from ``position`` on; words past the end do not count."""
    return F.xxhash64(*(F.get(words, F.col("position") + i) for i in range(width)))


def _last(width: int) -> Column:
    return F.col("size") - width


def document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """(doc_id, position, template, words) of every window, one row for each form of it.

    The forms are both templates of ``WIDTH`` words, where a text of fewer words
    is a single window, and as many plain words as each of ``widths`` says.
    """
    forms = 2 + len(widths)
    form = F.col("_row") % forms
    template = F.when(form == 0, _hashed("_kinds")).otherwise(_hashed("_uncased"))
    if widths:
        template = F.when(form < 2, F.when(F.col("position") <= F.greatest(_last(WIDTH), F.lit(0)), template))
        for i, width in enumerate(widths, start=2):
            template = template.when(form == i, F.when(F.col("position") <= _last(width), _hashed("_plain", width)))
    positions = F.greatest(_last(min([WIDTH, *widths])), F.lit(0)) + 1
    return (_word_lists(docs, "doc_id")
            .select("*", F.explode(F.sequence(F.lit(0), positions * forms - 1)).alias("_row"))
            .withColumn("position", F.floor(F.col("_row") / forms).cast("int"))
            .select("doc_id", "position", template.alias("template"),
                    F.slice("_words", F.col("position") + 1, WIDTH).alias("words")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The windows by which each question is found.

    Columns: item_id, at, template, item_words, windows (their number) and width
    (how many plain words are hashed; null for templates).
    """
    ordinary = F.size(F.filter("words", lambda w: _kind(w) == w))
    windows = (_word_lists(benchmark.filter("item_id is not null"), "item_id")
               .select("*", F.explode(F.sequence(F.lit(0), F.greatest(_last(WIDTH), F.lit(0)))).alias("position"))
               .select("item_id", "position", "size", F.slice("_words", F.col("position") + 1, WIDTH).alias("words"),
                       F.array_distinct(F.array(_hashed("_kinds"), _hashed("_uncased"))).alias("templates"),
                       _hashed("_plain").alias("exact"))
               .withColumn("telling", ordinary >= F.least(F.lit(LEAST_WORDS), F.col("size"))))
    short = F.col("size") < WIDTH
    width = F.least("size", F.lit(WIDTH))
    by_item = windows.groupBy("item_id").agg(F.max("telling").alias("has_telling"))
    windows = windows.join(by_item, "item_id")
    by_template = (windows.filter("telling")
                   .select("item_id", "position", F.explode("templates").alias("template"), "words",
                           F.lit(None).cast("int").alias("width")))
    by_words = (windows.filter(short | ~F.col("has_telling"))
                .select("item_id", "position", F.col("exact").alias("template"), "words", width.alias("width")))
    found = by_template.union(by_words).distinct()
    counts = found.groupBy("item_id").agg(F.countDistinct("position").alias("windows"))
    return (found.join(counts, "item_id")
            .select("item_id", F.col("position").alias("at"), "template", F.col("words").alias("item_words"),
                    "windows", "width"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that hold a benchmark question, one row for each such pair.

    Columns: doc_id, item_id, coverage (share of the question's windows found)
    and changed (whether a number, name or unit differs). A pair counts from a
    coverage of ``share`` on. Null or empty texts hold nothing, an empty
    benchmark finds nothing; rows that share a doc_id count as one document;
    further columns are ignored.
    """
    wanted = benchmark_windows(benchmark)
    counts = {r.width: r["count"] for r in wanted.groupBy("width").count().collect()}
    widths = sorted(w for w in counts if w is not None)
    if sum(counts.values()) <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    pairs = F.filter(F.arrays_zip("item_words", "words"), lambda p: _kind(p.item_words) != p.item_words)
    slots = F.transform(pairs, lambda p: F.struct(_plain(p.item_words).alias("item"), _plain(p.words).alias("doc")))
    differs = lambda slots: F.exists(slots, lambda p: p.item != p.doc)
    same_line = (document_windows(docs, widths).join(wanted, "template").withColumn("slots", slots)
                 .groupBy("doc_id", "item_id", "windows", (F.col("position") - F.col("at")).alias("line"))
                 .agg(F.collect_set("at").alias("found"),
                      F.collect_set(F.when(~differs("slots"), F.col("at"))).alias("same"),
                      F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")))
    consistent = F.size(F.array_distinct(F.transform("slots", lambda p: p.item))) == F.size("slots")
    changed = consistent & differs("slots")
    return (same_line.withColumn("found", F.when(consistent, F.col("found")).otherwise(F.col("same")))
            .filter(F.size("found") > 0)
            .groupBy("doc_id", "item_id", "windows")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("found"),
                 F.max(changed).alias("changed"))
            .withColumn("coverage", F.col("found") / F.col("windows")).filter(F.col("coverage") >= share)
            .select("doc_id", "item_id", "coverage", "changed"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """The documents that hold no benchmark question, with their columns as they are."""
    leaks = find_leaks(docs, benchmark, share).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leak"]), "left_anti")
