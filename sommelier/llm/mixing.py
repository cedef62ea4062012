"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal length. Slot ``i`` maps the point
``frac(i / golden ratio)`` through the cumulative target weights to a source, so
any stretch of the mix holds the sources close to their weights, and the number
of its slots decides how much of a source is taken. The documents of a source, in
a shuffled order, form one stream of words that starts again when it ends; the
stream is cut into blocks, and slots and blocks meet by rank.

Ranks and positions are running totals over groups that may hold most of the
data, so each group is cut into about as many buckets as a bucket has rows:
totals run over the buckets first, then inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sommelier.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# Words in a slot: this many, or fewer where the mix would have too few slots.
SLOT_WORDS, SLOTS = 2048, 100_000
# Cells of the unit interval in which slots and source weights meet.
CELLS = 4096


def _running_total(rows: DataFrame, group: str, bucket: str, order: list[Column],
                   value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group."""
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    bases = (rows.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
             .withColumn("_base", F.coalesce(F.sum("_sum").over(
                 before.partitionBy(group).orderBy(bucket)), zero))
             .drop("_sum"))
    inside = F.coalesce(F.sum(value).over(before.partitionBy(group, bucket).orderBy(*order)), zero)
    return (rows.withColumn("_inside", inside).join(bases, [group, bucket])
            .withColumn(name, F.col("_base") + F.col("_inside")).drop("_base", "_inside"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its number, size, target words and interval of the unit line.

    Sources in code-point order, null last, take the weights in turn and share
    the words of all documents. A target never exceeds ``max_repeats`` times the
    source; what is cut off goes to the others by weight. In order of the level
    at which they fill up, the full sources come first, so the common level of
    the rest follows from running sums over the sources.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("_full_at", "source_no")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    most = F.col("source_size") * max_repeats
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumn("_weight", weight)
            .withColumn("_full_at", most / F.col("_weight"))
            .withColumn("_total", F.sum("source_size").over(everything))
            .withColumn("_level", (F.col("_total") - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
                        / F.sum("_weight").over(later))
            .withColumn("_common", F.min(F.when(F.col("_level") <= F.col("_full_at"),
                                                F.struct("_full_at", "source_no", "_level"))).over(everything))
            .withColumn("target", F.least(most.cast("double"), F.col("_common._level") * F.col("_weight")))
            .withColumn("_to", F.sum("target").over(Window.orderBy("source_no"))
                        / F.greatest(F.sum("target").over(everything), F.lit(1.0)))
            .withColumn("_from", F.coalesce(F.lag("_to").over(Window.orderBy("source_no")), F.lit(0.0)))
            .withColumn("_to", F.when(F.lead("source_no").over(Window.orderBy("source_no")).isNull(), 1.0)
                        .otherwise(F.col("_to")))
            .select("source", "source_no", "source_size", "target", "_from", "_to", "_rows", "_total"))


def slot_length(sources: DataFrame, slot_words: int = SLOT_WORDS) -> tuple[int, int]:
    """(words in a slot, number of slots) of a mix as large as all documents."""
    words = sources.agg(F.max("_total")).first()[0] or 0
    length = max(1, min(slot_words, words // SLOTS))
    return length, -(-words // length)


def slot_schedule(sources: DataFrame, slots: int, step: float = GOLDEN) -> DataFrame:
    """The mix's slots: (slot, source_no, rank within the source).

    The points follow each other by ``step``. A source with a target that no
    point falls on gets one slot at the end.
    """
    spark = sources.sparkSession
    point = F.col("slot") * step % 1.0
    cell = lambda c: F.least(F.floor(F.col(c) * CELLS), F.lit(CELLS - 1))
    wanted = sources.filter("target >= 1")
    cells = wanted.withColumn("cell", F.explode(F.sequence(cell("_from"), cell("_to"))))
    chosen = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("_point", point).withColumn("cell", cell("_point"))
              .join(cells.select("cell", "source_no", "_from", "_to"), "cell")
              .filter("_point >= _from and _point < _to").select("slot", "source_no"))
    missed = (wanted.join(chosen.select("source_no").distinct(), "source_no", "left_anti")
              .select((F.col("source_no") + slots).alias("slot"), "source_no"))
    bucket = F.floor(F.col("slot") / max(1, int(slots ** 0.5)))
    return _running_total(chosen.union(missed).withColumn("_bucket", bucket), "source_no", "_bucket",
                          [F.col("slot")], F.lit(1).cast("long"), "rank").select("slot", "source_no", "rank")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, size) of every document, kept in the shared checkpoint folder.

    ``size`` counts the words of the text; a null text has none. Later steps
    read these few bytes a document instead of the texts.
    """
    spark = docs.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()


def mix_blocks(sizes: DataFrame, sources: DataFrame, slot_words: int = SLOT_WORDS, step: float = GOLDEN,
               max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: for each slot, which words of which documents it holds.

    Columns: slot, row, doc_id, pass (how often the source has been used up before),
    first_word (position in the document), words.
    """
    numbered = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
                .select("row", "doc_id", "size", "source_no", "source_size",
                        F.xxhash64("doc_id", "size").alias("_order"),
                        F.ceil(F.sqrt("_rows")).alias("_buckets"))
                .withColumn("_bucket", F.pmod("_order", "_buckets")))
    placed = _running_total(numbered, "source_no", "_bucket", [F.col("_order"), F.col("row")],
                            F.col("size"), "_start")
    length, slots = slot_length(sources, slot_words)
    schedule = slot_schedule(sources, slots, step)
    ends = schedule.groupBy("source_no").agg((F.count("*") * length).alias("_slot_words"))
    end = F.least("_slot_words", F.col("source_size") * max_repeats)
    pass_start = F.col("pass") * F.col("source_size") + F.col("_start")
    pieces = (placed.filter("size > 0").join(ends, "source_no")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((end - 1) / F.col("source_size")))))
              .withColumn("_from", pass_start)
              .withColumn("_to", F.least(pass_start + F.col("size"), end))
              .filter("_from < _to")
              .withColumn("rank", F.explode(F.sequence(F.expr(f"_from div {length}"), F.expr(f"(_to - 1) div {length}")))))
    block_start = F.col("rank") * length
    first = F.greatest("_from", block_start)
    return (pieces.join(schedule, ["source_no", "rank"])
            .select("slot", "row", "doc_id", "pass", (first - F.col("_from")).alias("first_word"),
                    (F.least("_to", block_start + length) - first).alias("words")))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  slot_words: int = SLOT_WORDS, step: float = GOLDEN) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, size, source_size, target (of the source) and taken (words,
    repeats counted), one row per input row. A source comes within a few slots of
    its target. Texts without words take part with size 0; repeated rows are
    separate documents; an empty table gives no rows. Other columns of ``docs``
    are ignored.
    """
    sizes = document_sizes(docs)
    sources = source_targets(sizes, weights, max_repeats).checkpoint()
    taken = (mix_blocks(sizes, sources, slot_words, step, max_repeats)
             .groupBy("row").agg(F.sum("words").alias("taken")))
    return (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
            .join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def apply_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
              slot_words: int = SLOT_WORDS, step: float = GOLDEN) -> DataFrame:
    """The documents of the mix in the order of its slots: each whole, once for each pass that touches it.

    All columns are kept. Rows that share a doc_id appear together; documents
    without words are left out.
    """
    sizes = document_sizes(docs)
    sources = source_targets(sizes, weights, max_repeats).checkpoint()
    copies = (mix_blocks(sizes, sources, slot_words, step, max_repeats)
              .groupBy("doc_id", "pass").agg(F.min("slot").alias("slot")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    return (rows.join(copies, rows["doc.doc_id"].eqNullSafe(copies["doc_id"]))
            .repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id").select("doc.*"))
