"""Exact duplicates by naming blocks of text.

Texts are cut into blocks of fixed size and equal blocks get the same integer as
their name: the block's rank among the sorted blocks of its bucket. Adjacent
names are paired, the pairs are named in the same way, and so on until every
document is left with one name. No step compares hashes in place of contents, so
two documents have the same name and number of blocks exactly when their texts
are equal.

Blocks that very many documents share are named apart, from a short list, and
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sommelier.session import scratch_path

BLOCK_BYTES = 4096
BUCKETS = 1 << 24
# At most so many keys are named apart, each with so many rows at least.
HOT_KEYS, HOT_ROWS = 1000, 1000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: str | Column) -> Column:
    """The text with A-Z as a-z and everything else as it is; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def name_keys(rows: DataFrame) -> DataFrame:
    """Replace ``key`` by ``name``: a long that two rows share exactly when their keys are equal."""
    code = F.xxhash64("key")
    frequent = (rows.groupBy(code.alias("code")).count().filter(F.col("count") >= HOT_ROWS)
                .orderBy(F.desc("count"), "code").limit(HOT_KEYS).collect())
    hot = F.lit(None).cast("long")
    if frequent:
        keys = (rows.filter(code.isin([r.code for r in frequent])).groupBy("key").count()
                .orderBy(F.desc("count"), "key").limit(HOT_KEYS)
                .select("key", (-F.row_number().over(Window.orderBy("key"))).cast("long").alias("hot")))
        rows, hot = rows.join(F.broadcast(keys), "key", "left"), F.col("hot")
    spread = F.when(hot.isNull(), code).otherwise(F.xxhash64("row"))
    rows = (rows.withColumn("bucket", F.pmod(spread, F.lit(BUCKETS)))
            .withColumn("key", F.when(hot.isNull(), F.col("key"))))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("key"))
    return rows.withColumn("name", F.coalesce(hot, F.col("bucket") * (1 << 32) + rank)).drop("key", "bucket", "hot")


def exact_duplicates(docs: DataFrame, carry: tuple[Column, ...] = ()) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z.

    Returns, one row per input row: doc_id, the columns ``carry`` (computed from
    the input row), keep_id (doc_id of the row that stays), group_size and kept.
    The row with the largest doc_id stays; of rows that repeat it, one does. Null
    texts count as empty. A null doc_id comes before all others, so such a row
    stays only when no row of its group has an id. Intermediate tables are kept
    below the checkpoint folder.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "exact-duplicates")
    data = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("doc_id", *carry).alias("own"),
                       folded("text").cast("binary").alias("data"))
    total = F.greatest(F.ceil(F.octet_length("data") / BLOCK_BYTES), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), total - 1),
                         lambda i: F.substr("data", i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    blocks = (data.select("row", "own", total.alias("total"), F.posexplode(blocks).alias("at", "key"))
              .withColumn("own", F.when(F.col("at") == 0, F.col("own"))))
    name_keys(blocks).write.parquet(f"{path}/0")
    named = spark.read.parquet(f"{path}/0")
    heads = named.filter("at = 0").select("row", "own", "total", "name")

    longest = named.agg(F.max("total")).first()[0] or 1
    left, finished = named.filter("total > 1").select("row", "total", "at", "name"), None
    for step in range(1, (longest - 1).bit_length() + 1):
        half = F.floor(F.col("at") / 2).cast("int").alias("at")
        side = [F.coalesce(F.max(F.when(F.col("at") % 2 == i, F.col("name"))), F.lit(0)) for i in (0, 1)]
        pairs = left.groupBy("row", "total", half).agg(F.struct(*side).alias("key"))
        name_keys(pairs).write.parquet(f"{path}/{step}")
        named = spark.read.parquet(f"{path}/{step}")
        done = F.col("total") <= 1 << step
        tops = named.filter(done).select("row", F.col("name").alias("top"))
        finished = tops if finished is None else finished.union(tops)
        left = named.filter(~done)
    if finished is not None:
        heads = heads.join(finished, "row", "left").withColumn("name", F.coalesce("top", "name")).drop("top")

    groups = (heads.groupBy("total", "name")
              .agg(F.max(F.struct("own.doc_id", "row")).alias("keep"), F.count("*").alias("size")).filter("size > 1"))
    return heads.join(groups, ["total", "name"], "left").select(
        "own.*", F.when(F.col("size").isNull(), F.col("own.doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"))
