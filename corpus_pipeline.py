"""From raw documents to a training corpus in token files.

``STAGES`` lists the steps. Each takes (spark, docs, folder), where ``docs`` is
what the step before it kept and ``folder`` holds the tables of labels and
benchmark questions, and returns a DataFrame that is written before the next
step reads it. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sommelier.llm import decontamination, mixing, near_duplicates, on_tables, quality
from sommelier.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score(docs, model).filter("predicted = 1").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and of rows that repeat a doc_id.

    Documents without an id have no place in a group; of those with equal texts one stays.
    """
    copies = (near_duplicates.near_duplicates(docs).filter("doc_id is not null and component_id is not null and not kept")
              .select("doc_id").distinct())
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    once = left.filter("doc_id is not null").join(repeated, "doc_id", "left_anti").select(docs.columns)
    again = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return once.union(again).union(left.filter("doc_id is null").dropDuplicates(["text"]))


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents so that the sources have their weights."""
    return mixing.apply_mix(docs)


def token_file(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token ids and return the index of the files."""
    return on_tables.write_and_index(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("mixing", mixed_documents),
    ("token_files", token_file),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is kept below the checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
