"""Corpus jobs over a folder of parquet tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sommelier.llm import (
    chat_templates,
    collocations,
    decontamination,
    embedding_duplicates,
    exact_duplicates,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    token_files,
    toxicity,
)
from sommelier.llm import personal_data as finder
from sommelier.llm.labelled import held_out
from sommelier.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"),
                                        tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a corpus mixed to the sources' weights."""
    return mixing.mix_documents(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a token file; position, length and checksum as read back."""
    return write_and_index(_table(spark, folder, "documents"))


def write_and_index(docs: DataFrame) -> DataFrame:
    """Write documents to a new token file below the checkpoint folder and describe what it holds."""
    path = scratch_path(docs.sparkSession, "token-file")
    token_files.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return (token_files.read_tokens(docs.sparkSession, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe, from the output alone, what it holds.

    Per conversation: turns, the digest of their roles and texts, length and
    digest of what the loss mask covers, and the length of the formatted text.
    """
    back = chat_templates.read_conversations(chat_templates.format_conversations(conversations))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    scored = quality.score(docs, quality.fit(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by sets of two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark question, exactly or with other values, and which one."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data every document holds, and where."""
    return personal_data_digests(_table(spark, folder, "documents"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the checked spans, and all spans as ``kind:start:end``."""
    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("checked", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return finder.find_personal_data(docs).select(
        "doc_id", *map(count, finder.KINDS), F.sha2(listed("checked"), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("checked", "added"))).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return embedding_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one but for the case of A-Z, and which of them stays."""
    digest = F.sha2(exact_duplicates.folded("text"), 256).alias("text_sha256")
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"), (digest,)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
