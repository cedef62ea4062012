"""Token ids in files that give quick access to single short documents.

Every document is one zstandard frame, compressed with a dictionary shared by
the whole corpus, so that short documents compress well without their
neighbours. The dictionary is trained on serialized id arrays of a sample.

A token file is a folder of two Parquet tables:

- ``blocks``: documents in ascending doc_id order, packed into blocks of about
  ``BLOCK_BYTES``. ``data`` holds the frames back to back; ``doc_ids``,
  ``n_tokens`` and ``offsets`` (where each frame ends) are the index. ``part``
  and ``block`` give the order, ``tokens_before`` the tokens earlier in the part,
  ``dictionary`` the hash of the dictionary that decompresses the frames.
- ``dictionaries``: hash, bytes and the width in bytes of a serialized id.

Ids are little-endian unsigned integers and each document ends with ``END_ID``.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sommelier.session import ship_package

END_ID = 0
BLOCK_BYTES = 1 << 20
LEVEL = 3
# The dictionary is trained on about this many documents, and on so many characters of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 110_000
# Texts encoded at once in a worker.
GROUP = 128
# Encoded pieces kept per worker; beyond it the table starts afresh.
MAX_PIECES = 1_200_000

BLOCKS = ("part int, block int, first_id long, last_id long, tokens_before long, doc_ids array<long>, "
          "n_tokens array<long>, offsets array<long>, data binary, dictionary string")
# A single space between two other characters always starts a new word for a
# byte-level tokenizer, so the text around it can be encoded apart.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
# Letters after a space are one word for it, up to the next ASCII character that is no letter.
STEM = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+(?=[\x00-@\[-`{-\x7f]|\Z)")


class WhiteSpaceMeets(Exception):
    """A text has spaces beside other white space, so single spaces do not tell where words start."""


class Pieces(dict):
    """Serialized ids by piece of text; a piece is encoded when it is first looked up.

    A piece stands for itself after a space. One that begins with a space stands
    for what follows it, without a space.
    """

    def __init__(self, writer: IdWriter):
        self.writer = writer

    def __missing__(self, piece: str) -> bytes:
        if piece != " " and (not piece or piece[-1].isspace() or piece[0] != " " and piece[0].isspace()):
            raise WhiteSpaceMeets
        stem = STEM.match(piece)
        if stem is None:
            ids = self.writer.encoded(piece[1:] if piece[0] == " " else " " + piece)
        elif stem.end() == len(piece):
            ids = self.writer.encoded_word(piece)
        else:
            ids = self[stem[0]] + self[" " + piece[stem.end():]]
        self[piece] = ids
        return ids


class IdWriter:
    """Serializes texts as token ids, encoding every distinct word only once."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.end = self._serialized([END_ID])
        config = json.loads(tokenizer_json)
        words = config["pre_tokenizer"] or {}
        self.by_word = (config["normalizer"] is None and words.get("type") == "ByteLevel"
                        and not words["add_prefix_space"] and words.get("use_regex", True)
                        and not any(" " in t["content"] or t["content"][0].isalpha() or t["lstrip"] or t["rstrip"]
                                    or t["single_word"] for t in config["added_tokens"]))
        self.tokenize = self.tokenizer.model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.space = self.as_bytes(" ")[0][0]
        self.known = Pieces(self)

    def _serialized(self, ids: list[int]) -> bytes:
        packed = array("H" if self.width == 2 else "I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def encoded(self, text: str) -> bytes:
        return self._serialized(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def encoded_word(self, letters: str) -> bytes:
        """The ids of letters after a space; as they are one word, the tokenizer need not search for words."""
        word = letters if letters.isascii() else self.as_bytes(letters)[0][0]
        return self._serialized([t.id for t in self.tokenize(self.space + word)])

    def _text(self, text: str) -> bytes:
        """All ids of a text, cut into pieces that can be encoded apart; the end id is not added."""
        if not self.by_word:
            return self.encoded(text)
        known = self.known
        pieces = text.split(" ")
        pieces[0] = " " + pieces[0]
        try:
            return b"".join(map(known.__getitem__, pieces))
        except WhiteSpaceMeets:
            return b"".join(known[p[1:]] if p[:1] == " " and not (p[1:2].isspace() or p[-1].isspace()) else self.encoded(p)
                            for p in BETWEEN_WORDS.split(text))

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """For each text all its ids and the end id; a null text is empty."""
        serialized = []
        for text in texts:
            if len(self.known) > MAX_PIECES:
                self.known.clear()
            serialized.append(self._text(text or "") + self.end)
        return serialized


@functools.lru_cache(maxsize=1)
def id_writer(tokenizer_json: str) -> IdWriter:
    """One writer per worker process, so that tasks share what it has encoded."""
    return IdWriter(tokenizer_json)


def train_dictionary(docs: DataFrame, tokenizer: Broadcast) -> Row:
    """``dictionary`` from the serialized ids of a bounded sample, and the ``width`` of an id.

    About ``SAMPLE_DOCUMENTS`` texts are drawn by a hash of their ids. The dictionary is empty
    when there is too little text. A worker trains it, so that the driver needs no tokenizer.
    """
    share = SAMPLE_DOCUMENTS / max(1, docs.count())
    sample = (docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * (1 << 40))
              .select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).filter("text > ''")
              .agg(F.collect_list("text").alias("texts")))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = id_writer(tokenizer.value)
        for batch in batches:
            for texts in batch["texts"]:
                try:
                    trained = zstandard.train_dictionary(DICTIONARY_BYTES, writer.ids(sorted(texts))).as_bytes()
                except zstandard.ZstdError:
                    trained = b""
                yield pd.DataFrame({"dictionary": [trained], "width": [writer.width]})

    return sample.mapInPandas(train, "dictionary binary, width int").first()


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Write the ids of every whole text below ``path``, which must not exist yet.

    Rows go out in ascending doc_id order, null ids first. A null or empty text
    is a document of the end id alone; repeated rows are written each; further
    columns are ignored; an empty table gives a file without blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    found = train_dictionary(docs, tokenizer)
    trained = bytes(found.dictionary)
    name = hashlib.sha256(trained).hexdigest()
    (spark.createDataFrame([Row(hash=name, dictionary=trained, width=found.width)],
                           "hash string, dictionary binary, width int")
     .coalesce(1).write.parquet(f"{path}/dictionaries"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = id_writer(tokenizer.value)
        squeeze = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(trained)).compress
        part, block, before = TaskContext.get().partitionId(), 0, 0
        ids, counts, frames, size = [], [], [], 0

        def serialize(texts: pd.Series) -> Iterator[bytes]:
            for at in range(0, len(texts), GROUP):
                yield from writer.ids(texts[at:at + GROUP].tolist())

        def packed() -> pd.DataFrame:
            return pd.DataFrame([{
                "part": part, "block": block, "first_id": ids[0], "last_id": ids[-1], "tokens_before": before,
                "doc_ids": ids, "n_tokens": counts, "offsets": np.cumsum([len(f) for f in frames]),
                "data": b"".join(frames), "dictionary": name}])

        for batch in batches:
            for doc_id, serialized in zip(batch["doc_id"].astype(object), serialize(batch["text"])):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                counts.append(len(serialized) // writer.width)
                frames.append(squeeze(serialized))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield packed()
                    before += sum(counts)
                    block, ids, counts, frames, size = block + 1, [], [], [], 0
        if ids:
            yield packed()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(pack, BLOCKS).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it. ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each part of the write, so the table is small enough to copy everywhere.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    starts = (blocks.groupBy("part").agg(F.sum(tokens).alias("tokens"))
              .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start")))
    stored = {r.hash: (r.dictionary, r.width) for r in spark.read.parquet(f"{path}/dictionaries").collect()}
    shared = spark.sparkContext.broadcast(stored)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = {k: (zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(d))).decompress, w)
                  for k, (d, w) in shared.value.items()}
        for batch in batches:
            for block in batch.to_pylist():
                decompress, width = expand[block["dictionary"]]
                data, counts, at = memoryview(block["data"]), block["n_tokens"], 0
                ids = []
                for end in block["offsets"]:
                    ids.append(np.frombuffer(decompress(data[at:end]), f"<u{width}").astype("<u4").tobytes())
                    at = end
                starts = block["start"] + np.concatenate([[0], np.cumsum(counts[:-1])]).astype("int64")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(starts), "part")
            .select("doc_ids", "n_tokens", "offsets", "data", "dictionary",
                    (F.col("part_start") + F.col("tokens_before")).alias("start"))
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, decompressing only its own frame; None when it is not in the file."""
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    start = F.when(at > 1, F.element_at("offsets", at - 1)).otherwise(0)
    found = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
             .filter((F.col("first_id").isNull() | (F.col("first_id") <= doc_id)) & (F.col("last_id") >= doc_id))
             .filter(F.array_contains("doc_ids", doc_id))
             .select(F.substring("data", (start + 1).cast("int"), (F.element_at("offsets", at) - start).cast("int"))
                     .alias("frame"), F.col("dictionary").alias("hash"))
             .join(spark.read.parquet(f"{path}/dictionaries"), "hash").first())
    if found is None:
        return None
    expand = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(found.dictionary)))
    return np.frombuffer(expand.decompress(bytes(found.frame)), f"<u{found.width}").tolist()
