"""Token counts from a BPE vocabulary compiled into a finite-state transducer.

Greedy byte-pair encoding looks at a whole word before it decides, yet the last
token of every prefix depends on a bounded window only: the longest suffix that
may still grow into a vocabulary piece, and the last tokens at its positions.
Those windows are the states of a deterministic transducer. Its transitions
carry the change in the number of emitted tokens, so counting is one table
lookup per character and no token is ever built. States are compiled when a
text first reaches them and shared by all texts of a worker.

Long texts are cut into chunks. The effect of a chunk on any incoming state is
a small map (``ChunkMap``): between two characters that no piece contains side
by side the transducer forgets its past, so only the characters before the
first such point depend on the incoming state. Maps compose associatively and
are folded pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.session import ship_package

SPACE = "▁"
CHUNK_CHARS = 1 << 16
# Compiled states kept per worker; beyond it the table starts afresh, which
# costs time but no accuracy.
MAX_STATES = 300_000
_WINDOW = None  # key under which a state keeps its window


class ChunkMap(NamedTuple):
    """What a chunk does to an incoming state.

    ``head`` is the text before the first reset point, still to be read from
    the incoming state. ``tokens`` and ``end`` describe the rest; ``end`` is
    None when the chunk has no reset point.
    """

    head: str
    tokens: int
    end: dict | None


class TokenTransducer:
    """Counts tokens as the given SentencePiece BPE model would emit them."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto()
        proto.ParseFromString(model)
        normal, byte, user_defined = 1, 6, 4
        if (proto.trainer_spec.model_type != 2 or proto.normalizer_spec.name != "identity"
                or proto.normalizer_spec.remove_extra_whitespaces
                or any(p.type == user_defined for p in proto.pieces)):
            raise ValueError("only BPE models with the identity normalizer and no user-defined pieces")
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.byte_fallback = any(p.type == byte for p in proto.pieces)
        self.score = {p.piece: p.score for p in proto.pieces if p.type == normal}
        self.growing = {p[:k] for p in self.score for k in range(1, len(p))}
        self.adjacent = {p[k:k + 2] for p in self.score for k in range(len(p) - 1)}
        self.whole = {p for p in self.score if self._merge(p) == [p]}
        self.fits: dict[tuple[str, str], bool] = {}
        self._fresh()

    def _fresh(self) -> None:
        self.states: dict[tuple, dict] = {}
        self.start = self._state("", ((None, 0),))

    def _state(self, suffix: str, history: tuple) -> dict:
        key = (suffix, history)
        if key not in self.states:
            self.states[key] = {_WINDOW: key}
        return self.states[key]

    def _merge(self, text: str) -> list[str]:
        """Plain greedy merging: best score first, leftmost among equals."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.score), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, left: str | None, right: str) -> bool:
        """Whether ``right`` can stand after ``left`` in an encoding."""
        if left is None:
            return True
        pair = (left, right)
        if pair not in self.fits:
            self.fits[pair] = self._merge(left + right) == [left, right]
        return self.fits[pair]

    def _cost(self, token: str) -> int:
        return 1 if token in self.score or not self.byte_fallback else len(token.encode())

    def _compile(self, state: dict, char: str) -> tuple[dict, int]:
        """Add the transition for ``char``; returns (next state, change in tokens)."""
        suffix, history = state[_WINDOW]
        grown = suffix + char
        for size in range(len(grown), 0, -1):
            token = grown[-size:]
            before, tokens = history[size - 1]
            if (size == 1 or token in self.whole) and self._follows(before, token):
                break
        change = tokens + self._cost(token)
        keep = next((k for k in range(len(grown), 0, -1) if grown[-k:] in self.growing), 0)
        window = ((token, 0), *((t, n - change) for t, n in history[:keep]))
        if 0 < keep < len(grown) and grown[-keep - 1:-keep + 1 or None] not in self.adjacent:
            # Nothing merges across this point: what came before it is forgotten.
            window = (*window[:-1], (None, window[-1][1]))
        if len(self.states) > MAX_STATES:
            self._fresh()
        step = state[char] = (self._state(grown[len(grown) - keep:], window), change)
        return step

    def run(self, state: dict, text: str) -> tuple[dict, int]:
        """Read ``text`` from ``state``: (state after it, change in tokens)."""
        tokens = 0
        for char in text:
            try:
                state, change = state[char]
            except KeyError:
                state, change = self._compile(state, char)
            tokens += change
        return state, tokens

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The map of one chunk, read without knowing what stands before it."""
        for cut in range(1, len(chunk)):
            if chunk[cut - 1:cut + 1] not in self.adjacent:
                end, tokens = self.run(self.start, chunk[cut:])
                return ChunkMap(chunk[:cut], tokens, end)
        return ChunkMap(chunk, 0, None)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative."""
        if first.end is None:
            return ChunkMap(first.head + second.head, second.tokens, second.end)
        end, tokens = self.run(first.end, second.head)
        return ChunkMap(first.head, first.tokens + tokens + second.tokens,
                        end if second.end is None else second.end)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text, without begin or end tokens; null counts as empty."""
        if not text:
            return 0
        text = self.prefix + text.replace(" ", SPACE)
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        return self.run(self.start, maps[0].head)[1] + maps[0].tokens


_COMPILED: dict[int, TokenTransducer] = {}


def count_tokens(docs: DataFrame, model_path: str, text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row.

    A null text counts as empty (0 bytes, 0 tokens); repeated rows are counted
    each; columns of the same names are replaced. The model file is read once,
    on the driver, and sent to the workers (its size is fixed, not the data's).
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(model.value)
        if key not in _COMPILED:
            _COMPILED[key] = TokenTransducer(model.value)
        count = _COMPILED[key].count
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return (docs
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", tokens(text))
            .withColumn("over_limit", F.col("n_tokens") > limit))
