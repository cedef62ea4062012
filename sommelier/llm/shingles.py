"""Texts as sets of hashed word shingles."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
# Bytes of text hashed at once.
PART_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for ``size`` exponents at least."""
    if len(_powers["up"]) < size:
        size = max(size, 1 << 16)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word: runs without ASCII white space, A-Z read as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    space = _SPACE[data]
    found, at = [], 0
    while at < len(data):
        end = min(at + PART_BYTES, len(data))
        if end < len(data):
            cut = np.flatnonzero(space[end:])
            end = end + int(cut[0]) if len(cut) else len(data)
        gap = np.r_[True, space[at:end], True]
        starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        up, down = _power_tables(end - at)
        sums = np.r_[np.uint64(0), np.cumsum((_LOWER[data[at:end]] + np.uint64(1)) * up[:end - at])]
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingles of ``width`` words; a shorter text is one shingle, no words are none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, np.uint64)
    for i in range(width):
        joined = mix(joined * np.uint64(BASE) + words[i:i + count])
    return np.unique(joined)
