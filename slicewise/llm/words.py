"""Words of a text as byte positions and 64-bit hashes, computed in numpy.

A word is a run of bytes other than the space and the bytes 9 to 13. Hashes of
words and of word sequences are polynomials modulo 2**64, so every sequence of
a given length in a text comes from one running sum.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of the base, kept between calls and grown by doubling."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(4096, 1 << (n - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word; equal words have equal hashes."""
    total = np.zeros(len(data) + 1, np.uint64)
    values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    np.cumsum(values * _power(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of `length` consecutive words, by the run's first word."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * _power(_BASE, n), out=total[1:])
    return mix((total[length:] - total[: n + 1 - length]) * _power(_INVERSE, n + 1)[: n + 1 - length])


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest value in every window of `width`; the first one on a tie."""
    n = len(values) - width + 1
    if n < 1:
        return np.zeros(0, np.int64)
    best = np.arange(len(values))
    span = 1
    while span < width:
        step = min(span, width - span)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best[:n]


def deal_into_blocks(docs: DataFrame, text: str, *key: str) -> tuple[DataFrame, int]:
    """Add `block`, a number that deals the rows evenly into groups of about 2 MB of text.

    The key columns say which rows belong together. The number of blocks grows
    with the table, so a block fits in one task at any size. Also returns the
    number of characters of all texts.
    """
    size = docs.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    blocks = max(48, size // 2_000_000)
    return docs.withColumn("block", F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int")), size
