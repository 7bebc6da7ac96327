"""Word and shingle hashes of whole Arrow text columns, computed with NumPy.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z.
Hashes are 64-bit and equal on every machine. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A"): ord("Z") + 1] = _BYTE_VALUE[ord("a"): ord("z") + 1]
_SPACES = [0x20, *range(0x09, 0x0E)]
_BYTE_VALUE[_SPACES] = 0
_IN_WORD = np.ones(256, bool)
_IN_WORD[_SPACES] = False
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_WORD_FACTORS = _rng.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {}


def powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to twice the slice size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``most`` bytes of text, or a single longer row."""
    ends = text_offsets(column)
    first, n = 0, len(column)
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + most, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def text_offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each row's words begin in that list (one more entry than rows)."""
    n = len(column)
    offsets = text_offsets(column) if n else np.zeros(1, np.int64)
    if not n or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    sums = np.add.reduceat(_BYTE_VALUE[data] * powers_of(BASE, len(data)), at)
    return mix(sums * powers_of(BASE_INVERSE, len(data))[at]), np.searchsorted(at, offsets)


@dataclass
class Shingles:
    """Shingle hashes of some rows: row i has ``hashes[starts[i]:starts[i + 1]]``, in text order."""

    hashes: np.ndarray
    starts: np.ndarray

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.starts[row]: self.starts[row + 1]]


def shingles(column: pa.Array, width: int = SHINGLE_WORDS) -> Shingles:
    """All ``width``-word shingles of each row. A shorter text is one shingle; one without words has none."""
    words, starts = word_hashes(column)
    counts = np.diff(starts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_starts = np.concatenate([[0], np.cumsum(sizes)])
    if not len(words):
        return Shingles(np.zeros(0, np.uint64), out_starts)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        total += padded[k: k + len(words)] * _WORD_FACTORS[k]
    keep = np.ones(len(words), bool)
    for k in range(1, width):
        tails = starts[1:] - k
        keep[tails[tails >= starts[:-1]]] = False
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[starts[row]: starts[row + 1]]
        keep[starts[row]] = True
        total[starts[row]] = (own * _WORD_FACTORS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return Shingles(mix(total[keep]), out_starts)


def minima(values: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Least value of ``factor * hash`` (32 bits) in each non-empty range, one row per factor."""
    low = values.astype(np.uint32)
    out = np.empty((len(factors), len(starts)), np.uint32)
    product = np.empty_like(low)
    for i, factor in enumerate(factors):
        np.multiply(low, factor, out=product)
        out[i] = np.minimum.reduceat(product, starts)
    return out


def hash_factors(n: int, seed: int) -> np.ndarray:
    """``n`` odd 32-bit factors, one for each hash function of a family."""
    return np.random.default_rng(seed).integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
