"""Texts of an Arrow batch as one byte array, with hashes of any span of it.

The operators on bytes and words work on whole batches at once. A batch is cut
into groups of whole texts of about ``GROUP_BYTES``, so that working arrays stay
small however many rows Spark hands over.

A span's hash is a polynomial over the bytes, modulo 2**64. Prefix sums of the
weighted bytes give the hash of every span in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 16
SEED = 20_240_601

_random = np.random.default_rng(SEED)
_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class _Powers:
    """Powers of a number modulo 2**64, computed as far as they are needed."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = np.uint64(pow(self.base, len(self.known), 2**64))
            self.known = np.concatenate([self.known, self.known * step])
        return self.known[:n]


_powers, _inverses = _Powers(_BASE), _Powers(_INVERSE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on every other."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class PrefixHashes:
    """Hash of any span of a byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers(len(data)), out=self.sums[1:])
        self.inverses = _inverses(len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverses[start]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverses[:n] if n > 0 else self.sums[:0]


def byte_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Row range, bytes and text bounds of each group; a null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + group_bytes, "right")) - 1)
        yield slice(first, last), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


#: Bytes 0x09 to 0x0D and 0x20.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every word: the longest runs without a separator, within one text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    rises = inside[1:] & ~inside[:-1]
    falls = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word that ends where the next text begins
    rises[cuts] = falls[cuts] = True
    start, end = np.flatnonzero(rises), np.flatnonzero(falls)
    return start, end, np.searchsorted(bounds, start, "right") - 1
