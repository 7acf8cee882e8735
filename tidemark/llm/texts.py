"""Words, shingles and their 64-bit hashes, vectorised over one text at a time.

A word is a run of bytes other than space and the control characters 9 to 13, so
it is the same in UTF-8 bytes and in code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text so far."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up[:n], self.down[:n]


_TABLE = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where each word starts and ends (end exclusive)."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, bounds: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """One 64-bit hash per word, in order; equal words have equal hashes."""
    starts, ends = bounds or word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _TABLE.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbours in ``hashes``; empty when there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _TABLE.upto(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:n])


def shingles(data: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(data)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def read_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 texts of a string column, null read as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.large_binary()).to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task derives from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
