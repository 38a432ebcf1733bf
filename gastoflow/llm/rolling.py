"""Hashes of byte ranges and words, for many texts at once.

The hash of a range is a polynomial of its bytes modulo 2**64, read off prefix
sums, so ranges of any length cost the same.  Equal bytes give equal hashes in
every process; 64 bits make a clash between different ranges negligible.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _power(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(20, int(n).bit_length()))[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class RangeHashes:
    """Hashes of any ranges of one byte array."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _power(BASE, len(data)), out=self.sums[1:])
        self.shift = _power(INVERSE, len(data) + 1)

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.shift[first] + (end - first).astype(np.uint64))

    def all(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.shift[:len(self.sums) - size] + np.uint64(size))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values
