"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from gastoflow.llm.rolling import BYTE_VALUES, RangeHashes, mix

#: Byte values that read A-Z as a-z.
FOLDED = BYTE_VALUES.copy()
FOLDED[65:91] = BYTE_VALUES[97:123]
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ORDER = np.array([pow(0xD1342543DE82EF95, i + 1, 1 << 64) for i in range(64)], np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every word (a run of bytes that are no ASCII white space)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    starts_row = np.zeros(len(data) + 1, bool)
    starts_row[bounds] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_row))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_row))
    return np.searchsorted(bounds, first, "right") - 1, RangeHashes(data, FOLDED).of(first, end)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every row's distinct shingles of ``size`` words, in the order of their hashes.

    Returns the hashes, row by row, and the ``n + 1`` offsets between rows.  A
    row of fewer words has its whole sequence as one shingle; one without words
    has none.
    """
    row, words = word_hashes(data, bounds)
    counts = np.bincount(row, minlength=len(bounds) - 1)
    padded = np.append(words, np.zeros(size, np.uint64))
    at = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = counts[row] - at
    hashes = np.zeros(len(words), np.uint64)
    for i in range(size):
        hashes += np.where(i < left, padded[i:i + len(words)] * ORDER[i], np.uint64(0))
    kept = (left >= size) | (at == 0)
    row, hashes = row[kept], mix(hashes[kept] + np.minimum(left[kept], size).astype(np.uint64))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[:len(row)]
    return hashes[new], np.append(0, np.cumsum(np.bincount(row[new], minlength=len(bounds) - 1)))
