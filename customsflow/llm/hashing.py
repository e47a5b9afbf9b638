"""Hashes of many substrings at once.

With powers p of an odd base, the sum of byte[i] * p[i] over a substring,
divided by the power at its start, depends on its bytes alone.  All substrings
of a text therefore get their hashes from one running sum.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def substring_hashes(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``symbols[start:stop]``; equal substrings have equal hashes wherever they stand."""
    power, inverse = _powers(max(12, len(symbols).bit_length()))
    weighed = (symbols.astype(np.uint64) + np.uint64(1)) * power[:len(symbols)]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighed)))
    return mixed((sums[stops] - sums[starts]) * inverse[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values, by sorting (np.unique alone takes many times as long)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]
