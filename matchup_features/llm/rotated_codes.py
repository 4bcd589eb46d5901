"""One-bit codes of randomly rotated vectors, with the factors that correct their estimates."""

from __future__ import annotations

from functools import cache

import numpy as np


def usable(values: list | None) -> bool:
    """Whether a vector takes part: not null, no null or non-finite component, not all zero."""
    if not values or None in values:
        return False
    vector = np.asarray(values, dtype=np.float64)
    return bool(np.isfinite(vector).all() and np.any(vector))


@cache
def rotations(dimensions: int, times: int, seed: int = 7) -> np.ndarray:
    """``times`` random rotations side by side: ``dimensions`` rows, ``times * dimensions`` columns."""
    random = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0] for _ in range(times)])


class Codes:
    """Signs of the rotated unit vectors, packed, and how well each code matches its vector.

    With x the unit vector, b its code scaled to unit length in each rotation and
    ``match`` = <b, x>, the mean of <b, q> / match over rotations estimates <x, q>
    without bias; its error shrinks with the root of the number of bits.
    """

    def __init__(self, vectors: np.ndarray, turned: np.ndarray):
        self.norms = np.linalg.norm(vectors, axis=1)
        self.units = vectors / self.norms[:, None]
        rotated = self.units @ turned
        self.dimensions, self.bits = vectors.shape[1], turned.shape[1]
        self.packed = np.packbits(rotated > 0, axis=1)
        self.match = np.abs(rotated).sum(axis=1) * np.sqrt(self.dimensions) / self.bits


def estimates(packed: np.ndarray, match: np.ndarray, bits: int, dimensions: int, turned_queries: np.ndarray) -> np.ndarray:
    """Estimated inner products of coded unit vectors (rows) with rotated unit queries (columns)."""
    signs = np.unpackbits(packed, axis=1, count=bits).astype(np.float32) * 2 - 1
    total = signs @ turned_queries.T.astype(np.float32)
    return total * (np.sqrt(dimensions) / bits) / match[:, None].astype(np.float32)


def error_bound(match: np.ndarray, bits: int, width: float) -> np.ndarray:
    """Half width of the confidence interval of an estimate, ``width`` standard errors."""
    return width * np.sqrt(np.maximum(0.0, 1 - match ** 2)) / match / np.sqrt(bits - 1)
