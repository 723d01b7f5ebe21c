"""Nearest points of the E8 lattice, used as hash cells for vectors."""

from __future__ import annotations

import numpy as np


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even coordinate sum (the lattice D8)."""
    point = np.rint(x)
    gap = x - point
    odd = np.flatnonzero(point.sum(-1) % 2)
    worst = np.abs(gap[odd]).argmax(-1)
    point[odd, worst] += np.where(gap[odd, worst] >= 0, 1, -1)
    return point


def nearest_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of 8 coordinates, the nearest E8 point and the nearest one of the other half.

    E8 is D8 together with D8 shifted by one half in every coordinate. The second point
    is a neighbouring cell of the first. Both are returned doubled, as whole numbers.
    """
    whole, half = 2 * _nearest_even(x), 2 * _nearest_even(x - 0.5) + 1
    nearer = ((2 * x - whole) ** 2).sum(-1) <= ((2 * x - half) ** 2).sum(-1)
    best = np.where(nearer[:, None], whole, half).astype(np.int64)
    return best, np.where(nearer[:, None], half, whole).astype(np.int64)
