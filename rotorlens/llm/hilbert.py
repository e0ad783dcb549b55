"""Hilbert space-filling curve, which orders the cells of a grid so that consecutive cells are adjacent."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, with `bits` bits per coordinate (Skilling, 2004)."""
    if coordinates.shape[1] * bits > 63:
        raise ValueError("a key holds at most 63 bits")
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys
