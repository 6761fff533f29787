"""Indexing along the Hilbert curve, a space-filling curve that steps between adjacent cells."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`. Coordinates must be below `2 ** bits`.

    Uses the method of J. Skilling, "Programming the Hilbert curve" (2004): undo the rotations
    and reflections level by level, interleave the bits, and decode the result as a Gray code.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
