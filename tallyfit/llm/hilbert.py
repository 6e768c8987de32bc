"""Hilbert curve indexing in any number of dimensions (Skilling 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``. Coordinates must be less than ``2 ** bits``.

    Cells with consecutive indexes are adjacent. A cell's coordinates may use at most 63 bits in total.
    """
    axes = cells.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError(
            f"{len(axes)} coordinates of {bits} bits do not fit into one key"
        )
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper_half, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the Gray code of the Hilbert index.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
