"""Positions along a Hilbert curve, which keeps near points near in one dimension."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each integer point (one row each, coordinates below ``2**bits``) on the Hilbert curve through the grid.

    Dimensions times ``bits`` may be 63 at most, so that keys fit a long.
    """
    x = points.T.astype(np.int64)
    dims = len(x)
    if dims * bits > 63:
        raise ValueError("dimensions times bits may be 63 at most")
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            set_here = (x[i] >> level & 1).astype(bool)
            swap = np.where(set_here, 0, (x[0] ^ x[i]) & low)
            x[i] ^= swap
            x[0] ^= np.where(set_here, low, swap)
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> level & 1)
    return key
