"""Vectors of float arrays as checked, fixed-width binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, all components finite, and one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def width(vectors: DataFrame, vector: str) -> int:
    """The least power of two that holds the longest vector."""
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 1
    return 1 << max(0, longest - 1).bit_length()


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of float arrays as rows of doubles; shorter vectors are filled up with zeros."""
    size = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(size) and (size == dims).all():
        return flat.reshape(-1, dims)
    out = np.zeros((len(size), dims))
    out[np.arange(dims) < size[:, None]] = flat
    return out


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of every row, in n log n steps."""
    n, dims = rows.shape
    half = 1
    while half < dims:
        pair = rows.reshape(n, -1, 2, half)
        rows = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(n, dims)
        half *= 2
    return rows / np.sqrt(dims)


def rotated(rows: np.ndarray, seed: int) -> np.ndarray:
    """Rows under a pseudo-random rotation: three rounds of random signs and a Hadamard transform."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, rows.shape[1]))
    for s in signs:
        rows = hadamard(rows * s)
    return rows
