"""Embedding columns as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components beyond this size count as this size, so that distances and products fit a long.
LARGEST = 1 << 21


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def integer_matrix(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, a row per vector; what a vector lacks to ``width`` is 0."""
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out[np.arange(width) < lengths[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return out
