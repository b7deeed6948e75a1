"""Vectors of whole numbers from embedding columns, in SQL and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column, largest: int) -> Column:
    """True where a vector is there and all its entries are finite and below ``largest``.

    Entries beyond it are taken for damaged ones, like infinity. The caller sets it so that
    its own sums of whole numbers fit 64 bits.
    """
    # NaN counts as larger than any number, so the comparison leaves it out too.
    entries = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float(largest)), F.lit(False)))
    return F.coalesce(vector.isNotNull() & entries, F.lit(False))


def in_steps(vector: Column, steps: int, offset: int = 0) -> Column:
    """Each entry as a whole number of steps of ``1 / steps``, rounded down, plus an offset."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(steps)) * c.cast("double")) + F.lit(offset).cast("long"))


def longest(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Length of the longest vector in these list columns."""
    return max((pc.max(pc.list_value_length(c)).as_py() or 0 for c in columns), default=0)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int, fill: int = 0) -> np.ndarray:
    """Rows of a list column as an integer matrix; shorter vectors are filled up."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    out = np.full((len(vectors), width), fill, dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out
