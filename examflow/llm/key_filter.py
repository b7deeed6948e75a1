"""Table of bits that tells which hashes are surely not in a set of keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(keys: DataFrame, bits: int) -> np.ndarray:
    """Table of ``1 << bits`` bits with that of every ``key`` set; it may let others pass."""
    words = keys.groupBy(F.shiftrightunsigned("key", 64 - bits + 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - bits}) & 63 as int))")).alias("bits"))
    table = np.zeros(1 << bits - 6, dtype=np.int64)
    found = words.toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    place = keys.view(np.uint64) >> np.uint64(64 - (64 * len(table)).bit_length() + 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
