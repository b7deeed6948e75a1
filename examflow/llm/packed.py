"""Keys and their values dealt into slices of the key range, packed as plain numbers.

A row holds all entries that a task has for one slice, so that a shuffle moves few rows and
numpy reads them without a copy. Keys are hashes, so slices are of about equal size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def slice_bits(entries: int, most: int = 1 << 21) -> int:
    """Bits of the slice number with which about ``most`` of the entries fall into a slice."""
    return min(max((entries // most).bit_length(), 6), 16)


def deal(keys: np.ndarray, bits: int, /, **columns: np.ndarray) -> pa.Table:
    """One row for each slice with entries: its number ``slice`` and the packed columns."""
    number = (keys >> np.uint64(64 - bits)).astype(np.uint16)
    order = np.argsort(number, kind="stable")
    sizes = np.bincount(number, minlength=1 << bits)
    found = np.flatnonzero(sizes)
    ends = np.append(0, np.cumsum(sizes[found]))

    def pack(values: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(found), [None, offsets, pa.py_buffer(values[order])])

    return pa.table({"slice": pa.array(found, pa.int32()), **{c: pack(v) for c, v in columns.items()}})


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All numbers of a packed column, in one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
