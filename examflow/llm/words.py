"""Words, hashes and shingles of whole texts, computed on Arrow buffers with numpy.

A word is a run of characters other than space and the control characters 0x09 to
0x0D. Case folding, where asked for, maps only the letters A-Z. Both work on UTF-8
bytes, so no text is decoded. Every text is read whole; a batch is cut into blocks of
texts so that memory stays within a few times the larger of ``BLOCK_BYTES`` and the
longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[name] = np.multiply.accumulate(table)
    return table


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes, from which `span_hashes` reads any span."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table("up", _BASE, len(data) + 1)[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each byte span; equal bytes give equal hashes wherever they stand."""
    inverse = _power_table("down", pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block in reading order; ``bounds[i]:bounds[i + 1]`` are those of its text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null counts as an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split_words(block: Block, fold_case: bool = True) -> Words:
    """Find and hash the words of every text of a block."""
    data = _LOWER[block.data] if fold_case else block.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    # A word never runs on from one text into the next.
    cuts = block.offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    finishes[joined] = True
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finishes)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def join_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        factor = np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
        total += hashes[k:len(hashes) - size + 1 + k] * factor
    return mix(total)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; a text shorter than one shingle gives its whole sequence."""
    runs = join_hashes(words.hashes, size)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= size:
            found = np.sort(runs[low:high - size + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        else:
            yield join_hashes(words.hashes[low:high], high - low) if high > low else runs[:0]
