"""Benchmark passages inside documents, found by SimHash over windows of the items' sizes.

Every place where a document shares a shingle with an item fixes one window: the item's
length in words, aligned on the shared shingle. A window's 64-bit SimHash is looked up
among the items' fingerprints. These are indexed by eight blocks of eight bits: of any
fingerprint within the radius, some block differs in at most radius / 8 bits, so trying
each block's neighbours finds them all. Candidates count only if the weighted Jaccard
similarity of their shingles, each weighing as often as it occurs, is high enough.

The benchmark is searched in slices of bounded size, each over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.stored import documents_of
from examflow.llm.words import SHINGLE_WORDS, join_hashes, split_words, text_blocks
from examflow.sources.tables import read_table

SIMILARITY = 0.75
RADIUS = 15
SLICE_BYTES = 8 << 20
BLOCKS = 8
FILTER_BITS = 20


def simhash(words: np.ndarray) -> np.uint64:
    """Each bit is that of most of the words."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * bits > len(words)).view(np.uint64)[0]


def shingle_counts(words: np.ndarray, size: int) -> Counter:
    return Counter(join_hashes(words, min(size, len(words))).tolist())


def weighted_similarity(a: Counter, b: Counter) -> float:
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


class Items:
    """Benchmark items with their fingerprints, indexed for search within a Hamming radius."""

    def __init__(self, ids: list, texts: list[str], size: int, radius: int):
        words = []
        for block in text_blocks(pa.array(texts, pa.string())):
            found = split_words(block)
            words += [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
        self.ids = [i for i, w in zip(ids, words) if len(w)]
        self.radius = radius
        words = [w for w in words if len(w)]
        self.counts = [shingle_counts(w, size) for w in words]
        self.prints = np.array([simhash(w) for w in words], dtype=np.uint64)
        # By shingle size (short items are one short shingle), where each shingle stands in items.
        self.places: dict[int, dict[int, set[tuple[int, int]]]] = {}
        for w in words:
            own = min(size, len(w))
            places = self.places.setdefault(own, {})
            for at, shingle in enumerate(join_hashes(w, own).tolist()):
                places.setdefault(shingle, set()).add((len(w), at))
        self.filters = {}
        for own, places in self.places.items():
            self.filters[own] = np.zeros(1 << FILTER_BITS, dtype=bool)
            self.filters[own][np.array(list(places), dtype=np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        values = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        self.blocks: list[dict[int, list[int]]] = [{} for _ in range(BLOCKS)]
        for item, row in enumerate(values.tolist()):
            for block, value in zip(self.blocks, row):
                block.setdefault(value, []).append(item)
        self.flips = [sum(1 << b for b in bits) for n in range(radius // BLOCKS + 1) for bits in combinations(range(8), n)]

    def within_radius(self, fingerprint: np.uint64) -> list[int]:
        """Every item whose fingerprint differs in at most ``radius`` bits."""
        found = set()
        for block, value in zip(self.blocks, np.array([fingerprint]).view(np.uint8).tolist()):
            for flip in self.flips:
                found.update(block.get(value ^ flip, ()))
        return [i for i in found if int(self.prints[i] ^ fingerprint).bit_count() <= self.radius]

    def windows(self, words: np.ndarray, hits: dict[int, np.ndarray]) -> set[tuple[int, int]]:
        """Word ranges of a text to compare, from the positions of its shared shingles."""
        found = set()
        for own, positions in hits.items():
            places = self.places[own]
            runs = join_hashes(words, own)
            for at in positions.tolist():
                for length, offset in places.get(int(runs[at]), ()):
                    start = max(0, at - offset)
                    found.add((start, min(len(words), max(start, at - offset + length))))
        return found


def _matches(items: Items, words: np.ndarray, hits: dict[int, np.ndarray], size: int,
             similarity: float) -> list[tuple]:
    best: dict[int, tuple] = {}
    for start, end in items.windows(words, hits):
        window = np.ascontiguousarray(words[start:end])
        counts = None
        for item in items.within_radius(simhash(window)):
            counts = counts or shingle_counts(window, size)
            value = weighted_similarity(counts, items.counts[item])
            if value >= similarity and (item not in best or (-value, start) < (-best[item][0], best[item][1])):
                best[item] = (value, start, end - start)
    return [(items.ids[item], *found) for item, found in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
               radius: int = RADIUS, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Documents that hold a benchmark item, whole or lightly edited.

    Words are split at white space, with A-Z lower-cased. Items shorter than a shingle
    match as a whole; items and documents without words (or with a null text) match
    nothing. Repeated items count once, repeated documents each time.

    Returns one row per document and item: ``doc_id, item_id, similarity, first_word,
    n_words`` (the most similar window, counted in words from 0).
    """
    known = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    slices = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // slice_bytes + 1
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for part in range(slices):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == part).toPandas().sort_values(["item_id", "text"])
        items = docs.sparkSession.sparkContext.broadcast(
            Items(rows["item_id"].tolist(), rows["text"].tolist(), size, radius))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for block in text_blocks(batch.column(1)):
                    out += [(batch.column(0)[block.first + row].as_py(), *match)
                            for row, match in _block_matches(items.value, block, size, similarity)]
                if out:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("doc_id", "item_id", "similarity", "first_word", "n_words"), r)) for r in out],
                        pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
                                   ("first_word", pa.int64()), ("n_words", pa.int64())]))

        leaks = texts.mapInArrow(search, schema)
        found = leaks if found is None else found.unionAll(leaks)
    return found


def _block_matches(items: Items, block, size: int, similarity: float) -> Iterator[tuple[int, tuple]]:
    words = split_words(block)
    hits: dict[int, dict[int, np.ndarray]] = {}
    for own, likely in items.filters.items():
        runs = join_hashes(words.hashes, own)
        at = np.flatnonzero(likely[runs >> np.uint64(64 - FILTER_BITS)])
        rows = np.searchsorted(words.bounds, at, side="right") - 1
        inside = at + own <= words.bounds[rows + 1]
        at, rows = at[inside], rows[inside]
        for row in np.unique(rows).tolist():
            hits.setdefault(row, {})[own] = at[rows == row] - words.bounds[row]
    for row, positions in sorted(hits.items()):
        own_words = words.hashes[words.bounds[row]:words.bounds[row + 1]]
        for match in _matches(items, own_words, positions, size, similarity):
            yield row, match


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` in every row of ``documents``."""
    return find_leaks(documents_of(spark, folder), read_table(spark, folder, "benchmark"))
