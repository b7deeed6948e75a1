"""Documents whose word-shingle sets are near copies, found by a Jaccard metric-space join.

Jaccard distance is a metric, so a pivot splits its surroundings into regions that can
be joined on their own:

1. Documents with equal shingle sets collapse to one node; copies are never paired.
2. Two sets within the threshold share a shingle among the rarest few of each. The
   documents that share such a shingle form a neighbourhood, and its smallest node is
   their pivot. Every link therefore has both ends in the region of some pivot.
3. A region keeps the members that a histogram bound cannot rule out as partners.
4. Inside a region, distances to one member at a time join everything within the
   threshold. By the triangle inequality, members closer to it than the nearest
   outsider less the threshold have no partner outside, so only outsiders and the
   boundary go on to the next pivot. A region too large for one task is first split
   this way by distributed joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.stored import connected_components, documents_of, grouped_rows, store
from examflow.llm.words import SHINGLE_WORDS, mix, shingle_sets, split_words, text_blocks

PERCENT = 75
BIN_SHINGLES = 4
COMMON_AT_LEAST = 8
COMMON_SHINGLES = 1_000_000
REGION_BYTES = 48 << 20
REGION_MEMBERS = 8192


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), _longs(values))


def _node(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _prefix_size(n: int, percent: int) -> int:
    """So many of a set's first shingles, in any common order, meet those of every partner."""
    return n - -(-percent * n // 100) + 1 if n else 0


def _bin_bits(n: int) -> int:
    """Histograms widen with the set, as the gap between unrelated sets is the square root of size times bins."""
    return max(6, (n // BIN_SHINGLES).bit_length())


def _histogram(shingles: np.ndarray) -> bytes:
    bits = _bin_bits(len(shingles))
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _batch_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for block in text_blocks(texts):
        yield from shingle_sets(split_words(block), size)


def shingle_sketches(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: set size, node (a hash of the set), histogram and the set's prefix by hash."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, bins, prefixes = [], [], [], []
            for s in _batch_sets(batch.column(1), size):
                counts.append(len(s))
                nodes.append(_node(s) if len(s) else None)
                bins.append(_histogram(s))
                prefixes.append(s[:_prefix_size(len(s), percent)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bins, pa.binary()), _lists(prefixes)], ["doc_id", "n_shingles", "node", "bins", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, bins binary, prefix array<long>")


def common_shingles(sketches: DataFrame, most: int = COMMON_SHINGLES) -> np.ndarray:
    """Shingles that more than a few documents start with; the commonest ``most`` at the most.

    They only set the order in which shingles are tried, never which links are found. How many
    documents make a shingle common does not rise with the corpus while the list has room, so
    unrelated documents seldom meet however many there are.
    """
    rows = store(sketches.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n")).where(F.col("n") > COMMON_AT_LEAST), "common")
    # Counts are grouped into steps of an eighth of a doubling, of which there are few.
    step = F.floor(F.log2("n") * 8)
    least, kept = None, 0
    for row in rows.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        kept += row["count"]
        if kept > most:
            break
        least = row.step
    found = rows.where(step >= least if least is not None else F.lit(False)).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _rarest_first(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common) or not len(shingles):
        return shingles
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    hit = common[at] == shingles
    return np.concatenate([shingles[~hit], shingles[hit]])


def pivot_regions(docs: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """Rows ``pivot, node``: every two nodes within the threshold share a pivot."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                nodes, prefixes = [], []
                for s in shingle_sets(split_words(block), size):
                    if len(s):
                        prefixes.append(_rarest_first(s, shared.value)[:_prefix_size(len(s), percent)])
                        nodes.append(_node(s))
                if nodes:
                    yield pa.RecordBatch.from_arrays(
                        [_longs(np.concatenate(prefixes)),
                         pa.array(np.repeat(np.array(nodes, dtype=np.int64), [len(p) for p in prefixes]))],
                        ["shingle", "node"])

    rows = docs.select("text").mapInArrow(postings, "shingle long, node long")
    # A window sorts and spills; it never holds a shingle's rows in memory at once.
    meeting = rows.select("node", F.expr("min(node) OVER (PARTITION BY shingle)").alias("pivot"))
    return meeting.where("node <> pivot").distinct()


def _fits(bins: np.ndarray, sizes: np.ndarray, one: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Whether the histograms allow a link: |A - B| + |B - A| is at least their difference."""
    gap = np.abs(bins - one).sum(axis=1, dtype=np.int64)
    return 100 * (sizes + size - gap) >= percent * (sizes + size + gap)


def _possible(bins: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Members with a partner that the histograms allow.

    Sets whose histograms differ by more than one doubling differ too much in size to link.
    """
    found = np.zeros(len(sizes), dtype=bool)
    widths = np.array([len(b) for b in bins])
    for width in np.unique(widths):
        same, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        rows = np.frombuffer(b"".join(bins[i] for i in same), dtype=np.uint8).reshape(-1, width).astype(np.int16)
        if len(wider):
            folded = np.frombuffer(b"".join(bins[i] for i in wider), dtype=np.uint8).reshape(-1, width, 2)
            rows = np.concatenate([rows, folded.sum(axis=2, dtype=np.int16)])
        members = np.concatenate([same, wider])
        for i in range(len(same)):
            rest, others = members[i + 1:], rows[i + 1:]
            if found[same[i]]:
                # Only members without a partner so far can learn anything from this one.
                alone = ~found[rest]
                if not alone.any():
                    continue
                rest, others = rest[alone], others[alone]
            fits = _fits(others, sizes[rest], rows[i], sizes[same[i]], percent)
            if fits.any():
                found[same[i]] = True
                found[rest[fits]] = True
    return found


def possible_members(regions: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Drop region members that no other member can be linked with.

    Regions of more than ``REGION_MEMBERS`` pass as they are; `near_links` splits them.
    """
    members = store(regions.unionAll(regions.select("pivot", F.col("pivot").alias("node")).distinct()), "members")
    large = members.groupBy("pivot").count().where(F.col("count") > REGION_MEMBERS).select("pivot")
    rows = members.join(large, "pivot", "left_anti").join(nodes, "node").select("pivot", "node", "n_shingles", "bins")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in grouped_rows(batches):
            sizes = region.column("n_shingles").to_numpy()
            mask = _possible(region.column("bins").to_pylist(), sizes, percent)
            if mask.any():
                yield from region.select(["pivot", "node", "n_shingles"]).filter(pa.array(mask)).to_batches()

    kept = rows.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(
        keep, "pivot long, node long, n_shingles long")
    return kept.unionAll(members.join(large, "pivot").join(nodes, "node").select("pivot", "node", "n_shingles"))


def join_region(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the members connected by pairs within the threshold."""
    values = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
    group = np.arange(len(sets))
    active = np.ones(len(sets), dtype=bool)
    links = []
    while True:
        groups, members = np.unique(group[active], return_counts=True)
        if len(groups) < 2:
            return links
        # Members of the smallest group go first: the largest needs no pairs within itself.
        pivot = int(np.flatnonzero(active & (group == groups[np.argmin(members)]))[0])
        lows, highs = np.searchsorted(values, sets[pivot]), np.searchsorted(values, sets[pivot], side="right")
        holders = np.concatenate([owner[low:high] for low, high in zip(lows.tolist(), highs.tolist())])
        overlap = np.bincount(holders, minlength=len(sets))
        union = sizes + sizes[pivot] - overlap
        near = 100 * overlap >= percent * union
        for other in np.flatnonzero(near & (group != group[pivot])):
            if group[other] != group[pivot]:
                links.append((nodes[pivot], nodes[other]))
                group[group == group[other]] = group[pivot]
        distance = 1 - overlap / union
        outside = active & ~near
        edge = distance[outside].min() - (100 - percent) / 100 if outside.any() else 2.0
        active &= ~(near & (distance < edge - 1e-9))
        active[pivot] = False


def _links_in_tasks(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in grouped_rows(batches):
            members = [np.frombuffer(s, dtype=np.uint64) for s in region.column("shingles").to_pylist()]
            links = join_region(region.column("node").to_pylist(), members, percent)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = regions.join(sets, "node").select("pivot", "node", "shingles")
    return rows.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(join, "a long, b long")


def _split_by_pivot(regions: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """One pivot step over regions too large for a task: the links found, and the rows left to join."""
    chosen = regions.groupBy("pivot").agg(F.min("node").alias("centre"))
    pairs = regions.join(chosen, "pivot").join(sets, "node").join(
        sets.select(F.col("node").alias("centre"), F.col("shingles").alias("other")), "centre")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap, union = [], []
            for a, b in zip(batch.column("shingles").to_pylist(), batch.column("other").to_pylist()):
                a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
                overlap.append(len(np.intersect1d(a, b, assume_unique=True)))
                union.append(len(a) + len(b) - overlap[-1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("pivot", "node", "n_shingles", "centre")),
                 pa.array(overlap, pa.int64()), pa.array(union, pa.int64())],
                ["pivot", "node", "n_shingles", "centre", "overlap", "total"])

    measured = store(pairs.select("pivot", "node", "n_shingles", "centre", "shingles", "other").mapInArrow(
        measure, "pivot long, node long, n_shingles long, centre long, overlap long, total long"), "distances")
    near = F.expr(f"100 * overlap >= {percent} * total")
    distance = F.expr("1 - overlap / total")
    links = measured.where(near & (F.col("node") != F.col("centre"))).select(
        F.col("node").alias("a"), F.col("centre").alias("b"))
    outsiders = measured.where(~near).groupBy("pivot").agg(F.min(distance).alias("nearest"))
    left = measured.join(outsiders, "pivot").where(
        (F.col("node") != F.col("centre")) & (~near | (distance >= F.col("nearest") - (100 - percent) / 100 - 1e-9)))
    return links, left.select("pivot", "node", "n_shingles")


def near_links(docs: DataFrame, sketches: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT,
               region_bytes: int = REGION_BYTES) -> DataFrame:
    """Links ``a, b`` between nodes; their components are those of all pairs within the threshold."""
    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("bins").alias("bins"), F.min("doc_id").alias("doc_id"))
    regions = store(possible_members(pivot_regions(docs, common_shingles(sketches), size, percent),
                                     nodes.select("node", "n_shingles", "bins"), percent), "regions")
    wanted = regions.select("node").distinct().join(nodes.select("node", "doc_id"), "node")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for s in _batch_sets(batch.column(0), size) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("text")
    # A repeated document id brings its other texts, or the same one again.
    sets = store(texts.mapInArrow(pack, "node long, shingles binary").dropDuplicates(["node"]), "sets")
    found = None
    while True:
        weights = regions.groupBy("pivot").agg(F.sum("n_shingles").alias("w"))
        large = weights.where(F.col("w") * 8 > region_bytes).select("pivot")
        if large.isEmpty():
            links = _links_in_tasks(regions, sets, percent)
            return links if found is None else found.unionAll(links)
        links = _links_in_tasks(regions.join(large, "pivot", "left_anti"), sets, percent)
        more, left = _split_by_pivot(regions.join(large, "pivot"), sets, percent)
        links = links.unionAll(more)
        found = store(links if found is None else found.unionAll(links), "links")
        regions = store(left, "regions")


def near_copy_classes(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT,
                      region_bytes: int = REGION_BYTES) -> DataFrame:
    """Class of near copies of every document.

    Words are runs of characters other than white space, with A-Z lower-cased; a
    document's set holds its distinct shingles of ``size`` words, or its whole word
    sequence if shorter. Two documents link when their sets' Jaccard similarity is at
    least ``percent`` hundredths; classes are the components of all links. A document
    without words (or a null text) links with nothing. Rows keep their multiplicity,
    so a repeated document id appears as often as it does in the input. Only ``doc_id``
    and ``text`` are read.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id of the class).
    """
    sketches = store(shingle_sketches(docs, size, percent), "sketches")
    roots = connected_components(near_links(docs, sketches, size, percent, region_bytes), "a", "b")
    labelled = sketches.select("doc_id", "n_shingles", "node").join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    # Stored, so that Spark can split the rows of a very large class in the join.
    firsts = store(labelled.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first_id")), "firsts")
    return labelled.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Drop every document but the one with the smallest id from each class of near copies."""
    classes = near_copy_classes(docs, size, percent)
    dropped = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every row of ``documents``."""
    return near_copy_classes(documents_of(spark, folder))
