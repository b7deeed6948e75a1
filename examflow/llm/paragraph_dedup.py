"""Paragraphs that repeat across documents, found by MinHash banding.

A paragraph is a line of a text, or several short lines in a row that have enough words
together. Each has the minimum of several hash functions over its
word shingles; bands of minima are keys under which similar paragraphs meet with high
probability. Where paragraphs meet, exact Jaccard similarity decides: first with the
meeting's centre, then between all that the centre leaves open. Links form components,
and each component keeps the paragraphs of its first document. Equal paragraphs count as
one throughout, however often they occur.

Where short lines are joined depends on the lines before them, so a passage of short lines
may be cut differently in each document. Equal runs are therefore also looked up from every
short line on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.passages import repeated_passages
from examflow.llm.stored import connected_components, documents_of, grouped_rows, store
from examflow.llm.words import SHINGLE_WORDS, Block, join_hashes, mix, split_words, text_blocks

PERCENT = 75
MIN_WORDS = 20
RECALL = 0.995
MOST_MINIMA = 128
CELL_MEMBERS = 4096
CELL_WORDS = 1 << 22


def tune_bands(similarity: float, recall: float = RECALL, most: int = MOST_MINIMA) -> tuple[int, int]:
    """Bands and rows a band: the longest bands that still catch ``recall`` of pairs this similar."""
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = max(1, int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity ** rows))))) if similarity < 1 else 1
        if bands * rows > most // 2:
            return best
        best = (bands, rows)
    return best


@dataclass
class Lines:
    """Lines with words of a block; words ``bounds[i]:bounds[i + 1]`` are those of line i."""

    rows: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray
    runs: np.ndarray

    def shingles(self, first: int, last: int, size: int) -> np.ndarray:
        """Sorted distinct shingles of the lines from ``first`` to before ``last``."""
        return np.unique(self.runs[self.bounds[first]:self.bounds[last] - size + 1])


def _lines(block: Block, size: int) -> Lines:
    words = split_words(block)
    breaks = np.flatnonzero(block.data == 0x0A)
    line = np.searchsorted(breaks, words.starts)
    owner = np.repeat(np.arange(block.rows), np.diff(words.bounds))
    new = np.ones(len(line), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    before = np.searchsorted(breaks, block.offsets[:-1])
    rows = owner[starts]
    return Lines(rows, line[starts] - before[rows], np.append(starts, len(line)), join_hashes(words.hashes, size))


def _paragraphs(lines: Lines, least: int) -> list[tuple[int, int]]:
    """First line and end of each paragraph: a long enough line, or short ones until they are."""
    found, first, row, total = [], 0, -1, 0
    for i, (at, n) in enumerate(zip(lines.rows.tolist(), np.diff(lines.bounds).tolist())):
        if at != row or n >= least or not total:
            first, row, total = i, at, 0
        total += n
        if total >= least:
            found.append((first, i + 1))
            total = 0
    return found


def _short_runs(lines: Lines, least: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and hash of the shortest long enough run of short lines from each short line on."""
    long = np.diff(lines.bounds) >= least
    stops = long.copy()
    stops[1:] |= lines.rows[1:] != lines.rows[:-1]
    stops = np.append(np.flatnonzero(stops), len(long))
    first = np.flatnonzero(~long)
    last = np.searchsorted(lines.bounds, lines.bounds[first] + least)
    inside = last <= stops[np.minimum(np.searchsorted(stops, first, side="right"), len(stops) - 1)]
    first, last = first[inside], last[inside]
    sums = np.append(np.uint64(0), np.cumsum(mix(lines.runs + np.uint64(1)), dtype=np.uint64))
    return first, last, mix(sums[lines.bounds[last] - size + 1] - sums[lines.bounds[first]])


def _band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One key per paragraph and band."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    factors = np.random.default_rng(7).integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(sets), bands), dtype=np.uint64)
    for band in range(bands):
        total = np.full(len(sets), band + 1, dtype=np.uint64)
        for factor in factors[band * rows:(band + 1) * rows]:
            hashed = values * factor
            total = mix(total + np.minimum.reduceat(hashed ^ (hashed >> np.uint64(32)), starts))
        keys[:, band] = total
    return keys


def _node(shingles: np.ndarray) -> np.uint64:
    return mix(shingles).sum() + np.uint64(len(shingles))


def paragraph_keys(docs: DataFrame, size: int, min_words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, lines, counts, n_words, node, bands`` of every paragraph and run of short lines.

    ``lines`` and ``counts`` hold the number of each line and its words. Runs have no bands.
    """
    least = max(min_words, size)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lines = _lines(block, size)
                found = _paragraphs(lines, least)
                if not found:
                    continue
                sets = [lines.shingles(low, high, size) for low, high in found]
                firsts, lasts, runs = _short_runs(lines, least, size)
                low, high = np.array(found).T
                low, high = np.concatenate([low, firsts]), np.concatenate([high, lasts])
                ends = np.cumsum(high - low)
                members = np.arange(ends[-1]) + np.repeat(high - ends, high - low)
                offsets = pa.array(np.append(0, ends), pa.int32())
                keys = _band_keys(sets, bands, rows)
                nodes = np.concatenate([np.array([_node(s) for s in sets], dtype=np.uint64), runs])
                own = np.minimum(np.arange(len(low) + 1), len(found)) * bands
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(lines.rows[low] + block.first)),
                    pa.ListArray.from_arrays(offsets, pa.array(lines.numbers[members], pa.int64())),
                    pa.ListArray.from_arrays(offsets, pa.array(np.diff(lines.bounds)[members], pa.int64())),
                    pa.array(lines.bounds[high] - lines.bounds[low], pa.int64()), pa.array(nodes.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))],
                    ["doc_id", "lines", "counts", "n_words", "node", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, lines array<long>, counts array<long>, n_words long, node long, bands array<long>")


def _sets(docs: DataFrame, size: int, min_words: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                lines = _lines(block, size)
                sets = [lines.shingles(low, high, size) for low, high in _paragraphs(lines, max(min_words, size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array([_node(s) for s in sets], dtype=np.uint64).view(np.int64)),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(pack, "node long, shingles binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_py(), dtype=np.uint64), np.frombuffer(b.as_py(), dtype=np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(sets.withColumnRenamed("node", "a"), "a").join(other, "b").select(
        "a", "b", "shingles", "other").mapInArrow(compare, "a long, b long")


def _meetings(found: DataFrame) -> DataFrame:
    """``band, node, n_words, n_nodes, centre`` of the bands in which different paragraphs meet.

    Copies that were each edited in another place resemble their original more than each
    other. The original also meets most of them, so the member with the fullest bands is
    the centre.
    """
    keyed = found.select("node", "n_words", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    members = store(keyed.join(shared.select("band"), "band").groupBy("band", "node").agg(
        F.max("n_words").alias("n_words")), "members")
    sized = store(members.join(members.groupBy("band").agg(F.count("*").alias("n_nodes")), "band"), "members")
    fullest = sized.groupBy("node").agg(F.sum("n_nodes").alias("weight"))
    centres = sized.join(fullest, "node").groupBy("band").agg(
        F.max(F.struct("weight", "node")).getField("node").alias("centre"))
    return store(sized.join(centres, "band"), "meetings")


def _open_cells(meetings: DataFrame, near: DataFrame, cell_members: int) -> DataFrame:
    """``cell, node, leads``: leaders still have to be compared with the other members of their cell.

    Members near the centre are linked through it, so only the others lead. A large band is
    a grid: its leaders are dealt over the rows and all its members over the columns.
    """
    linked = near.select(F.col("a").alias("node"), F.col("b").alias("centre"), F.lit(True).alias("linked"))
    rows = store(meetings.where("n_nodes > 2").join(linked, ["node", "centre"], "left").withColumn(
        "outside", F.expr("linked IS NULL AND node <> centre")).drop("linked"), "outsiders")
    parts = "CAST(ceil(greatest(count_if({0}) / {1}, sum(IF({0}, n_words, 0)) / {2})) AS BIGINT)"
    bands = rows.groupBy("band").agg(
        F.expr(parts.format("outside", cell_members, CELL_WORDS)).alias("n_rows"),
        F.expr(parts.format("true", cell_members, CELL_WORDS)).alias("n_columns"),
        F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"x{k}") for k in range(2)))
    # Bands with the same members need one comparison.
    bands = bands.where("n_rows > 0").groupBy("n", "x0", "x1").agg(
        F.min(F.struct("band", "n_rows", "n_columns")).alias("b")).select("b.*")
    placed = rows.join(bands, "band").withColumn("row", F.expr("pmod(xxhash64(node, 2), n_rows)")).withColumn(
        "column", F.expr("pmod(xxhash64(node, 3), n_columns)"))
    cells = F.expr("""explode(array_union(
        transform(sequence(0L, n_rows - 1), r -> r * n_columns + column),
        transform(sequence(0L, n_columns - 1), c -> IF(outside, row * n_columns + c, column))))""")
    return placed.withColumn("at", cells).select(
        F.xxhash64("band", "at").alias("cell"), "node", F.expr("outside AND at div n_columns = row").alias("leads"))


def link_members(nodes: list[int], leads: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every leader with all members that it is similar to, directly or through others."""
    values = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
    group = np.arange(len(sets))
    links = []
    for lead in np.flatnonzero(leads).tolist():
        if (group == group[lead]).all():
            break
        lows, highs = np.searchsorted(values, sets[lead]), np.searchsorted(values, sets[lead], side="right")
        holders = np.concatenate([owner[low:high] for low, high in zip(lows.tolist(), highs.tolist())])
        shared = np.bincount(holders, minlength=len(sets))
        near = 100 * shared >= percent * (sizes + sizes[lead] - shared)
        for other in np.flatnonzero(near & (group != group[lead])).tolist():
            if group[other] != group[lead]:
                links.append((nodes[lead], nodes[other]))
                group[group == group[other]] = group[lead]
    return links


def _cell_links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in grouped_rows(batches):
            members = [np.frombuffer(s, dtype=np.uint64) for s in cell.column("shingles").to_pylist()]
            links = link_members(cell.column("node").to_pylist(), cell.column("leads").to_numpy(), members, percent)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.join(sets, "node").select("cell", "node", "leads", "shingles").repartition(
        "cell").sortWithinPartitions("cell").mapInArrow(join, "a long, b long")


def repeated_paragraphs(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT,
                        min_words: int = MIN_WORDS, cell_members: int = CELL_MEMBERS) -> DataFrame:
    """Every line of a paragraph that repeats one of a document with a smaller id.

    Lines with fewer than ``min_words`` words count only together with the short lines next
    to them. Repeats within one document are left alone; a repeated row is the same document. Null and empty texts have no
    paragraphs, and rows without an id take no part. Only ``doc_id`` and ``text`` are read.

    Returns ``doc_id, paragraph`` (the line's number from 0), ``n_words`` and
    ``first_doc_id``, the document that keeps the paragraph.
    """
    docs = docs.where("doc_id IS NOT NULL")
    bands, rows = tune_bands(percent / 100)
    found = store(paragraph_keys(docs, size, min_words, bands, rows), "paragraphs")
    meetings = _meetings(found)
    nodes = meetings.select("node").distinct()
    sets = store(_sets(docs, size, min_words).join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sets")
    pairs = meetings.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    near = store(_verified(pairs, sets, percent), "near")
    links = near.unionAll(_cell_links(_open_cells(meetings, near, cell_members), sets, percent))
    roots = connected_components(links, "a", "b")
    placed = found.select("doc_id", "lines", "counts", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = placed.groupBy("root").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    repeats = placed.join(firsts.where("first_doc_id < last_doc_id"), "root").where("doc_id > first_doc_id")
    return repeats.select("doc_id", "first_doc_id", F.explode(F.arrays_zip("lines", "counts")).alias("line")).groupBy(
        "doc_id", F.col("line.lines").alias("paragraph"), F.col("line.counts").alias("n_words")).agg(
        F.min("first_doc_id").alias("first_doc_id"))


def drop_repeated_paragraphs(docs: DataFrame, **settings) -> DataFrame:
    """The same rows and columns, without the paragraphs that an earlier document has."""
    gone = repeated_paragraphs(docs, **settings).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("paragraph").alias("_gone"))
    lines = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_gone", at.cast("long")))
    kept = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return docs.join(gone, F.col("doc_id") == F.col("_id"), "left").withColumn("text", kept).select(docs.columns)


def document_paragraph_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats across ``documents``: lines, near copies included, and passages inside lines.

    Lines have their number in ``paragraph``; passages have ``start`` and ``end`` instead.
    """
    docs = documents_of(spark, folder)
    return repeated_paragraphs(docs).unionByName(repeated_passages(docs), allowMissingColumns=True)
