"""Bytes that repeat an earlier document, found with suffix arrays over routed pieces.

Equal strings of 50 bytes have the same smallest 16-byte hash inside them. Cutting each
text into runs of strings with the same smallest hash, and sending each run to that hash,
brings all equal strings together:

1. Tables of bits leave out runs whose hash only one text has.
2. Runs travel as hashes of their bytes. One that an earlier document has too goes whole.
3. Only where different runs meet, their bytes follow. What no other document has is cut
   off them; where different pieces are left, a suffix array over them puts equal strings
   side by side and tells which of them an earlier document has.
4. Each document gathers its own repeated ranges, and loses the bytes that they cover.

Where very many bytes would meet, every string of 50 bytes is routed by itself instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.llm.key_filter import bit_table, is_set
from examflow.llm.stored import documents_of, store, whole_groups
from examflow.llm.suffix_array import suffix_array
from examflow.llm.words import Block, mix, prefix_hashes, span_hashes, text_blocks

LENGTH = 50
ANCHOR = 16
FILTER_BITS = 28
SLICE_BITS = 10
PENDING = 1 << 20
GROUP_BYTES = 1 << 20
LONGEST_RUN = 512
COUNT_BITS = 10


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by windows that double."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut_runs(block: Block, length: int) -> np.ndarray:
    """Runs of a block's texts, by column: text, start in the block, number of strings, routing hash, hash of the bytes."""
    n = len(block.data) - length + 1
    if n <= 0:
        return np.zeros((5, 0), dtype=np.int64)
    anchor, sums = min(ANCHOR, length), prefix_hashes(block.data)
    anchors = len(block.data) - anchor + 1
    keys = _smallest_in_window(span_hashes(sums, slice(anchors), slice(anchor, None)), length - anchor + 1)
    text = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    inside = text[:n] == text[length - 1:]
    new = np.ones(n, dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:n] != text[:n - 1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, n))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    parts = -(-counts // LONGEST_RUN)
    if len(parts) and parts.max() > 1:
        within = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST_RUN
        starts, counts = np.repeat(starts, parts) + within, np.minimum(np.repeat(counts, parts) - within, LONGEST_RUN)
    pieces = span_hashes(sums, starts, starts + counts + length - 1)
    # The smallest of many hashes is small, so it is spread again before it serves as a key.
    return np.stack([text[starts], starts, counts, mix(keys[starts]).view(np.int64), pieces.view(np.int64)])


def _at_most_two(keys: np.ndarray) -> np.ndarray:
    """Sorted keys without the third and later of equal ones."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), dtype=bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep]


def _shared_keys(docs: DataFrame, length: int) -> np.ndarray:
    """Table of bits of the routing hashes that two texts or more have.

    Hashes travel in slices of their range, each as a list of 32-bit numbers.
    """
    low = 64 - SLICE_BITS - 32

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []

        def slices() -> pa.RecordBatch:
            found = _at_most_two(np.concatenate(pending))
            ends = np.searchsorted(found >> np.uint64(64 - SLICE_BITS), np.arange((1 << SLICE_BITS) + 1))
            numbers = pa.array((found >> np.uint64(low)).astype(np.uint32).view(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(1 << SLICE_BITS, dtype=np.int32)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers)],
                ["slice", "keys"])

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                text, _, _, key, _ = cut_runs(block, length)
                order = np.lexsort((text, key))
                text, key = text[order], key[order]
                new = np.ones(len(key), dtype=bool)
                new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                pending.append(_at_most_two(key[new].view(np.uint64)))
                if sum(map(len, pending)) > PENDING:
                    yield slices()
                    pending.clear()
        if pending:
            yield slices()

    def bits(group: pa.Table) -> pa.Table:
        found = np.sort(group["keys"].combine_chunks().flatten().to_numpy().view(np.uint32))
        found = found[1:][found[1:] == found[:-1]] >> np.uint32(32 + SLICE_BITS - FILTER_BITS)
        table = np.zeros(1 << FILTER_BITS - SLICE_BITS, dtype=bool)
        table[found] = True
        return pa.table({"slice": group["slice"][:1], "bits": [np.packbits(table, bitorder="little").tobytes()]})

    rows = docs.select("text").mapInArrow(keys, "slice int, keys array<int>").where(F.size("keys") > 0)
    found = rows.groupBy("slice").applyInArrow(bits, "slice int, bits binary").toArrow()
    table = np.zeros((1 << SLICE_BITS, 1 << FILTER_BITS - SLICE_BITS - 6), dtype=np.uint64)
    for at, own in zip(found["slice"].to_pylist(), found["bits"].to_pylist()):
        table[at] = np.frombuffer(own, dtype=np.uint64)
    return table.reshape(-1)


def _compared_runs(docs: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """``row, at, whole, key, spot, large`` of runs that an earlier document has, or may have in part.

    ``at`` holds the start in the text and the number of strings. ``whole`` runs are repeats;
    all others meet a different run of another document, and ``spot`` tells them apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_shared_keys(docs, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                runs = cut_runs(block, length)
                text, start, n, key, piece = runs[:, is_set(shared.value, runs[3])]
                own = pa.array(text + block.first)
                at = (start - block.offsets[text] << COUNT_BITS) + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(piece), batch.column(0).take(own), batch.column(2).take(own), pa.array(at)],
                    ["key", "piece", "doc_id", "row", "at"])

    runs = docs.select("doc_id", "text", "row").mapInArrow(cut, "key long, piece long, doc_id long, row long, at long")
    same, near = Window.partitionBy("key", "piece"), Window.partitionBy("key")
    size = F.col("at").bitwiseAND(F.lit((1 << COUNT_BITS) - 1)) + length - 1
    whole = F.col("doc_id") > F.col("first")
    met = runs.repartition("key").withColumn("first", F.min("doc_id").over(same)).select(
        "key", "piece", "row", "at", whole.alias("whole"),
        ((F.min("piece").over(near) < F.max("piece").over(near)) & (F.min("doc_id").over(near) < F.max("doc_id").over(near))).alias("mixed"),
        (F.sum(F.when(~whole, size)).over(near) > group_bytes).alias("large"))
    part = lambda column: F.when(~F.col("whole"), column)
    return met.where("whole OR mixed").select(
        "row", "at", "whole", part(F.col("key")).alias("key"), part(F.col("row").bitwiseXOR(F.col("piece"))).alias("spot"),
        part(F.col("large")).alias("large"))


def earlier_strings(pieces: list[bytes], firsts: list[int], length: int) -> list[list[int]]:
    """For each piece, the offsets of strings that a piece of an earlier document has too."""
    found: list[list[int]] = [[] for _ in pieces]
    symbols: list[int] = []
    owner: list[tuple[int, int]] = []
    for k, piece in enumerate(pieces):
        owner += [(k, i) for i in range(len(piece) + 1)]
        symbols += [b + 2 for b in piece] + [1]
    run: list[tuple[int, int]] = []
    text = b""

    def close() -> None:
        least = min((firsts[k] for k, _ in run), default=0)
        for k, i in run:
            if firsts[k] > least:
                found[k].append(i)

    for at in suffix_array([*symbols, 0])[1:]:
        k, i = owner[at]
        if i + length > len(pieces[k]):
            continue
        own = pieces[k][i:i + length]
        if own != text:
            close()
            run, text = [], own
        run.append((k, i))
    close()
    return found


def _least_and_most(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value among the entries of the same group, for every entry."""
    order = np.argsort(groups, kind="stable")
    own, values = groups[order], values[order]
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    sizes = np.diff(np.append(starts, len(own)))
    out = np.empty((2, len(own)), dtype=values.dtype)
    out[:, order] = np.repeat([np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)], sizes, axis=1)
    return out[0], out[1]


def repeats_among(keys: np.ndarray, docs: np.ndarray, pieces: list[bytes], length: int) -> np.ndarray:
    """Piece, offset and number of strings of all repeats of an earlier document, by column.

    Pieces with equal strings have the same key.
    """
    text = b"".join(pieces)
    counts = np.array([len(p) - length + 1 for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.arange(len(owner)) + owner * (length - 1)
    sums = prefix_hashes(np.frombuffer(text, dtype=np.uint8))
    least, most = _least_and_most(span_hashes(sums, place, place + length), docs[owner])
    shared = np.flatnonzero(least < most)
    if not len(shared):
        return np.zeros((3, 0), dtype=np.int64)
    new = np.append(True, (np.diff(shared) > 1) | (np.diff(owner[shared]) > 0))
    begin = shared[new]
    n = np.diff(np.append(np.flatnonzero(new), len(shared)))
    start, own, at = place[begin], owner[begin], offset[begin]
    names = span_hashes(sums, start, start + n + length - 1)
    first, _ = _least_and_most(names, docs[own])
    whole = docs[own] > first
    repeats = [np.stack([own[whole], at[whole], n[whole]])]
    # Of equal pieces one is compared; the key groups with a single piece left are done.
    _, one, back = np.unique(names, return_index=True, return_inverse=True)
    few, most = _least_and_most(keys[own[one]], np.arange(len(one)))
    todo = np.flatnonzero(few < most)
    todo = todo[np.argsort(keys[own[one[todo]]], kind="stable")]
    offsets: dict[int, list[int]] = {}
    for group in np.split(todo, np.flatnonzero(np.diff(keys[own[one[todo]]])) + 1) if len(todo) else ():
        cut = [text[start[i]:start[i] + n[i] + length - 1] for i in one[group]]
        offsets |= zip(group.tolist(), earlier_strings(cut, first[one[group]].tolist(), length))
    rest = [(own[i], at[i] + o, 1) for i in np.flatnonzero(~whole) for o in offsets.get(back[i], ())]
    return np.concatenate([*repeats, np.array(rest, dtype=np.int64).reshape(-1, 3).T], axis=1)


def _partial_repeats(docs: DataFrame, met: DataFrame, length: int) -> DataFrame:
    """``row, at`` of the repeats in runs that only share some strings with an earlier document."""
    part = met.where("NOT whole")
    large = np.array([r.key for r in part.where("large").select("key").distinct().collect()], dtype=np.int64)
    wanted = docs.sparkSession.sparkContext.broadcast((bit_table(part.select(F.col("spot").alias("key")), FILTER_BITS), large))
    names = ["key", "doc_id", "row", "at", "piece"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spots, large = wanted.value
        for batch in batches:
            row = batch.column(2).to_numpy()
            for block in text_blocks(batch.column(1)):
                runs = cut_runs(block, length)
                text, start, n, key, _ = runs[:, is_set(spots, row[runs[0] + block.first] ^ runs[4])]
                alone = np.isin(key, large)
                if alone.any():
                    times = np.where(alone, n, 1)
                    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    text, start, n, key, alone = (np.repeat(c, times) for c in (text, start, n, key, alone))
                    start, n = start + within, np.where(alone, 1, n)
                    strings = span_hashes(prefix_hashes(block.data), start, start + length).view(np.int64)
                    key = np.where(alone, strings, key)
                data = block.data.tobytes()
                pieces = [data[s:e] for s, e in zip(start.tolist(), (start + n + length - 1).tolist())]
                own = pa.array(text + block.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), batch.column(0).take(own), batch.column(2).take(own),
                     pa.array(start - block.offsets[text]), pa.array(pieces, pa.binary())], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            key, doc, row, at = (rows[c].to_numpy() for c in names[:4])
            piece, offset, n = repeats_among(key, doc, rows["piece"].to_pylist(), length)
            yield pa.RecordBatch.from_arrays([pa.array(row[piece]), pa.array((at[piece] + offset << COUNT_BITS) + n)], ["row", "at"])

    return docs.select("doc_id", "text", "row").mapInArrow(
        cut, "key long, doc_id long, row long, at long, piece binary").repartition("key").sortWithinPartitions("key").mapInArrow(
        compare, "row long, at long")


def _cut_out(data: bytes, spots: np.ndarray, length: int) -> tuple[bytes, int, int]:
    change = np.zeros(len(data) + 1, dtype=np.int64)
    start = spots >> COUNT_BITS
    np.add.at(change, start, 1)
    np.add.at(change, start + (spots & (1 << COUNT_BITS) - 1) + length - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def remove_repeats(docs: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that a smaller document id has too.

    Texts are UTF-8 bytes, a null text is empty, and strings never cross documents. All
    strings are judged on the input. Rows with the same id never remove from each other;
    rows without an id keep everything and remove nothing. Only ``doc_id`` and ``text``
    are read.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed), ``kept_sha256`` and
    ``kept`` (the bytes left).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    known = docs.where("doc_id IS NOT NULL")
    met = store(_compared_runs(known, length, group_bytes), "runs")
    repeats = met.where("whole").select("row", "at").unionAll(_partial_repeats(known, met, length))
    gathered = repeats.groupBy("row").agg(F.collect_list("at").alias("spots"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for text, found in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                spots = found.values.to_numpy() if found.is_valid else np.zeros(0, dtype=np.int64)
                kept, removed, spans = _cut_out(data, spots, length)
                for column, value in zip(columns, (len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept)):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.join(gathered, "row", "left").select("doc_id", "text", "spots").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every row of ``documents`` loses and keeps."""
    return remove_repeats(documents_of(spark, folder)).drop("kept")
