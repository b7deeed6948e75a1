"""Pack documents into training sequences in which every source keeps its share.

Each source has a queue of its documents' tokens. Every sequence is filled by deficit
round-robin: a source earns its share of the sequence, gives as many whole tokens as it
has earned, and carries the rest over to the next sequence. Documents are cut where a
sequence or a source's turn ends, so that only the very last sequence may need padding.

To run on many machines, sequences are dealt in blocks. How many tokens of each queue the
blocks before a given one have used follows from the queue totals alone, and so do the
deficits that it starts with. A task thus fills its block without waiting for the others.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.llm.stored import documents_of, store
from examflow.llm.word_tokens import encoder

SEQUENCE_TOKENS = 2048
BLOCK_SEQUENCES = 512
# With more queues than this, blocks could not keep every share; the smallest sources share the last queue.
QUEUES = 500
END_OF_TEXT = 1


@dataclass(frozen=True)
class Blocks:
    """How many tokens of each queue go to the blocks before a given one."""

    totals: tuple[int, ...]
    sequence: int
    _known: dict[int, list[int]] = field(default_factory=dict, compare=False)

    @property
    def tokens(self) -> int:
        return sum(self.totals)

    @property
    def count(self) -> int:
        return max(1, -(-self.tokens // (self.sequence * BLOCK_SEQUENCES)))

    def first_sequence(self, block: int) -> int:
        return block * -(-self.tokens // self.sequence) // self.count

    def used(self, block: int) -> list[int]:
        """Tokens of each queue before a block: its share rounded down; the largest queue evens out the sum."""
        if block not in self._known:
            before = min(self.tokens, self.first_sequence(block) * self.sequence)
            shares = [t * before // self.tokens for t in self.totals]
            shares[self.totals.index(max(self.totals))] += before - sum(shares)
            self._known[block] = shares
        return self._known[block]

    def cut(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Blocks that a run of a queue's tokens falls into, each with the run's part ``from, to``."""
        end, at = start + length, start
        block = min(self.count - 1, start * self.count // self.totals[queue])
        while self.used(block)[queue] > at:
            block -= 1
        while at < end:
            while self.used(block + 1)[queue] <= at:
                block += 1
            stop = min(end, self.used(block + 1)[queue])
            yield block, at - start, stop - start
            at = stop

    def turns(self, block: int) -> np.ndarray:
        """Tokens that each sequence of a block (row) takes from each queue (column)."""
        used = self.used(block)
        left = np.array(self.used(block + 1), dtype=np.int64) - used
        before = sum(used)
        # Counted in parts of a token, so that nothing is lost: one token is `tokens` parts.
        whole, earned = self.tokens, np.array(self.totals, dtype=np.int64) * self.sequence
        credit = np.array([t * before - u * whole for t, u in zip(self.totals, used)], dtype=np.int64)
        rows = []
        while left.any():
            room = min(self.sequence, int(left.sum()))
            credit = credit + earned
            take = np.clip(credit // whole, 0, left)
            take = np.diff(np.minimum(np.cumsum(take), room), prepend=0)
            while (short := room - int(take.sum())) > 0:
                able = np.flatnonzero(take < left)
                first = able[np.argsort(take[able] * whole - credit[able], kind="stable")][:short]
                take[first] += 1 if len(able) > 1 else short
            credit, left = credit - take * whole, left - take
            rows.append(take)
        return np.array(rows)


def tokenize(docs: DataFrame, tokenizer_json: str, end: int) -> DataFrame:
    """Ids of every document, ending with ``end``, and its place among its source's documents.

    ``docs`` has ``doc, source, text``. Places are kept as ``part`` (the task that read the
    document) and ``before`` (tokens of its source that this task saw earlier).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, seen = encoder(tokenizer_json), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            # A slice at a time, so that few documents' ids are held.
            for rows in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                ids = own.encode(rows.column(2), end)
                sizes, before = [len(x) // own.kind.itemsize for x in ids], []
                for source, size in zip(rows.column(1).to_pylist(), sizes):
                    before.append(seen[source])
                    seen[source] += size
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], ["doc", "source", "part", "before", "tokens", "ids"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc", "source"))
    return docs.select("doc", "source", "text").mapInArrow(encode, f"{kinds}, part int, before long, tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_json: str, sequence: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """Pack whole documents into sequences of ``sequence`` tokens, every source keeping its share in each.

    ``docs`` has ``doc, source, text``; a null text is an empty one, a null source is a source
    of its own, and repeated rows are packed as often as they come. Returns one row per
    piece: ``doc``, ``start`` (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned 32-bit).
    """
    coded = store(tokenize(docs, tokenizer_json, end), "tokens")
    per_part = store(coded.groupBy("part", "source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    per_source = per_part.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    largest = per_source.orderBy(F.desc("tokens"), "source").limit(QUEUES).collect()
    rest = int(per_source.agg(F.sum("tokens")).first()[0] or 0) - sum(r.tokens for r in largest)
    blocks = Blocks(tuple([int(r.tokens) for r in largest] + [rest] * (rest > 0)), sequence)
    numbers = docs.sparkSession.createDataFrame(
        [(r.source, i) for i, r in enumerate(largest)], f"named {docs.schema['source'].dataType.simpleString()}, queue int")
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    places = per_part.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("named")), "left").select(
        F.col("part").alias("in_part"), F.col("source").alias("of_source"), F.coalesce("queue", F.lit(len(largest))).alias("queue"), "part", "source", "tokens")
    # Stored, so that Spark knows its size and can spare the ids a shuffle where it is small.
    places = store(places.select("in_part", "of_source", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")), "places")
    queued = coded.join(places, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of_source")))
    kind, width = docs.schema["doc"].dataType.simpleString(), encoder(tokenizer_json).kind.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, queue, place, tokens, ids = batch.columns
            found = [(i, block, q, p + a, a, ids[i].as_py()[a * width:b * width]) for i, (q, p, n) in enumerate(
                zip(queue.to_pylist(), place.to_pylist(), tokens.to_pylist())) for block, a, b in blocks.cut(q, p, n)]
            rows, *columns = zip(*found) if found else [()] * 6
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [doc.take(at), tokens.take(at), *map(pa.array, columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc", "doc_tokens", "block", "queue", "place", "start", "ids"])

    runs = queued.select("doc", "queue", (F.col("base") + F.col("before")).alias("place"), "tokens", "ids").mapInArrow(
        cut, f"doc {kind}, doc_tokens long, block long, queue int, place long, start long, ids binary")

    def fill(table: pa.Table) -> pa.Table:
        return fill_block(table, blocks, width)

    return runs.groupBy("block").applyInArrow(
        fill, f"doc {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def fill_block(runs: pa.Table, blocks: Blocks, width: int) -> pa.Table:
    """Lay the runs of one block into its sequences."""
    runs = runs.sort_by([("queue", "ascending"), ("place", "ascending")])
    block = runs["block"][0].as_py()
    turns = blocks.turns(block)
    # All queues one after another: runs and turns are two ways to cut the same line of tokens.
    ids = np.frombuffer(b"".join(runs["ids"].to_pylist()), dtype=f"<u{width}").astype("<u4")
    run_ends = np.cumsum([len(x) // width for x in runs["ids"].to_pylist()])
    by_queue = turns.T.ravel()
    turn_ends = np.cumsum(by_queue)
    ends = np.union1d(run_ends, turn_ends[by_queue > 0])
    starts = np.append(0, ends[:-1])
    run, turn = np.searchsorted(run_ends, starts, side="right"), np.searchsorted(turn_ends, starts, side="right")
    in_sequence = (np.cumsum(turns, axis=1) - turns).T.ravel()
    run_starts, turn_starts = np.append(0, run_ends[:-1]), turn_ends - by_queue
    edges = pa.py_buffer((np.append(0, ends) * 4).astype(np.int32).tobytes())
    return pa.table({
        "doc": runs["doc"].take(pa.array(run)), "start": runs["start"].to_numpy()[run] + starts - run_starts[run], "length": ends - starts,
        "doc_tokens": runs["doc_tokens"].take(pa.array(run)), "sequence_id": blocks.first_sequence(block) + turn % len(turns),
        "offset": in_sequence[turn] + starts - turn_starts[turn],
        "ids": pa.Array.from_buffers(pa.binary(), len(ends), [None, edges, pa.py_buffer(ids.tobytes())])})


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece with a checksum of its ids.

    ``tokenizers`` is the folder that holds ``word_bpe_49k.json``, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    vocabulary = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    docs = documents_of(spark, folder).select(F.col("doc_id").alias("doc"), "source", "text")
    return pack(docs, vocabulary).select(
        F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
