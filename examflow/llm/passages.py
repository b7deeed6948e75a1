"""Passages that repeat across documents, wherever they stand in a line and however they are wrapped.

A text is cut where its own words say so: before every word whose hash is the smallest
among its neighbours. The same passage is thus cut alike in every document, whatever comes
before it. From each cut on, the shortest run to a later cut that has enough words is
looked up among the runs of all other documents. Runs that overlap make one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm.words import SHINGLE_WORDS, Words, join_hashes, mix, split_words, text_blocks

# Words that a run has at least, and words that a passage of overlapping runs needs to be reported.
RUN_WORDS = 20
MIN_WORDS = 36
# Words on either side that a cut is compared with.
NEIGHBOURS = 3
_LARGEST = np.uint64((1 << 64) - 1)


def word_cuts(words: Words, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Words before which a text is cut: those whose hash, with the next word, is no larger than any around them."""
    n = len(words.hashes)
    pairs = np.append(join_hashes(words.hashes, 2), _LARGEST)[:n]
    lasts = words.bounds[1:] - 1
    pairs[lasts[lasts >= words.bounds[:-1]]] = _LARGEST  # would look into the next text
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    smallest = pairs != _LARGEST
    for step in range(1, min(neighbours, n - 1) + 1):
        same = owner[step:] == owner[:-step]
        smallest[:-step] &= ~same | (pairs[:-step] <= pairs[step:])
        smallest[step:] &= ~same | (pairs[step:] <= pairs[:-step])
    return np.flatnonzero(smallest)


def _runs(docs: DataFrame, run_words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = split_words(block)
                cuts = word_cuts(words)
                if not len(cuts):
                    continue
                text = np.searchsorted(words.bounds, cuts, side="right") - 1
                to = np.searchsorted(cuts, cuts + run_words)
                inside = np.flatnonzero(to < len(cuts))
                inside = inside[text[to[inside]] == text[inside]]
                first, last, text = cuts[inside], cuts[to[inside]], text[inside]
                sums = np.append(np.uint64(0), np.cumsum(mix(join_hashes(words.hashes, SHINGLE_WORDS) + np.uint64(1)), dtype=np.uint64))
                run = mix(sums[last - SHINGLE_WORDS + 1] - sums[first])
                # Bytes that begin a character, so that places are told in characters.
                characters = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
                begin = characters[block.offsets[text]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run.view(np.int64)), batch.column(0).take(pa.array(text + block.first)),
                     pa.array(characters[words.starts[first]] - begin, pa.int64()), pa.array(characters[words.ends[last - 1]] - begin, pa.int64()),
                     pa.array(first - words.bounds[text], pa.int64()), pa.array(last - words.bounds[text], pa.int64())],
                    ["run", "doc_id", "start", "end", "word", "end_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "run long, doc_id long, start long, end long, word long, end_word long")


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose run a smaller document has, from rows sorted by run and document."""
    run, keeper = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        runs, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        begins = np.append(True, runs[1:] != runs[:-1])
        firsts = docs[np.flatnonzero(begins)].copy()
        if runs[0] == run:
            firsts[0] = keeper
        keepers = firsts[np.cumsum(begins) - 1]
        run, keeper = runs[-1], keepers[-1]
        found = pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(keepers)], [*batch.schema.names[1:], "first_doc_id"])
        yield found.filter(pa.array(docs > keepers))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """Passages that documents with smaller ids have too, word for word, where ``min_words`` words or more are found.

    Case and white space don't matter. Null and empty texts have no passages, rows without an
    id take no part, and repeated rows are the same document. A few words at either end
    of a passage lie outside the cuts and aren't found, so of passages of 51 words nearly all
    are reported, and of shorter ones fewer. Returns ``doc_id``, ``start`` and ``end`` (characters
    of the text), ``n_words`` and ``first_doc_id``, a document that has it first.
    """
    runs = _runs(docs.where("doc_id IS NOT NULL"), max(run_words, SHINGLE_WORDS))
    # Rows pass in order, one at a time in effect, so a run that very many documents have needs no memory.
    found = runs.repartition("run").sortWithinPartitions("run", "doc_id").mapInArrow(
        _seen_before, "doc_id long, start long, end long, word long, end_word long, first_doc_id long").distinct()
    order = Window.partitionBy("doc_id").orderBy("start", "end", "first_doc_id")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") > reached, 1).otherwise(0)
    joined = found.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order))
    return joined.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("end_word") - F.min("word")).alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id")).where(F.col("n_words") >= min_words).drop("passage")
