"""Quality rules for texts: counts of words, symbols and repeats, and a verdict on them.

A text fails outright with too few words or too much repetition. Of the rest, an
isolation forest over the rule statistics finds anomalous texts. What is usual, and how
anomalous a text must be to go, is set on all labelled documents, so that hardly any good
one goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.isolation_forest import fit_forest
from examflow.llm.stored import bounded_sample, documents_of, store
from examflow.llm.words import Block, join_hashes, split_words, text_blocks
from examflow.operators.stats import exact_percentiles
from examflow.sources.tables import read_table

MIN_WORDS = 50
WINDOW_WORDS = 3
SAMPLE_ROWS = 25_600
GOOD_ROWS_LOST = 0.005
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals", "n_marks", "n_digits")


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


BLANKS = _bytes_in(" \t\n\v\f\r")
SYMBOLS = _bytes_in("#*$%&|<>")
CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS = _bytes_in("!\"'()+,-./:;=?@[\\]^_`{}~")
DIGITS = _bytes_in("0123456789")
# Every byte of a character but its first has the bits 10 in front.
CHARACTERS = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside a window of three words that the text holds twice or more."""
    runs = join_hashes(hashes, WINDOW_WORDS)
    _, back, times = np.unique(runs, return_inverse=True, return_counts=True)
    inside = np.zeros(len(hashes), dtype=bool)
    for k in range(WINDOW_WORDS):
        inside[np.flatnonzero(times[back] > 1) + k] = True
    return int(inside.sum())


def block_counts(block: Block) -> np.ndarray:
    """The columns ``COUNTS`` for each text of a block."""
    words = split_words(block, fold_case=False)
    n_words = np.diff(words.bounds)
    line_counts, repeats, distinct = [], [], []
    data = block.data.tobytes()
    for i, (low, high) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        lines = [x for x in data[block.offsets[i]:block.offsets[i + 1]].split(b"\n") if x.strip(b" \t\v\f\r")]
        line_counts.append((len(lines), len(lines) - len(set(lines))))
        repeats.append(_repeated_words(words.hashes[low:high]))
        distinct.append(len(np.unique(words.hashes[low:high])))
    n_lines, n_dup_lines = zip(*line_counts)
    count = {name: _per_text(table[block.data], block.offsets) for name, table in
             (("chars", CHARACTERS), ("blanks", BLANKS), ("symbols", SYMBOLS), ("capitals", CAPITALS),
              ("marks", MARKS), ("digits", DIGITS))}
    return np.stack([n_words, count["chars"] - count["blanks"], count["symbols"], n_dup_lines, repeats,
                     n_lines, distinct, count["capitals"], count["marks"], count["digits"]]).astype(np.int64)


def rule_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns ``COUNTS`` of every whole text; a null text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [block_counts(b) for b in text_blocks(batch.column(1))]
            columns = np.concatenate(blocks, axis=1) if blocks else np.zeros((len(COUNTS), 0), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, ", ".join(f"{c} long" for c in ("doc_id", *COUNTS)))


def rule_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares that do not depend on the length of the text, one row per text."""
    c = {name: np.asarray(values, dtype=float) for name, values in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([
        np.minimum(chars / words, 30) / 30, np.minimum(c["n_symbols"] / words, 2), c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        c["n_repeat_words"] / words, c["n_capitals"] / chars, c["n_marks"] / chars, c["n_digits"] / chars,
        # Distinct words grow with about the 0.9th power of the text's length.
        np.minimum(c["n_distinct_words"] / words ** 0.9, 1.5)], axis=1)


def _features_of(batch: pa.RecordBatch) -> np.ndarray:
    return rule_features({c: batch.column(c).to_numpy() for c in COUNTS})


def usual_range(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Median of each statistic over all rows, and the width that holds 99 in 100 of them, not less than 0.02."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _features_of(batch)
            at = np.tile(np.arange(found.shape[1]), len(found))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found.ravel())], ["statistic", "value"])

    rows = exact_percentiles(counts.select(*COUNTS).mapInArrow(features, "statistic long, value double"), ["statistic"], "value",
                             {"low": 0.005, "middle": 0.5, "high": 0.995}).orderBy("statistic").collect()
    low, middle, high = np.array([(r.low, r.middle, r.high) for r in rows]).T
    return middle, np.maximum(high - low, 0.02)


def beyond_usual(features: np.ndarray, usual: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many widths, up to three, each statistic lies outside its usual range.

    Texts that break no rule coincide at zero, so random splits set only the others apart.
    """
    middle, width = usual
    return np.clip(np.abs(features - middle) / width - 1, 0, 3)


def calibrated_threshold(scores: DataFrame, good_rows_lost: float = GOOD_ROWS_LOST) -> float:
    """The lowest ``score`` of the good rows above which at most this share of them lies."""
    last = scores.count() - 1
    if last < 0:
        return 1.0
    share = np.ceil((1 - good_rows_lost) * last) / max(last, 1)
    return exact_percentiles(scores, [], "score", {"threshold": float(share)}).first().threshold + 1e-9


def judge_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                    good_rows_lost: float = GOOD_ROWS_LOST) -> DataFrame:
    """Rule counts and verdict of every document.

    The usual range of each statistic and the threshold come from all labelled documents
    (``quality`` 1 is good). Each tree of the forest grows over a few random rows, as the
    method asks; the trees draw them from ``sample_rows`` labelled documents, chosen among
    all by a hash of their ids. Empty and null texts have no words and fail. Without
    usable labels only the fixed rules decide. Repeated rows are judged alike.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``.
    """
    counts = store(rule_counts(docs), "rule-counts").withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words"))
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = counts.where("NOT base_failed").join(known, "doc_id")
    good = labelled.where("quality = 1")
    rows = bounded_sample(labelled.select("doc_id", *COUNTS), "doc_id", sample_rows)
    if len(rows) < 2:
        return counts.select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed")).alias("kept"))
    usual = usual_range(labelled if good.isEmpty() else good)
    forest = fit_forest(beyond_usual(rule_features({c: rows[c].to_numpy() for c in COUNTS}), usual))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.scores(beyond_usual(_features_of(batch), usual))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *COUNTS[:5], "base_failed")), pa.array(scores)],
                ["doc_id", *COUNTS[:5], "base_failed", "score"])

    scored = store(counts.mapInArrow(score, ", ".join(f"{c} long" for c in ("doc_id", *COUNTS[:5]))
                                     + ", base_failed boolean, score double"), "rule-scores")
    threshold = calibrated_threshold(scored.where("NOT base_failed").join(known.where("quality = 1"), "doc_id"), good_rows_lost)
    return scored.select("doc_id", *COUNTS[:5], "base_failed",
                         (~F.col("base_failed") & (F.col("score") <= threshold)).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that the rules and the forest keep."""
    kept = judge_documents(docs, labels).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every row of ``documents``."""
    return judge_documents(documents_of(spark, folder), read_table(spark, folder, "labels"))
