"""Quality score of whole texts: random-indexing word vectors, pooled, then a small network.

Random indexing gives each word a fixed sparse random vector; a word's meaning is the sum
of the vectors of the words beside it, over the whole corpus. Words share a fixed number
of slots by their hash, so the table has the same size for any corpus. A document is the
mean and the spread of its words' vectors. A network with one hidden layer, trained on a
bounded sample of labelled documents, turns that into a score, and a temperature fitted
on rows that the training did not see makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.stored import bounded_sample, documents_of, store
from examflow.llm.words import split_words, text_blocks
from examflow.sources.tables import read_table

SLOTS = 1 << 15
SIZE = 32
BLOCK_SLOTS = 512
SAMPLE_ROWS = 20_000
HIDDEN = 32
THRESHOLD = 0.7
FOLDS, HELD_FOLD = 4, 2


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % folds


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(49)).astype(np.int64)


def add_contexts(table: np.ndarray, hashes: np.ndarray, same_text: np.ndarray) -> None:
    """Add to each word's slot the two signed entries of both neighbours' random vectors."""
    slots = _slots(hashes)
    left, right = slots[:-1][same_text], slots[1:][same_text]
    for k in range(2):
        entry = (hashes >> np.uint64(8 * k)).astype(np.int64) & 0xFF
        column, sign = entry % SIZE, (entry >> 6 & 1) * 2.0 - 1
        for word, beside in ((left, slice(1, None)), (right, slice(None, -1))):
            at = word * SIZE + column[beside][same_text]
            table += np.bincount(at, weights=sign[beside][same_text], minlength=SLOTS * SIZE)


def _summed(rows: DataFrame) -> DataFrame:
    """Add up table blocks within each partition; memory holds one table at most."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(data.as_py(), dtype=np.float32)
                sums[block] = sums[block] + values if block in sums else values.astype(np.float64)
        yield _block_rows(sums)

    return rows.select("block", "data").mapInArrow(add, "block int, data binary")


def _block_rows(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())],
        ["block", "data"])


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors by slot, learned from every neighbouring pair of words of every text."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS * SIZE)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                words = split_words(block, fold_case=False)
                if len(words.hashes) > 1:
                    owner = np.repeat(np.arange(block.rows), np.diff(words.bounds))
                    add_contexts(table, words.hashes, owner[1:] == owner[:-1])
        yield _block_rows(dict(enumerate(table.reshape(-1, BLOCK_SLOTS * SIZE))))

    blocks = docs.select("text").mapInArrow(learn, "block int, data binary")
    spread = _summed(blocks.repartition("block", F.pmod(F.xxhash64("data"), F.lit(16))))
    total = np.zeros((SLOTS // BLOCK_SLOTS, BLOCK_SLOTS * SIZE), dtype=np.float32)
    for row in _summed(spread.repartition("block")).collect():
        total[row.block] += np.frombuffer(row.data, dtype=np.float32)
    vectors = total.reshape(SLOTS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features``: mean and spread of the word vectors, and the log of their number."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = []
            for block in text_blocks(batch.column(1)):
                words = split_words(block, fold_case=False)
                slots = _slots(words.hashes)
                for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                    row = np.zeros(2 * SIZE + 1, dtype=np.float32)
                    if high > low:
                        own = shared.value[slots[low:high]]
                        row[:SIZE], row[SIZE:-1], row[-1] = own.mean(axis=0), own.std(axis=0), np.log(high - low) / 10
                    features.append(row.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pool, "doc_id long, features binary")


@dataclass
class Network:
    """One hidden layer; ``scores`` gives calibrated probabilities."""

    weights: list[np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, epochs: int = 40, seed: int = 5) -> Network:
    """Fit by Adam on four fifths of the rows, then the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    inputs = features.shape[1]
    weights = [rng.normal(0, (2 / inputs) ** 0.5, (inputs, HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
    net = Network(weights, features[used].mean(axis=0), features[used].std(axis=0) + 1e-3)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            x = (features[rows] - net.centre) / net.scale
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (hidden > 0)
            step += 1
            for w, (m, v), g in zip(weights, moments, (x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, truth = net.logits(features[held]), labels[held]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.5, 8, 60)}
        net.temperature = float(min(losses, key=losses.get))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Probability that a document is good, for every whole text.

    Labels (``quality`` 1 or 0) are read only for documents outside the held-out fold, at
    most ``sample_rows`` of them, chosen by a hash of their ids. Word vectors come from
    all texts. Empty and null texts get the score of a text without words; without usable
    labels every score is 0.5. Repeated rows are scored alike. Labels, language, source
    and id are never part of a score.

    Returns ``doc_id, held_out, score, predicted`` (1 if the score reaches ``threshold``).
    """
    pooled = store(pooled_vectors(docs, learn_word_vectors(docs)), "pooled")
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_FOLD
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = bounded_sample(pooled.where(~held_out).join(known, "doc_id"), "doc_id", sample_rows)
    if rows["quality"].nunique() < 2:
        return pooled.select("doc_id", held_out.alias("held_out"), F.lit(0.5).alias("score"), F.lit(0).alias("predicted"))
    features = np.frombuffer(b"".join(rows["features"]), dtype=np.float32).reshape(len(rows), -1).astype(np.float64)
    net = train_network(features, rows["quality"].to_numpy(dtype=np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.float32).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(net.scores(found.astype(np.float64)), pa.float64())],
                ["doc_id", "held_out", "score"])

    scored = pooled.select("doc_id", held_out.alias("held_out"), "features").mapInArrow(
        score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``."""
    return score_quality(documents_of(spark, folder), read_table(spark, folder, "labels"))
