"""Log-probability of whole texts under a backoff n-gram model, held as a table of arcs.

The model's states are word histories. An arc reads a word and adds its discounted
log-probability; where a history has no arc for a word, its failure arc leads to the next
shorter history and adds a backoff weight.

Every n-gram that occurs twice or more in the training documents is an arc, over all
words, so the model grows with the corpus. The words before a position fix its state.
So the score of a walk is a sum over the n-grams of a text: each adds what its arc gains
over the failure path, and the backoff weight of the state that it leads to. Tasks share
a fixed number of the most frequent arcs; all others are joined to the texts that use them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.key_filter import is_set
from examflow.llm.packed import deal, slice_bits, unpack
from examflow.llm.quality_classifier import fold_of
from examflow.llm.stored import documents_of, shuffles_freed, store, stored
from examflow.llm.words import Block, Words, mix, split_words, text_blocks

ORDER = 3
SHARED_WORDS = 1 << 18
SHARED_NGRAMS = 1 << 19
FILTER_BITS = 28
FILTER_SLICES = 10
PREFIX_BITS = 20
DISCOUNT = 0.7
FOLDS, HELD_FOLD = 7, 2
END = np.uint64(0x656E64)
PENDING = 1 << 21
WALKED = pa.schema([
    ("slice", pa.int32()), ("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("base", pa.float64()), ("score", pa.float64()), ("keys", pa.binary()), ("rows", pa.binary())])


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words followed by one end, and the bounds of the texts."""
    words: Words = split_words(block)
    bounds = words.bounds + np.arange(len(words.bounds))
    return np.insert(words.hashes, words.bounds[1:], END), bounds


def joined_keys(history: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Key of each n-gram from the keys of all its words but the last, and of all but the first."""
    return mix(history * np.uint64(0xD6E8FEB86659FD93) + rest * np.uint64(0xA0761D6478BD642F))


def ngrams_of(tokens: np.ndarray, bounds: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from two words on: keys by first word, and the text of each, or -1 across two texts."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = tokens
    for n in range(2, order + 1):
        keys = joined_keys(keys[:-1], keys[1:])
        yield keys, np.where(text[:len(keys)] == text[n - 1:], text[:len(keys)], -1)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first of each group of equal keys, and the sum of their counts."""
    order = np.argsort(keys)
    found = keys[order]
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    return order[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def count_words(docs: DataFrame) -> DataFrame:
    """``key, n`` of every word; tasks add up their own words before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        pending: list[np.ndarray] = []

        def add_up() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([keys, *pending])
            first, n = _merge(every, np.append(counts, np.ones(len(every) - len(keys), dtype=np.int64)))
            pending.clear()
            return every[first], n

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                pending.append(tokens_of(block)[0])
                if sum(map(len, pending)) > PENDING:
                    keys, counts = add_up()
                    if len(keys) > PENDING:
                        yield rows()
                        keys, counts = keys[:0], counts[:0]
        keys, counts = add_up()
        yield rows()

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent keys, at most ``most`` of them.

    Counts fall into steps of an eighth of a doubling; whole steps are taken while they fit.
    """
    step = F.floor(F.log2("n") * 8)
    kept, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        kept += row["count"]
        if kept > most:
            break
        least = row.step
    return counts.where(step >= least if least is not None else F.lit(False)).toArrow().to_pandas()


def repeated_ngrams(docs: DataFrame, order: int) -> np.ndarray:
    """Table of bits of the n-grams that occur twice or more; it may let others pass.

    Keys travel in slices of their range, each as a list of 32-bit numbers.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []

        def rows() -> list[pa.RecordBatch]:
            found = np.sort(np.concatenate(pending))
            keep = np.ones(len(found), dtype=bool)
            keep[2:] = found[2:] != found[:-2]
            found = found[keep]
            pending.clear()
            return deal(found, FILTER_SLICES, keys=(found >> np.uint64(32 - FILTER_SLICES)).astype(np.uint32)).to_batches()

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                pending += [found[text >= 0] for found, text in ngrams_of(*tokens_of(block), order)]
                if sum(map(len, pending)) > 2 * PENDING:
                    yield from rows()
        if pending:
            yield from rows()

    def bits(group: pa.Table) -> pa.Table:
        found = np.sort(unpack(group["keys"], np.uint32))
        found = found[1:][found[1:] == found[:-1]] >> np.uint32(32 + FILTER_SLICES - FILTER_BITS)
        table = np.zeros(1 << FILTER_BITS - FILTER_SLICES, dtype=bool)
        table[found] = True
        return pa.table({"slice": group["slice"][:1], "bits": [np.packbits(table, bitorder="little").tobytes()]})

    found = docs.select("text").mapInArrow(keys, "slice int, keys binary").groupBy("slice").applyInArrow(
        bits, "slice int, bits binary").toArrow()
    table = np.zeros((1 << FILTER_SLICES, 1 << FILTER_BITS - FILTER_SLICES - 6), dtype=np.uint64)
    for at, own in zip(found["slice"].to_pylist(), found["bits"].to_pylist()):
        table[at] = np.frombuffer(own, dtype=np.uint64)
    return table.reshape(-1)


def count_ngrams(docs: DataFrame, repeated: Broadcast[np.ndarray], order: int, slices: int) -> DataFrame:
    """``length, key, history, rest, n`` of every n-gram of two words or more that occurs twice or more.

    ``history`` and ``rest`` are the keys of all its words but the last, and of all but the
    first. ``repeated`` leaves out most of the n-grams that occur once.
    """

    def merged(history: np.ndarray, rest: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        keys = joined_keys(history, rest)
        first, n = _merge(keys, n)
        return keys[first], history[first], rest[first], n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[list[np.ndarray]] = [[] for _ in range(2, order + 1)]

        def rows() -> Iterator[pa.RecordBatch]:
            for length, parts in enumerate(pending, 2):
                history, rest = np.concatenate(parts, axis=1)
                keys, history, rest, n = merged(history, rest, np.ones(len(rest), dtype=np.int64))
                parts.clear()
                table = deal(keys, slices, history=history, rest=rest, n=n.astype(np.uint32))
                yield from table.add_column(0, "length", pa.array(np.full(len(table), length, dtype=np.int32))).to_batches()

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens, bounds = tokens_of(block)
                shorter = tokens
                for parts, (keys, text) in zip(pending, ngrams_of(tokens, bounds, order)):
                    at = np.flatnonzero((text >= 0) & is_set(repeated.value, keys))
                    parts.append(np.stack([shorter[at], shorter[at + 1]]))
                    shorter = keys
                if sum(p.shape[1] for parts in pending for p in parts) > 2 * PENDING:
                    yield from rows()
        if any(pending):
            yield from rows()

    def add_up(group: pa.Table) -> pa.Table:
        found = merged(*(unpack(group[c], kind) for c, kind in (("history", np.uint64), ("rest", np.uint64), ("n", np.uint32))))
        often = found[3] > 1
        columns = [pa.array(c[often].view(np.int64)) for c in (*found[:3], found[3].astype(np.int64))]
        length = pa.array(np.full(len(columns[0]), group["length"][0].as_py(), dtype=np.int32))
        return pa.table([length, *columns], ["length", "key", "history", "rest", "n"])

    return docs.select("text").mapInArrow(count, "length int, slice int, history binary, rest binary, n binary").groupBy(
        "length", "slice").applyInArrow(add_up, "length int, key long, history long, rest long, n long")


def learn_arcs(docs: DataFrame, order: int = ORDER) -> tuple[list[DataFrame], int, int, Broadcast[np.ndarray]]:
    """The whole model: a table ``key, n, weight`` of arcs for each length, the tokens and the distinct words.

    ``weight`` is what reading the n-gram adds to a text's score, over that of its shorter
    n-grams; for a single word, over that of a word never seen. Last comes a table of bits
    that has those of all arcs of two words or more.
    """
    with shuffles_freed(docs.sparkSession), ExitStack() as used:
        counts = used.enter_context(stored(count_words(docs), "word-counts"))
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        gain = F.log10(F.col("n") + 1.0)
        level = counts.select("key", "n", (gain + unseen(total, distinct)).alias("chance"), gain.alias("gain"))
        repeated = docs.sparkSession.sparkContext.broadcast(repeated_ngrams(docs, order))
        ngrams = used.enter_context(stored(count_ngrams(docs, repeated, order, slice_bits(total)), "ngrams"))
        arcs = []
        for n in range(2, order + 1):
            below = level.select(F.col("key").alias("rest"), F.col("chance").alias("below"))
            with stored(ngrams.where(F.col("length") == n).join(below, "rest").select("key", "history", "n", "below"), "longer") as longer:
                left = longer.groupBy(F.col("history").alias("key")).agg(
                    F.sum(F.col("n") - DISCOUNT).alias("used"), F.sum(F.pow(F.lit(10.0), "below")).alias("below"))
                backoff = F.log10(F.greatest(1 - F.col("used") / F.col("n"), F.lit(1e-9))
                                  / F.greatest(1 - F.col("below"), F.lit(1e-9)))
                level = store(level.join(left, "key", "left").select("key", "n", "gain", backoff.alias("backoff")), "states")
                arcs.append(level.select("key", "n", (F.col("gain") + F.coalesce("backoff", F.lit(0.0))).alias("weight")))
                chance = F.log10((F.col("n") - DISCOUNT) / F.col("times"))
                states = level.where("backoff IS NOT NULL").select(F.col("key").alias("history"), F.col("n").alias("times"), "backoff")
                found = longer.join(states, "history").select(
                    "key", "n", chance.alias("chance"), (chance - F.col("below") - F.col("backoff")).alias("gain"))
                level = store(found, "arcs") if n == order else used.enter_context(stored(found, "arcs"))
        if order == 1:
            level = store(level, "arcs")
        return [*arcs, level.select("key", "n", F.col("gain").alias("weight"))], total, distinct, repeated


def unseen(total: int, distinct: int) -> float:
    """Log10 probability of a word that training never saw."""
    return -float(np.log10(total + distinct + 1.0))


@dataclass
class SortedArcs:
    """Arcs sorted by key; the last entry stands for all others and adds nothing."""

    keys: np.ndarray
    gains: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        # Keys are hashes, so few of them have the same first bits.
        starts = np.arange((1 << PREFIX_BITS) + 1, dtype=np.uint64)
        self.starts = np.searchsorted(self.keys[:-1] >> np.uint64(64 - PREFIX_BITS), starts).astype(np.int32)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1 where it has no arc here."""
        found = np.full(len(keys), -1)
        prefix = (keys >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)
        at, end = self.starts[prefix], self.starts[prefix + 1]
        left = np.flatnonzero(at < end)
        at, end = at[left], end[left]
        while len(left):
            same = self.keys[at] == keys[left]
            found[left[same]] = at[same]
            more = ~same & (at + 1 < end)
            left, at, end = left[more], at[more] + 1, end[more]
        return found


def sorted_arcs(keys: np.ndarray, n: np.ndarray, weights: np.ndarray) -> SortedArcs:
    order = np.argsort(keys)
    columns = (keys, np.log10(n + 1.0), weights)
    return SortedArcs(*(np.append(c[order], c.dtype.type(0)) for c in columns))


def shared_arcs(arcs: list[DataFrame], words: int, ngrams: int) -> SortedArcs:
    """The most frequent arcs."""
    first, *others = (most_frequent(a, words if not i else ngrams // max(len(arcs) - 1, 1)) for i, a in enumerate(arcs))
    rows = pd.concat([first, *(o.assign(n=0) for o in others)])
    keys = rows["key"].to_numpy(dtype=np.int64).view(np.uint64)
    return sorted_arcs(keys, rows["n"].to_numpy(dtype=float), rows["weight"].to_numpy(dtype=float))


def _walked(docs: DataFrame, repeated: Broadcast[np.ndarray], shared: SortedArcs, rare: float, order: int, slices: int) -> DataFrame:
    """Scores of each text by the shared arcs, and in slices the keys that may have other arcs with the rows that use them."""
    model = docs.sparkSession.sparkContext.broadcast(shared)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = model.value
        pending: list[tuple[np.ndarray, np.ndarray]] = []

        def others() -> list[pa.RecordBatch]:
            rows, keys = map(np.concatenate, zip(*pending))
            pending.clear()
            first = rows.min() if len(rows) else 0
            rows = rows - first
            table = deal(keys, slices, keys=keys, rows=rows.astype(np.uint16 if rows.max(initial=0) < 1 << 16 else np.uint32))
            return whole(table.append_column("row", pa.array(np.full(len(table), first))))

        def whole(table: pa.Table) -> list[pa.RecordBatch]:
            missing = {f.name: pa.nulls(len(table), f.type) for f in WALKED if f.name not in table.column_names}
            return pa.table({f.name: missing[f.name] if f.name in missing else table[f.name] for f in WALKED}).to_batches()

        for batch in batches:
            row = batch.column(2).to_numpy()
            for block in text_blocks(batch.column(1)):
                tokens, bounds = tokens_of(block)
                sizes, at = np.diff(bounds), shared.look_up(tokens)
                text = np.repeat(np.arange(block.rows), sizes)
                n_shared = np.bincount(text[at >= 0], minlength=block.rows)
                base = np.bincount(text, shared.gains[at], block.rows) + sizes * rare
                score = np.bincount(text, shared.weights[at], block.rows) + sizes * rare
                own = row[block.first:block.first + block.rows]
                pending.append((own[text[at < 0]], tokens[at < 0]))
                for keys, owner in ngrams_of(tokens, bounds, order):
                    found = (owner >= 0) & is_set(repeated.value, keys)
                    keys, owner = keys[found], owner[found]
                    at = shared.look_up(keys)
                    score += np.bincount(owner, shared.weights[at], block.rows)
                    pending.append((own[owner[at < 0]], keys[at < 0]))
                yield from whole(pa.table({
                    "slice": pa.array(own & (1 << slices) - 1, pa.int32()), "row": own,
                    "doc_id": batch.column(0).slice(block.first, block.rows),
                    "n_tokens": sizes, "n_known": n_shared, "base": base, "score": score}))
                if sum(len(keys) for _, keys in pending) > PENDING:
                    yield from others()
        if pending:
            yield from others()

    return docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id()).mapInArrow(
        walk, "slice int, row long, doc_id long, n_tokens long, n_known long, base double, score double, keys binary, rows binary")


def _sliced(arcs: DataFrame, slices: int) -> DataFrame:
    """Arcs of each slice of their keys, packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []

        def rows() -> list[pa.RecordBatch]:
            key, n, weight = (c.to_numpy() for c in pa.Table.from_batches(pending).columns)
            pending.clear()
            return deal(key.view(np.uint64), slices, arcs=key, n=n, weight=weight).to_batches()

        for batch in batches:
            pending.append(batch)
            if sum(b.num_rows for b in pending) > PENDING:
                yield from rows()
        if pending:
            yield from rows()

    return arcs.select("key", "n", "weight").mapInArrow(pack, "slice int, arcs binary, n binary, weight binary")


def _add_arcs(walked: pa.Table, arcs: pa.Table) -> pa.Table:
    """The rows of texts in a slice, and what its arcs add to the texts that use them."""
    texts = walked.filter(pc.is_null(walked["keys"])).drop_columns(["slice", "keys", "rows"])
    uses = walked.filter(pc.is_valid(walked["keys"]))
    known, n, weight = (unpack(arcs[c], kind) for c, kind in (("arcs", np.uint64), ("n", np.int64), ("weight", np.float64)))
    keys = unpack(uses["keys"], np.uint64)
    if not len(known) or not len(keys):
        return texts
    rows = np.concatenate([
        np.frombuffer(own, dtype=np.uint16 if 4 * len(own) == size else np.uint32) + np.int64(first) for own, size, first in
        zip(uses["rows"].to_pylist(), pc.binary_length(uses["keys"]).to_pylist(), uses["row"].to_pylist())])
    # Keys of a slice have the same first bits, so these go last.
    turn = lambda k: k << np.uint64(16) | k >> np.uint64(48)
    own_arcs = sorted_arcs(turn(known), n, weight)
    at = own_arcs.look_up(turn(keys))
    found = at >= 0
    gains, weights = own_arcs.gains[at[found]], own_arcs.weights[at[found]]
    row, own = np.unique(rows[found], return_inverse=True)
    more = pa.table({
        "row": row, "doc_id": pa.nulls(len(row), pa.int64()), "n_tokens": np.zeros(len(row), dtype=np.int64),
        "n_known": np.bincount(own[gains > 0], minlength=len(row)), "base": np.bincount(own, gains, len(row)),
        "score": np.bincount(own, weights, len(row))})
    return pa.concat_tables([texts, more.cast(texts.schema)])


def score_texts(docs: DataFrame, order: int = ORDER, shared_words: int = SHARED_WORDS,
                shared_ngrams: int = SHARED_NGRAMS) -> DataFrame:
    """Log10 probability of every whole text, with the model learned from all but one fold.

    Words are split at white space with A-Z lower-cased, and each text closes with an end
    token; an empty or null text is one end. ``base_score`` uses single words only, with
    one added to every count; ``score`` is that of the backoff model. With no training
    texts both are that of the smoothing alone. Repeated rows are learned and scored each
    time. ``shared_words`` and ``shared_ngrams`` set how many arcs tasks hold in memory;
    they do not change the result.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score, score``.
    """
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_FOLD
    arcs, total, distinct, repeated = learn_arcs(docs.where(~held_out), order)
    shared, slices = shared_arcs(arcs, shared_words, shared_ngrams), slice_bits(total)
    table = arcs[0]
    for longer in arcs[1:]:
        table = table.unionAll(longer.withColumn("n", F.lit(0).cast("long")))
    walked = _walked(docs, repeated, shared, unseen(total, distinct), order, slices)
    return walked.groupBy("slice").cogroup(_sliced(table, slices).groupBy("slice")).applyInArrow(
        _add_arcs, "row long, doc_id long, n_tokens long, n_known long, base double, score double").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score"))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every row of ``documents``."""
    return score_texts(documents_of(spark, folder))
