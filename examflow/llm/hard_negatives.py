"""Mine hard negatives: rows of another label that score nearly as high as a true match.

Scores are inner products. Rows are dealt evenly into blocks, each searched through a cover
tree (`cover_tree`). A first search finds each anchor's positives, a second one the
negatives in the window of scores below each of them. Anchors travel to the blocks in
shards, so no task holds more than one block and one shard, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.llm.cover_tree import CoverTree, exact_type
from examflow.llm.stored import store
from examflow.llm.vectors import as_matrix, in_steps, longest, usable
from examflow.sources.tables import read_table

BLOCK_ROWS = 4096
SHARD_ANCHORS = 8192
POSITIVES = NEGATIVES = 5
STEPS = 256
# Scores of vectors with smaller entries fit a long.
LARGEST_ENTRY = 1 << 20
_NODES = "block int, node int, id long, label long, x array<long>, first int, last int, radius double, length double"


def numbered_rows(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """One row ``id, label, x`` per id; of rows that share an id, the one of smallest label and vector."""
    named = rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("x")).alias("row"))
    return named.where("id IS NOT NULL AND row.label IS NOT NULL AND row.x IS NOT NULL").groupBy("id").agg(
        F.min("row").alias("row")).select("id", "row.label", "row.x")


def block_trees(rows: DataFrame, blocks: int) -> DataFrame:
    """Deal rows evenly into blocks and lay out each as a cover tree, one row per node."""

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        tree = CoverTree.build(as_matrix(table["x"], longest(table["x"])))
        nodes = table.take(pa.array(tree.rows))
        return pa.table({"block": nodes["block"], "node": pa.array(np.arange(len(nodes)), pa.int32()), "id": nodes["id"], "label": nodes["label"], "x": nodes["x"],
                         "first": pa.array(tree.first, pa.int32()), "last": pa.array(tree.last, pa.int32()),
                         "radius": tree.radius, "length": np.full(len(nodes), tree.length)})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy("block").applyInArrow(grow, _NODES)


def search_blocks(trees: DataFrame, anchors: DataFrame, blocks: int, shards: int, most: int, same_label: bool) -> DataFrame:
    """Search every block for every anchor: at most ``most`` rows per block and window of scores.

    ``anchors`` has ``id, label, x`` and the windows ``lows, highs``. Returns ``anchor,
    window, id, score``, with windows numbered from 0.
    """
    find = _finder(most, same_label)
    shard = F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sent = anchors.withColumn("shard", shard).select("*", every(blocks).alias("block"))
    return trees.select("*", every(shards).alias("shard")).groupBy("block", "shard").cogroup(
        sent.groupBy("block", "shard")).applyInArrow(find, "anchor long, window int, id long, score long")


def _finder(most: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(nodes: pa.Table, anchors: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {"anchor": [], "window": [], "id": [], "score": []}
        if nodes.num_rows and anchors.num_rows:
            nodes = nodes.sort_by("node")
            width = longest(nodes["x"], anchors["x"])
            vectors, queries = as_matrix(nodes["x"], width), as_matrix(anchors["x"], width)
            exact = exact_type(max(int(np.abs(m).max(initial=0)) for m in (vectors, queries)), width)
            column = lambda name: nodes[name].to_numpy()
            tree = CoverTree(vectors.astype(exact), np.arange(len(nodes)), column("first"), column("last"),
                             column("radius"), float(column("length")[0]))
            ids, labels = column("id"), column("label")
            queries = queries.astype(exact)
            for x, row in zip(queries, anchors.drop_columns(["x"]).to_pylist()):
                wanted = (labels == row["label"]) & (ids != row["id"]) if same_label else labels != row["label"]
                windows = tree.search(x, wanted, ids, np.array(row["lows"]), np.array(row["highs"]), most)
                for k, (scores, found) in enumerate(windows):
                    out["anchor"].append(np.full(len(found), row["id"]))
                    out["window"].append(np.full(len(found), k, dtype=np.int32))
                    out["id"].append(found)
                    out["score"].append(scores)
        kinds = {"anchor": np.int64, "window": np.int32, "id": np.int64, "score": np.int64}
        return pa.table({k: np.concatenate([np.zeros(0, dtype=kinds[k]), *v]) for k, v in out.items()})

    return find


def _ranked(found: DataFrame, by: list[str], most: int) -> DataFrame:
    """Number the rows of each group by falling score and rising id, keeping the first ``most``."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, least_percent: int = 80, positives: int = POSITIVES,
                        negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels below it.

    ``rows`` comes from `numbered_rows`; ``is_anchor`` picks anchors by its columns. A
    negative scores at most as high as its positive and at least ``least_percent`` of it.
    Equal scores are ordered by id. A positive with a score below zero, or without such
    negatives, gives no row. Returns ``anchor, positive, positive_score, rank, id, score``.
    """
    rows = store(rows, "rows")
    anchors = rows.where(is_anchor)
    total, starting = rows.agg(F.count("*"), F.count(F.when(is_anchor, 1))).first()
    blocks, shards = max(1, -(-total // BLOCK_ROWS)), max(1, -(-starting // SHARD_ANCHORS))
    trees = store(block_trees(rows, blocks), "trees")
    anything = anchors.select("*", F.array(F.lit(-1 << 62)).alias("lows"), F.array(F.lit(1 << 62)).alias("highs"))
    best = _ranked(search_blocks(trees, anything, blocks, shards, positives, True), ["anchor"], positives)
    best = best.where("score >= 0").select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"), "rank")
    best = store(best, "positives")
    least = F.expr(f"positive_score div 100 * {least_percent} + (positive_score % 100 * {least_percent} + 99) div 100")
    per_anchor = best.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", F.col("positive_score").alias("high"), least.alias("low")))).alias("w"))
    windows = anchors.join(per_anchor, "id").select("id", "label", "x", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    found = _ranked(search_blocks(trees, windows, blocks, shards, negatives, False), ["anchor", "window"], negatives)
    named = best.select("anchor", "positive", "positive_score", F.dense_rank().over(Window.partitionBy("anchor").orderBy("rank")).alias("window"))
    return named.join(found.withColumn("window", F.col("window") + 1), ["anchor", "window"]).drop("window")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives among all embeddings, for the anchors whose id is divisible by 100.

    Entries are put on a grid of 1/256. Every seventh row gets the next label, which plants
    matches that a label check alone would miss. Rows without an id or a label take no part,
    nor do vectors that are null or have a null or non-finite entry (or one beyond
    ``LARGEST_ENTRY``). Shorter vectors count as filled up with zeros.
    """
    rows = read_table(spark, folder, "embeddings").where(usable(F.col("embedding"), LARGEST_ENTRY))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = numbered_rows(rows.select("vec_id", label.alias("label"), in_steps(F.col("embedding"), STEPS).alias("x")), "vec_id", "label", "x")
    return mine_hard_negatives(rows, F.col("id") % 100 == 0).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
