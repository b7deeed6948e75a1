"""Follow parent links to the root of every chain, with a cycle guard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.session import checkpoint_dir


def walk_chains(links: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """Walk every node's parent links back to its root.

    ``links`` has one row per node with its parent (NULL for none). A walk stops
    at a node with no parent, at a parent that is not a node (which then is the
    root), or where the next step would revisit a node of the walk (cycle guard,
    ``in_cycle`` true). Returns node, root, depth (0 at the root), path (root first)
    and in_cycle.

    Each round a walk takes over the walk of the node it has reached, so walks double in
    length and the longest chain of n links takes about log2(n) joins. Rounds are
    checkpointed to the shared checkpoint folder: the lineage stays short, and a lost
    executor costs one round at most.
    """
    checkpoint_dir(links.sparkSession)
    state = links.select(
        F.col(node).alias("node"), F.array(F.col(node)).alias("walk"), F.col(parent).alias("next"), F.lit(False).alias("in_cycle"))
    while True:
        state = state.checkpoint()
        going = state.where("next IS NOT NULL")
        if going.isEmpty():
            break
        ahead = state.select(F.col("node").alias("at"), F.col("walk").alias("further"), F.col("next").alias("beyond"),
                             F.col("in_cycle").alias("turns"))
        walk = F.concat("walk", F.coalesce("further", F.array("next")))
        joined = going.join(ahead, F.col("next") == F.col("at"), "left").select(
            "node", F.array_distinct(walk).alias("walk"), "beyond", F.coalesce("turns", F.lit(False)).alias("turns"), F.size(walk).alias("steps"))
        # A node met twice closes a cycle; the walk ends before it would come back.
        closed = F.col("turns") | (F.col("steps") > F.size("walk"))
        state = state.where("next IS NULL").unionByName(joined.select(
            "node", "walk", F.when(~closed, F.col("beyond")).alias("next"), closed.alias("in_cycle")))
    return state.select(
        F.col("node").alias(node), F.element_at("walk", -1).alias("root"), (F.size("walk") - 1).cast("int").alias("depth"),
        F.array_join(F.reverse("walk"), " > ").alias("path"), "in_cycle")


def linked_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """Group nodes that are linked, directly or through others: ``node`` and its group's smallest node, ``root``.

    In each round every node follows its smallest neighbours down as far as they lead, and
    the links between the nodes reached are taken up in the next round. At least half of the
    nodes drop out each time, so few rounds are needed whatever the groups look like.
    """
    edges = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    checkpoint_dir(links.sparkSession)
    groups = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while True:
        edges = edges.checkpoint()
        if edges.isEmpty():
            return groups
        least = edges.groupBy("a").agg(F.min("b").alias("b"))
        down = walk_chains(least.select("a", F.when(F.col("b") < F.col("a"), F.col("b")).alias("b")), "a", "b").select(F.col("a").alias("at"), F.col("root").alias("end"))
        groups = groups.join(down, F.col("root") == F.col("at"), "left").select("node", F.coalesce("end", "root").alias("root")).checkpoint()
        edges = edges.join(down, F.col("a") == F.col("at")).select(F.col("end").alias("a"), "b").join(
            down, F.col("b") == F.col("at")).select("a", F.col("end").alias("b")).where("a <> b").distinct()
