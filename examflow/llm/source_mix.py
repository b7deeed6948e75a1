"""Mix documents of several sources to target weights, in equal blocks of words.

Sainte-Lague apportionment gives each source, and then each shard of a source, a whole
number of blocks: the next block always goes where target / (2 * blocks held + 1) is
highest. A shard lays its documents out in a seeded random order and gives up its first
blocks, starting over when its quota is longer than the shard. Everything is DataFrame
work on one narrow row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.llm.stored import documents_of, store

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 50_000
SEED = 11
WORD = r"[^\x20\x09-\x0D]+"


def apportion(parties: DataFrame, keys: list[str], group: list[str], weight: str, seats: Column) -> DataFrame:
    """Split each group's seats over its parties by highest quotients; adds ``blocks``.

    With n parties, the final divisor lies within n / 2 seats of the ideal one. Seats
    below that range are certain, so only about three quotients per party are ranked.
    Ties go to the party that comes first by its keys.
    """
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    share = F.coalesce(F.col(weight) / F.nullif(F.sum(weight).over(whole), F.lit(0)), F.lit(0.0))
    rows = parties.withColumn("_seats", seats).withColumn("_share", share).withColumn(
        "_slack", F.col("_share") * F.count("*").over(whole) / 2 + 0.5 + 1e-6)
    rows = rows.withColumn("_sure", F.greatest(F.lit(0), F.ceil(F.expr("_seats * _share - _slack")))).withColumn(
        "_most", F.greatest("_sure", F.floor(F.expr("_seats * _share + _slack"))))
    rows = rows.withColumn("_open", F.col("_seats") - F.sum("_sure").over(whole)).withColumn(
        "_held", F.explode_outer(F.expr("IF(_share > 0 AND _most > _sure, sequence(_sure, _most - 1), NULL)")))
    ranked = rows.withColumn("_rank", F.row_number().over(whole.orderBy(
        (F.col(weight) / (2 * F.col("_held") + 1)).desc_nulls_last(), *(F.col(k).asc_nulls_last() for k in keys))))
    won = F.sum(F.expr("IF(_held IS NOT NULL AND _rank <= _open, 1, 0)")) + F.first("_sure")
    kept = [F.first(c).alias(c) for c in parties.columns if c not in keys]
    return ranked.groupBy(*keys).agg(*kept, won.cast("long").alias("blocks"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_share: float = MIX_SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words wanted of each source: shares by weight, none above ``most_repeats`` times its size.

    What a full source leaves over is shared out again by weight. Sources fill up in
    order of size per weight, so running sums tell which ones are full. One row per source.
    """
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    rows = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")).withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * most_repeats).withColumn(
        "total", F.sum("source_size").over(every) * mix_share)
    filling = every.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("full", F.col("most") * F.sum("weight").over(onward) <= F.col("weight") * (
        F.col("total") - F.coalesce(F.sum("most").over(upto), F.lit(0))))
    left = F.col("total") - F.sum(F.expr("IF(full, most, 0)")).over(every)
    free = F.sum(F.expr("IF(full, 0, weight)")).over(every)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * left / free)
    return rows.select("source", "source_size", "n_docs", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_share: float = MIX_SHARE,
                most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS,
                shard_documents: int = SHARD_DOCUMENTS, seed: int = SEED) -> DataFrame:
    """How many words a mix takes of every document.

    Sources, in order of their names with null last, weigh ``weights`` in turn and share
    ``mix_share`` times all words. Returns one row per input row: ``doc_id``, ``size`` (its
    words; a null text has none), ``source_size`` and ``target`` of its source, and
    ``taken``, at most ``most_repeats`` times its size. The same rows give the same mix in
    any order; repeated rows count as documents of their own. Only ``doc_id``, ``text``
    and ``source`` are read.
    """
    sized = store(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)
    sources = store(apportion(source_targets(sized, weights, mix_share, most_repeats), ["source"], [], "target", blocks)
                    .withColumnRenamed("blocks", "source_blocks"), "sources")
    same_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    order = F.xxhash64("d.doc_id", F.lit(seed))
    placed = sized.alias("d").join(sources.alias("s"), same_source).select(
        "d.doc_id", "d.source", "d.size", "source_size", "target", "source_blocks", order.alias("place"),
        F.pmod(F.xxhash64("d.doc_id", F.lit(seed + 1)), F.ceil(F.col("n_docs") / shard_documents)).alias("shard"))
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    quotas = apportion(shards, ["source", "shard"], ["source"], "shard_size", F.col("source_blocks"))
    laid = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = placed.withColumn("start", F.coalesce(F.sum("size").over(laid), F.lit(0))).alias("d").join(
        quotas.alias("s"), same_source & (F.col("d.shard") == F.col("s.shard"))).select(
        "doc_id", "size", "source_size", "target", "start", "shard_size", (F.col("blocks") * block_words).alias("quota"))
    taken = F.expr("IF(size = 0, 0, quota div shard_size * size + greatest(0, least(size, quota % shard_size - start)))")
    return rows.select("doc_id", "size", "source_size", "target",
                       F.least(taken, F.col("size") * most_repeats).cast("long").alias("taken"))


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix uses, with ``mix_words``: how many words to take of each, repeats counted."""
    taken = mix_sources(docs, **settings).where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("mix_words"))
    return docs.drop("mix_words").join(taken, "doc_id").select(*(c for c in docs.columns if c != "mix_words"), "mix_words")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over every row of ``documents``."""
    return mix_sources(documents_of(spark, folder))
