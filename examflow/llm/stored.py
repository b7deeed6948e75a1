"""Intermediate tables in the shared checkpoint folder, and small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.session import scratch_path
from examflow.sources.tables import read_table

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, which cuts its lineage.

    Later steps read files that every executor reaches, so losing an executor costs
    only the tasks that it was running.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, f"{name}-{uuid4().hex}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def stored(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """As `store`, for a table that only the steps inside read: it is removed after them."""
    spark = frame.sparkSession
    path = scratch_path(spark, f"{name}-{uuid4().hex}")
    frame.write.parquet(path)
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        own = spark._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each action inside as soon as it ends.

    For steps that store what they make: nothing reads their shuffles again, and without
    this all of them stay on disk until the driver collects its garbage.
    """
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_table(spark, folder, "documents")


def bounded_sample(rows: DataFrame, key: str, most: int) -> pd.DataFrame:
    """At most ``most`` rows on the driver, chosen by a hash of a key and sorted by it.

    A first count sets the share of hashes to take, so tasks never send more than the
    sample. A tenth is left as room for chance.
    """
    total = rows.count()
    if total > most:
        share = F.lit(int(0.9 * most / total * (1 << 30)))
        rows = rows.where(F.xxhash64(key).bitwiseAND(F.lit((1 << 30) - 1)) < share).limit(most)
    return rows.toPandas().sort_values(key, kind="stable", ignore_index=True)


def grouped_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of equal first column, from batches sorted by it."""
    kept: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if kept and len(keys) and kept[0].column(0)[0].as_py() != keys[0]:
            yield pa.concat_tables(kept)
            kept = []
        edges = [0, *cuts.tolist(), len(keys)]
        for low, high in zip(edges[:-1], edges[1:]):
            part = table.slice(low, high - low)
            if high < len(keys):
                yield pa.concat_tables([*kept, part])
                kept = []
            elif high > low:
                kept.append(part)
    if kept:
        yield pa.concat_tables(kept)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches sorted by their first column, cut only between different values of it."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table, keys = pa.Table.from_batches([batch]), batch.column(0).to_numpy()
        if kept and kept[0].column(0)[0].as_py() == keys[-1]:
            kept.append(table)
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if kept or last:
            yield pa.concat_tables([*kept, table.slice(0, last)])
        kept = [table.slice(last)]
    if kept:
        yield pa.concat_tables(kept)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node that it reaches.

    Alternates two steps until nothing changes: each node hands the smallest of its
    neighbours to its larger neighbours, then to its smaller ones. Every step is a
    minimum per node and a join, so no node's neighbours are ever gathered in one
    place; the minima are stored first, so that Spark can split the join at a hub. Returns ``node, root``; nodes without links are absent.
    """
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = store(edges.where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        edges = store(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = store(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
        down = edges.join(least, "a")
        edges = down.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        edges = store(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
