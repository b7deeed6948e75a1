"""Keep stored tables up to date: merge changed rows, add rows once, and number new keys.

A stored table is Parquet partitioned by one integer column. A merge reads and rewrites
only the partitions that hold the changed keys, with Spark's dynamic partition overwrite:
new files replace a partition's old ones when the job commits, so readers before that see
the table as it was. Merges are written so that running one again gives the same table;
a load that was cut short is simply run again. One load at a time may write a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.scd import assign_surrogate_keys
from examflow.session import scratch_path

PARTITION = "home"


def bucket_of(*keys: str, buckets: int = 64) -> Column:
    """A partition for keys without a natural one, such as a month."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def set_aside(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared scratch folder and read it back."""
    path = scratch_path(frame.sparkSession, f"{name}-{uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitions(rows: DataFrame, path: str, partition: str = PARTITION) -> None:
    """Replace the partitions that ``rows`` has rows for; all others stay as they are."""
    (rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def merge_rows(spark: SparkSession, path: str, changes: DataFrame, keys: Sequence[str],
               combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
    """Merge changes into a stored table; returns the partitions that were rewritten.

    ``changes`` has the column ``home``, the partition in which a new key is stored (the same
    for all its rows). A key that is stored already keeps the partition it has, so no row
    ever moves. ``combine(stored, changes)`` gets the rows of the touched partitions and
    returns their new content, without losing a key.
    """
    stored = read_stored(spark, path)
    if stored is None:
        new = combine(changes.limit(0), changes)
        write_partitions(new, path)
        return sorted(r[0] for r in spark.read.parquet(path).select(PARTITION).distinct().collect())
    known = stored.select(*keys, F.col(PARTITION).alias("__home")).distinct()
    placed = changes.join(known, list(keys), "left").withColumn(PARTITION, F.coalesce("__home", PARTITION)).drop("__home")
    placed = set_aside(placed, "changes")
    touched = sorted(r[0] for r in placed.select(PARTITION).distinct().collect())
    if touched:
        write_partitions(combine(stored.where(F.col(PARTITION).isin(touched)), placed), path)
    return touched


def refresh_table(spark: SparkSession, path: str, rows: DataFrame) -> list[int]:
    """Make a stored table hold exactly these rows; returns the partitions that differed.

    Partitions are compared by their row count and a sum of row hashes, and only those that
    differ are written.
    """
    rows = set_aside(rows, "fresh")
    stored = read_stored(spark, path)
    columns = [c for c in rows.columns if c != PARTITION]

    def digests(table: DataFrame) -> DataFrame:
        return table.groupBy(PARTITION).agg(F.struct(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).alias("digest"))

    fresh = digests(rows)
    if stored is None or set(stored.columns) != set(rows.columns):
        differing = {r[0]: True for r in fresh.collect()}
    else:
        both = fresh.alias("f").join(digests(stored).alias("s"), PARTITION, "full").where("NOT f.digest <=> s.digest")
        differing = {r[0]: r[1] for r in both.select(PARTITION, F.col("f.digest").isNotNull()).collect()}
    if any(differing.values()):
        write_partitions(rows.where(F.col(PARTITION).isin([h for h, has_rows in differing.items() if has_rows])), path)
    for home in (h for h, has_rows in differing.items() if not has_rows):
        # An overwrite by rows can't empty a partition.
        rows.limit(0).drop(PARTITION).write.mode("overwrite").parquet(f"{path}/{PARTITION}={home}")
    return sorted(differing)


def add_once(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose keys are not stored yet, and return just those.

    The rows of one call form one partition, named after the number of calls before it that
    added something. A call that fails adds nothing, so the next one adds its rows.
    """
    stored = read_stored(spark, path)
    new = rows if stored is None else rows.join(stored.select(*keys), list(keys), "left_anti")
    number = 0 if stored is None else stored.agg(F.max(PARTITION)).first()[0] + 1
    new = set_aside(new, "additions")
    if not new.isEmpty():
        write_partitions(new.withColumn(PARTITION, F.lit(number)), path)
    return new


def stable_keys(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Number business keys: those numbered before keep their number, new ones go on from the highest.

    Returns the stored key table, with the columns ``keys`` and ``name``.
    """
    known = read_stored(spark, path)
    highest = 0 if known is None else known.agg(F.max(name)).first()[0]
    asked = rows.select(*keys).distinct()
    new = asked if known is None else asked.join(known.select(*keys), list(keys), "left_anti")
    add_once(spark, path, assign_surrogate_keys(new, list(keys), name, highest), keys)
    stored = read_stored(spark, path)
    return stored.select(*keys, name) if stored is not None else asked.withColumn(name, F.lit(None).cast("bigint"))
