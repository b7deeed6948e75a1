"""Change data: snapshot diffs, applying change streams, and global sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def derive_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Change feed between two snapshots: INSERT for new keys, DELETE for removed keys, and
    for keys whose columns differ null-safely a DELETE pre-image and an INSERT post-image,
    both flagged ``is_update``. Unchanged keys give nothing."""
    o = old.select(*keys, F.struct(*columns).alias("o"), F.lit(True).alias("__o"))
    n = new.select(*keys, F.struct(*columns).alias("n"), F.lit(True).alias("__n"))
    j = o.join(n, list(keys), "full")
    same = reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in columns])
    both = F.col("__o").isNotNull() & F.col("__n").isNotNull()
    changed = both & ~same
    rows = F.array_compact(F.array(
        F.when(F.col("__o").isNull(), F.struct(F.lit("INSERT").alias("action"), F.lit(False).alias("is_update"), F.col("n").alias("v"))),
        F.when(F.col("__n").isNull(), F.struct(F.lit("DELETE").alias("action"), F.lit(False).alias("is_update"), F.col("o").alias("v"))),
        F.when(changed, F.struct(F.lit("DELETE").alias("action"), F.lit(True).alias("is_update"), F.col("o").alias("v"))),
        F.when(changed, F.struct(F.lit("INSERT").alias("action"), F.lit(True).alias("is_update"), F.col("n").alias("v"))),
    ))
    return j.select(*keys, F.explode(rows).alias("c")).select(
        *keys, "c.action", "c.is_update", *[F.col(f"c.v.{c}").alias(c) for c in columns])


def apply_changes(state: DataFrame, changes: DataFrame, keys: Sequence[str], seq: str, columns: Sequence[str]) -> DataFrame:
    """Next state after a batch of changes (INSERT/DELETE with ``is_update`` and a sequence).

    Pre-images (DELETE rows of updates) are dropped; per key the change with the largest
    sequence wins. A winning DELETE leaves a tombstone (``deleted`` true) so that an older
    change arriving later cannot bring the key back; readers filter tombstones.
    """
    c = changes.where(~((F.col("action") == "DELETE") & F.coalesce(F.col("is_update"), F.lit(False))))
    c = c.select(*keys, F.col(seq).alias("seq"), *columns, (F.col("action") == "DELETE").alias("deleted"))
    return resolve_state(state.select(*keys, "seq", *columns, "deleted").unionByName(c), keys, columns)


def resolve_state(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row (``seq``, ``deleted``, columns) with the largest sequence.

    A partial aggregate: states appended by many batches resolve without any one key's
    rows gathering in one task before the map-side combine.
    """
    last = rows.groupBy(*keys).agg(F.max(F.struct("seq", "deleted", *columns)).alias("r"))
    return last.select(*keys, "r.seq", *[F.col(f"r.{x}").alias(x) for x in columns], "r.deleted")


def global_sequence(df: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window.

    Rows are range-partitioned on ``order`` and checkpointed, which fixes each row's
    partition; rows are numbered within their partition and shifted by the sizes of
    the partitions before it (a table with one row per partition).
    """
    from examflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    parts = df.repartitionByRange(*[F.col(c) for c in order]).withColumn("__pid", F.spark_partition_id()).checkpoint()
    counts = parts.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select("__pid", F.coalesce(
        F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    numbered = parts.withColumn("__n", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    return numbered.join(F.broadcast(offsets), "__pid").withColumn(name, (F.col("__off") + F.col("__n")).cast("bigint")).drop(
        "__pid", "__n", "__off")
