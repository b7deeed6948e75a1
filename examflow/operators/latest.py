"""Newest row per key without a window.

Each operator is one ``groupBy().agg(max(struct(...)))``: Spark aggregates
partially on the map side before the shuffle, so a key holding a large
share of the rows never lands whole in one task, and the shuffle carries
at most one row per key per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.functions.cleanse import col_


def source_rank(prefer: str = "OMS", column: str = "source_system") -> Column:
    """Order helper that makes the preferred source win ties (it sorts last)."""
    return F.when(F.col(column) == prefer, 1).otherwise(0)


def _order_struct(order: Sequence[str | Column]) -> list[Column]:
    return [col_(o).alias(f"__o{i}") for i, o in enumerate(order)]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (a total order is the caller's duty).

    ``columns`` defaults to every non-key column.
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    packed = F.max(F.struct(*_order_struct(order), *[F.col(c) for c in cols])).alias("__r")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])


def latest_value(value: str | Column, order: Sequence[str | Column], name: str) -> Column:
    """Aggregate: the value from the greatest row by ``order`` (NULL values included)."""
    v = col_(value)
    return F.max(F.struct(*_order_struct(order), v.alias("v")))["v"].alias(name)


def latest_non_null(value: str | Column, order: Sequence[str | Column], name: str) -> Column:
    """Aggregate: the value from the greatest row by ``order`` among rows where it is not NULL."""
    v = col_(value)
    return F.max(F.when(v.isNotNull(), F.struct(*_order_struct(order), v.alias("v"))))["v"].alias(name)


def earliest_value(value: str | Column, order: Sequence[str | Column], name: str) -> Column:
    """Aggregate: the value from the least row by ``order``."""
    v = col_(value)
    return F.min(F.struct(*_order_struct(order), v.alias("v")))["v"].alias(name)


def latest_struct(cols: Sequence[str], order: Sequence[str | Column], name: str) -> Column:
    """Aggregate: several columns of the greatest row, as one struct."""
    return F.max(F.struct(*_order_struct(order), *[F.col(c) for c in cols])).alias(name)


def rows_at_batch_max(raw: DataFrame, batch: str = "batch_id", ts: str = "extraction_timestamp") -> DataFrame:
    """Rows extracted at their batch's latest extraction time (one time per batch, not per key).

    The per-batch maxima are one row per batch (they grow with elapsed days, not with
    data volume). No hint is given: adaptive execution measures that side after its
    aggregate and turns the join into a broadcast when it is small.
    """
    top = raw.groupBy(batch).agg(F.max(ts).alias("__top"))
    return raw.join(top, batch).where(F.col(ts) == F.col("__top")).drop("__top")
