"""Distribution statistics that scale: exact percentiles by a two-level rank search,
and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.operators.changes import global_sequence
from examflow.operators.joins import with_scalars


# Coarse buckets per doubling of (1 + |value|); 32 gives buckets about 2% wide.
BUCKETS_PER_DOUBLING = 32


def _coarse_bucket(v: Column) -> Column:
    """Order-preserving bucket of a value: equal values share a bucket and a larger value
    never falls in a smaller bucket. Buckets are narrow in relative terms, so their number
    per group is bounded by the measure's range (about 32 per doubling), not by rows."""
    key = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(BUCKETS_PER_DOUBLING))
    return F.when(v >= 0, key).otherwise(-key - 1).cast("bigint")


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact percentiles with linear interpolation between ranks, per group.

    No task ever holds a whole group. A first pass counts values per (group, coarse
    bucket) with a partial aggregate; a running sum over those few buckets gives the
    rank range each bucket covers, and so the buckets that hold the ranks asked for.
    A second pass counts distinct values per (group, bucket, value), spread over tasks
    by value, keeps only the target buckets, and ranks the values inside each of them.
    A group that holds most of the rows is split across buckets and tasks like any other.
    Returns ``groups`` + ``measured`` + one column per entry of ``probs``.
    """
    g = list(groups)
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(*g, v.alias("__v")).withColumn("__b", _coarse_bucket(F.col("__v")))
    coarse = rows.groupBy(*g, "__b").agg(F.count(F.lit(1)).alias("__bn"))
    part = Window.partitionBy(*g) if g else Window.partitionBy()
    coarse = coarse.withColumns({
        "__upto": F.sum("__bn").over(part.orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)),
        "measured": F.sum("__bn").over(part),
    }).withColumn("__before", F.col("__upto") - F.col("__bn"))
    positions = []
    for p in probs.values():
        pos = F.lit(p) * (F.col("measured") - 1)
        positions += [F.floor(pos), F.ceil(pos)]
    # A bucket is a target when one of the 0-based rank positions falls in [before, upto).
    hit = F.lit(False)
    for pos in positions:
        hit = hit | ((pos >= F.col("__before")) & (pos < F.col("__upto")))
    targets = coarse.where(hit).select(*g, "__b", "__before", "measured")
    fine = rows.groupBy(*g, "__b", "__v").agg(F.count(F.lit(1)).alias("__cnt"))
    # NULL is a group of its own, so the keys are compared null-safely.
    same = F.col("f.__b") == F.col("t.__b")
    for c in g:
        same = same & F.col(f"f.{c}").eqNullSafe(F.col(f"t.{c}"))
    fine = fine.alias("f").join(targets.alias("t"), same).select("f.*", "t.__before", "t.measured")
    inner = Window.partitionBy(*g, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = fine.withColumn("__cum", F.col("__before") + F.sum("__cnt").over(inner))
    aggs = [F.first("measured").alias("measured")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("measured") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.min(F.when(F.col("__cum") > lo, F.col("__v")))
        v_hi = F.min(F.when(F.col("__cum") > hi, F.col("__v")))
        frac = F.first(pos - lo)
        aggs.append((v_lo + frac * (v_hi - v_lo)).cast("double").alias(name))
    # Without groups this is a global aggregate: one row, NULLs when there were no values.
    return ranked.groupBy(*g).agg(*aggs)


def share_pct(count: str | Column, over: Sequence[str] = (), digits: int | None = None) -> Column:
    """count over the sum of counts (within ``over`` partitions) times 100.

    Used on aggregated rows only, whose number is small.
    """
    c = F.col(count) if isinstance(count, str) else count
    w = Window.partitionBy(*over) if over else Window.partitionBy()
    pct = c * 100.0 / F.sum(c).over(w)
    return F.round(pct, digits) if digits is not None else pct


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def quartiles(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's quartile in ``order``, as ``ntile(4)`` gives it, numbering rows over many tasks."""
    numbered = with_scalars(global_sequence(rows, order, "__at"), rows.agg(F.count(F.lit(1)).alias("__rows")))
    size, larger = F.floor(F.col("__rows") / 4), F.col("__rows") % 4
    # The first quartiles have one row more where the rows don't divide by four.
    in_larger, at = larger * (size + 1), F.col("__at") - 1
    tile = F.when(at < in_larger, F.floor(at / (size + 1))).otherwise(larger + F.floor(F.try_divide(at - in_larger, size)))
    return numbered.withColumn(name, (tile + 1).cast("int")).drop("__at", "__rows")
