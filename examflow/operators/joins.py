"""Lookup, code-mapping, as-of and orphan joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup side that is broadcast by hand; bigger sides take a shuffle join.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a frame (no job runs). Unknown sizes come out huge."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint only when the optimizer's size estimate proves the side small.

    The estimate comes from file sizes and plan statistics, so the check costs no
    job. Beyond the bound the frame is returned as is and Spark chooses a shuffle join.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def active_code_map(mappings: DataFrame, category: str) -> DataFrame:
    """(source_system, source_code) -> standard_code for the active rows of one category."""
    m = (
        mappings.where((F.col("category") == category) & F.col("active_flag"))
        .groupBy("source_system", "source_code")
        .agg(F.max("standard_code").alias("standard_code"))
    )
    return broadcast_if_small(m)


def map_codes(
    df: DataFrame,
    mappings: DataFrame,
    category: str,
    code_col: str,
    out_col: str,
    source_col: str = "source_system",
    keep_unmapped: bool = False,
) -> DataFrame:
    """Add ``out_col``: the active standard code of (source, code); NULL, or the original when
    ``keep_unmapped``, when there is no mapping. Matching is exact."""
    m = active_code_map(mappings, category).select(
        F.col("source_system").alias("__ms"), F.col("source_code").alias("__mc"), F.col("standard_code").alias("__std")
    )
    joined = df.join(m, (F.col(source_col) == F.col("__ms")) & (F.col(code_col) == F.col("__mc")), "left")
    value = F.coalesce(F.col("__std"), F.col(code_col)) if keep_unmapped else F.col("__std")
    return joined.withColumn(out_col, value).drop("__ms", "__mc", "__std")


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    at: Column,
    start: str = "effective_start",
    end: str = "effective_end",
) -> DataFrame:
    """As-of join: each fact row with the dimension version valid at ``at`` (start <= at < end).

    An equi-join on the business key plus a range condition; versions of one key
    never overlap, so each fact row meets at most one version.
    """
    cond = (fact[fact_key] == dim[dim_key]) & (dim[start] <= at) & (at < dim[end])
    return fact.join(dim, cond, "left")


def find_orphans(fact: DataFrame, dim: DataFrame, fact_key: str | Column, dim_key: str | Column) -> DataFrame:
    """Fact rows whose non-NULL key has no dimension row (left anti join)."""
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    dk = F.col(dim_key) if isinstance(dim_key, str) else dim_key
    keys = dim.select(dk.alias("__dk")).distinct()
    return fact.where(fk.isNotNull()).join(keys, fk == F.col("__dk"), "left_anti")


def flag_known(df: DataFrame, keys: DataFrame, key: Column, name: str) -> DataFrame:
    """Add boolean ``name``: whether ``key`` appears in the one-column frame ``keys``."""
    k = keys.toDF("__k").where(F.col("__k").isNotNull()).distinct().withColumn("__hit", F.lit(True))
    return (
        df.join(k, key == F.col("__k"), "left")
        .withColumn(name, F.coalesce(F.col("__hit"), F.lit(False)))
        .drop("__k", "__hit")
    )


def distinct_keys(df: DataFrame, key: Column, names: Sequence[str] = ("__k",)) -> DataFrame:
    return df.select(key.alias(names[0])).where(F.col(names[0]).isNotNull()).distinct()


def lookup_band(df: DataFrame, value: str, bands: DataFrame, as_of, lo: str = "min_rating", hi: str = "max_rating",
                attrs: tuple[str, ...] = ("category_code", "category_label", "benefit_tier")) -> DataFrame:
    """Attach the attributes of the active band, in force on ``as_of``, whose [lo, hi]
    range holds the value; NULL attributes when no band holds it.

    Bands hold whole numbers. Each becomes one row per value, so the lookup is an
    equality join of any size. Overlapping bands are refused rather than multiplying rows.
    """
    from examflow.functions.dates import as_date

    d = as_date(as_of)
    live = bands.where(F.col("active_flag") & (F.col("effective_date").isNull() | (F.col("effective_date") <= d))
                       & (F.col("end_date").isNull() | (F.col("end_date") > d)))
    points = live.where(F.col(lo) <= F.col(hi)).select(
        F.explode(F.sequence(F.col(lo).cast("long"), F.col(hi).cast("long"))).alias("__value"), *attrs)
    if not points.groupBy("__value").count().where(F.col("count") > 1).isEmpty():
        raise ValueError("bands overlap; a value would match more than one band")
    return df.join(points, F.col(value) == F.col("__value"), "left").drop("__value")


def enrich(df: DataFrame, key: str, table: DataFrame, table_key: str, attrs: tuple[str, ...],
           max_rows: int = 100_000) -> DataFrame:
    """Left-join the attributes of a reference table's active rows on one key.

    The table is broadcast when a count proves it has at most ``max_rows`` rows (a
    frame built from literals has no size estimate); a larger table takes a shuffle
    join instead.
    """
    t = table.where(F.col("active_flag")).select(F.col(table_key).alias("__k"), *attrs)
    small = F.broadcast(t) if t.count() <= max_rows else t
    return df.join(small, F.col(key) == F.col("__k"), "left").drop("__k")


def resolve_master_ids(df: DataFrame, source_col: str, id_col: str, crosswalk: DataFrame, master_col: str,
                       record_cols: dict[str, str], out: str) -> DataFrame:
    """Swap source-local ids for master ids; an id with no crosswalk entry keeps its local value.

    ``record_cols`` maps a source system to the crosswalk column holding its record id.
    The crosswalk is unpivoted to (source_system, source_id, master_id) and joined on both
    columns, so every fact row meets at most one master (crosswalk rows are unique per
    source record).
    """
    pairs = crosswalk.select(master_col, F.explode(F.array(*[
        F.struct(F.lit(src).alias("__src"), F.col(c).alias("__sid")) for src, c in record_cols.items()])).alias("p"))
    pairs = pairs.select(F.col("p.__src").alias("__src"), F.col("p.__sid").alias("__sid"), F.col(master_col).alias("__master"))
    # A record listed under two masters would duplicate fact rows; the least master wins.
    pairs = pairs.where(F.col("__sid").isNotNull()).groupBy("__src", "__sid").agg(F.min("__master").alias("__master"))
    j = df.join(pairs, (F.col(source_col) == F.col("__src")) & (F.col(id_col) == F.col("__sid")), "left")
    return j.withColumn(out, F.coalesce(F.col("__master"), F.col(id_col))).drop("__src", "__sid", "__master")


def with_scalars(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Attach the columns of one-row frames (totals, medians, a top row) to every row of ``df``.

    Each frame becomes one scalar subquery returning a struct: it runs once and its value
    is a constant of the outer plan, so no join and no pairing of rows takes place. A
    frame with no rows gives NULLs; one with more than one row is an error.
    """
    tags = [f"__s{i}" for i in range(len(one_row))]
    out = df
    for tag, o in zip(tags, one_row):
        out = out.withColumn(tag, o.select(F.struct(*o.columns).alias("v")).scalar())
    return out.select(*df.columns, *[F.col(f"{tag}.{c}").alias(c) for tag, o in zip(tags, one_row) for c in o.columns])
