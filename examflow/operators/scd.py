"""Slowly changing dimensions: type-1 upsert, type-2 and hybrid merges, set-based
replay of many batches, snapshots, history, integrity checks and surrogate keys.

Parquet tables take no MERGE: every merge returns the next state of the
dimension, which the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.dates import OPEN_END, open_end

START, END, CURRENT, VERSION = "effective_start", "effective_end", "is_current", "version_number"


def batch_date(batch_id: str | Column = "batch_id") -> Column:
    """Date of a batch id of the form ``<SOURCE>_<yyyymmdd>``."""
    c = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.to_date(F.regexp_extract(c, r"(\d{8})$", 1), "yyyyMMdd")


def batch_order(raw: DataFrame) -> DataFrame:
    """One row per batch: its date, its latest extraction time and its step number.

    Batches run in order of date, then latest extraction time, then id. The
    table has one row per batch, so it grows with elapsed days, not data volume.
    """
    b = raw.groupBy("batch_id").agg(F.max("extraction_timestamp").alias("batch_ts"))
    b = b.withColumn("batch_date", batch_date("batch_id"))
    w = Window.orderBy("batch_date", "batch_ts", "batch_id")
    return b.withColumn("step", F.row_number().over(w))


def running_source_state(
    keyed: DataFrame, key: str, fields: Sequence[str], steps: DataFrame | None = None,
    sources: Sequence[str] = ("OMS", "VEMS"),
) -> DataFrame:
    """For every (key, step that carries the key): each source's newest row among all
    steps up to that one, as structs named after the sources in lower case.

    Steps are batches from ``batch_order`` joined on batch_id; with ``steps=None`` the
    rows already carry ``step`` and ``batch_ts`` columns (for example the extraction
    time itself). Rows are first reduced to one per (key, step) with a partial
    aggregate, so a key's window holds at most one row per step.
    """
    if steps is not None:
        keyed = keyed.join(steps.select("batch_id", "batch_ts", "step"), "batch_id")
    per_step = keyed.groupBy(key, "step", "batch_ts").agg(*[
        F.max(F.when(F.col("source_system") == s, F.struct(F.col("extraction_timestamp"), *[F.col(f) for f in fields]))).alias(
            s.lower()
        )
        for s in sources
    ])
    w = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return per_step.select(key, "batch_ts", "step", *[F.max(s.lower()).over(w).alias(s.lower()) for s in sources])


def _changed(cols: Sequence[str], w) -> Column:
    """True when any column differs null-safely from the previous row (or there is none)."""
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in cols])
    return F.lag(F.lit(1)).over(w).isNull() | ~same


def versions_from_states(
    states: DataFrame, keys: Sequence[str], order: str, start: str, tracked: Sequence[str],
    last_value: Sequence[str] = (),
) -> DataFrame:
    """Type-2 versions from a sequence of staged states per key.

    A version opens at the first state and whenever a tracked column differs
    null-safely from the previous state; an equal state changes nothing. Columns
    in ``last_value`` are overwritten in place: each version shows their value in
    its last state. Adds version_number, effective_start/end and is_current.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    marked = states.withColumn("__open", _changed(tracked, w))
    if last_value:
        marked = marked.withColumn("__vid", F.sum(F.col("__open").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        last = marked.groupBy(*keys, "__vid").agg(
            *[F.max(F.struct(F.col(order), F.col(c).alias("v")))["v"].alias(c) for c in last_value]
        )
        opened = marked.where("__open").drop(*last_value).join(last, [*keys, "__vid"]).drop("__vid")
    else:
        opened = marked.where("__open")
    w2 = Window.partitionBy(*keys).orderBy(order)
    nxt = F.lead(F.col(start)).over(w2)
    return opened.drop("__open").withColumns({
        VERSION: F.row_number().over(w2).cast("int"),
        START: F.col(start),
        END: F.coalesce(nxt, open_end()),
        CURRENT: nxt.isNull(),
    })


# ---------------------------------------------------------------- one-batch merges

def scd2_merge(dim: DataFrame, staged: DataFrame, keys: Sequence[str], tracked: Sequence[str], batch_ts) -> DataFrame:
    """Apply one staged batch (one row per key) to a type-2 dimension.

    Current rows whose tracked columns differ null-safely are closed at ``batch_ts``
    and a new version opens there; new keys open version 1; equal rows and keys
    absent from the batch are left alone. Replaying the same batch changes nothing.
    """
    ts = F.lit(batch_ts).cast("timestamp_ntz") if not isinstance(batch_ts, Column) else batch_ts
    cur = dim.where(F.col(CURRENT)).select(*keys, *[F.col(c).alias(f"__c_{c}") for c in tracked], F.col(VERSION).alias("__cv"))
    j = staged.join(cur, list(keys), "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__c_{c}")) for c in tracked])
    changed = j.where(F.col("__cv").isNull() | ~same)
    opened = changed.select(
        *staged.columns,
        (F.coalesce(F.col("__cv"), F.lit(0)) + 1).cast("int").alias(VERSION),
        ts.alias(START),
        open_end().alias(END),
        F.lit(True).alias(CURRENT),
    )
    closing = changed.where(F.col("__cv").isNotNull()).select(*keys, F.col("__cv").alias("__close_v"))
    d = dim.join(closing, [*keys], "left")
    closes = F.col(CURRENT) & F.col("__close_v").isNotNull() & (F.col(VERSION) == F.col("__close_v"))
    kept = d.withColumns({
        END: F.when(closes, ts).otherwise(F.col(END)),
        CURRENT: F.when(closes, F.lit(False)).otherwise(F.col(CURRENT)),
    }).drop("__close_v")
    return kept.unionByName(opened, allowMissingColumns=True)


def scd_hybrid_merge(
    dim: DataFrame, staged: DataFrame, keys: Sequence[str], tracked: Sequence[str], overwritten: Sequence[str], batch_ts
) -> DataFrame:
    """Type-2 on ``tracked`` columns; ``overwritten`` columns update the current row in place."""
    merged = scd2_merge(dim, staged, keys, tracked, batch_ts)
    upd = staged.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in overwritten]).withColumn("__hit", F.lit(True))
    m = merged.join(upd, list(keys), "left")
    hit = F.col(CURRENT) & F.coalesce(F.col("__hit"), F.lit(False))
    return m.withColumns({c: F.when(hit, F.col(f"__n_{c}")).otherwise(F.col(c)) for c in overwritten}).drop(
        "__hit", *[f"__n_{c}" for c in overwritten]
    )


def scd1_upsert(dim: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1: matched keys take the batch row (NULL overwrites too); the rest are inserted."""
    marked = batch.withColumn("__in_batch", F.lit(True))
    rest = dim.join(marked.select(*keys, "__in_batch"), list(keys), "left_anti")
    return rest.unionByName(marked.drop("__in_batch"), allowMissingColumns=True)


# ---------------------------------------------------------------- reading a type-2 dimension

def scd2_snapshot(dim: DataFrame, at=None) -> DataFrame:
    """Current rows, or the rows valid at an instant (start <= at < end)."""
    if at is None:
        return dim.where(F.col(CURRENT))
    t = F.lit(str(at)).cast("timestamp_ntz") if not isinstance(at, Column) else at
    return dim.where((F.col(START) <= t) & (t < F.col(END)))


def scd2_history(dim: DataFrame, keys: Sequence[str], attr: str, as_of) -> DataFrame:
    """Per version: previous and next value of ``attr``, days active and versions per key."""
    w = Window.partitionBy(*keys).orderBy(START)
    wk = Window.partitionBy(*keys)
    end = F.when(F.col(CURRENT), F.lit(str(as_of)).cast("timestamp_ntz")).otherwise(F.col(END))
    return dim.withColumns({
        f"previous_{attr}": F.lag(attr).over(w),
        f"next_{attr}": F.lead(attr).over(w),
        "days_active": F.datediff(F.to_date(end), F.to_date(F.col(START))).cast("int"),
        "versions": F.count(F.lit(1)).over(wk),
    })


def validate_scd2(dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-2 integrity violations as (check_name, key..., severity) rows; none when sound.

    Per-key aggregates for current-row counts, a ``lag`` over each key's versions
    for overlaps and gaps.
    """
    open_ = F.col(END) == F.lit(OPEN_END).cast("timestamp_ntz")
    w = Window.partitionBy(*keys).orderBy(START, END)
    prev_end = F.lag(END).over(w)
    rows = dim.select(
        *keys,
        F.col(CURRENT).alias("__cur"),
        (F.col(END) <= F.col(START)).alias("__end_not_after"),
        (F.col(CURRENT) & ~open_).alias("__cur_not_open"),
        (~F.col(CURRENT) & open_).alias("__closed_open"),
        (prev_end > F.col(START)).alias("__overlap"),
        (prev_end < F.col(START)).alias("__gap"),
    )
    per_key = rows.groupBy(*keys).agg(
        F.count(F.when(F.col("__cur"), 1)).alias("__ncur"),
        F.max("__end_not_after").alias("END_NOT_AFTER_START"),
        F.max("__cur_not_open").alias("CURRENT_NOT_OPEN"),
        F.max("__closed_open").alias("CLOSED_BUT_OPEN"),
        F.max("__overlap").alias("OVERLAP"),
        F.max("__gap").alias("GAP"),
    ).withColumns({"MULTIPLE_CURRENT": F.col("__ncur") > 1, "NO_CURRENT": F.col("__ncur") == 0})
    checks = ["MULTIPLE_CURRENT", "END_NOT_AFTER_START", "CURRENT_NOT_OPEN", "CLOSED_BUT_OPEN", "NO_CURRENT", "OVERLAP", "GAP"]
    long = per_key.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(False)).alias("hit")) for c in checks
    ])).alias("c"))
    return long.where("c.hit").select(
        F.col("c.check_name").alias("check_name"), *keys,
        F.when(F.col("c.check_name") == "NO_CURRENT", "WARN").otherwise("FAIL").alias("severity"),
    )


def assign_surrogate_keys(df: DataFrame, order: Sequence[str], name: str, start_after: int = 0) -> DataFrame:
    """Unique positive keys that survive retries: the same input gives the same keys.

    Keys are ``start_after`` + 1, 2, ... in ``order`` (a total order is the caller's duty).
    Rows are range-partitioned on ``order`` and numbered within their partition, shifted
    by the sizes of the partitions before it, so the work spreads over as many tasks as
    there are shuffle partitions; there is no global sort into one task and no window
    over a fixed, small number of buckets.
    """
    from examflow.operators.changes import global_sequence

    numbered = global_sequence(df, order, "__seq")
    return numbered.withColumn(name, (F.lit(start_after) + F.col("__seq")).cast("bigint")).drop("__seq")
