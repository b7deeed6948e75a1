"""Accumulating-snapshot and append-only fact maintenance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column policies of an accumulating snapshot merge.
KEEP_FIRST = "keep_first"        # insert-only: the first value is kept
COALESCE_NEW = "coalesce_new"    # milestones: new value when present, else the old one
OVERWRITE = "overwrite"          # new value, even when NULL


def merge_accumulating(fact: DataFrame, batch: DataFrame, key: str, policies: Mapping[str, str]) -> DataFrame:
    """Merge one batch (one row per key) into an accumulating snapshot.

    Both sides carry the ``__present`` marker column (see ``with_presence``).
    New keys are inserted whole; for matched keys each column follows its
    policy. A full outer join on the key; replaying a batch changes nothing.
    """
    f, b = fact.alias("f"), batch.alias("b")
    j = f.join(b, key, "full")
    cols = []
    for c, policy in policies.items():
        new, old = F.col(f"b.{c}"), F.col(f"f.{c}")
        if policy == KEEP_FIRST:
            v = F.when(F.col("f.__present").isNotNull(), old).otherwise(new)
        elif policy == COALESCE_NEW:
            v = F.coalesce(new, old)
        else:
            v = F.when(F.col("b.__present").isNotNull(), new).otherwise(old)
        cols.append(v.alias(c))
    return j.select(key, *cols, F.lit(True).alias("__present"))


def with_presence(df: DataFrame) -> DataFrame:
    """Mark rows so a full join can tell a missing side from NULL values."""
    return df.withColumn("__present", F.lit(True))


def append_new(fact: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the batch whose keys are not in the fact yet (to append)."""
    return batch.join(fact.select(*keys).distinct(), list(keys), "left_anti")
