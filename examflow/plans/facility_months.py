"""A stored monthly summary of evaluations per facility, kept up to date batch by batch.

Two tables are kept: the newest row of every evaluation and condition, and sums per
facility and month for each partition of those rows. A batch changes a few partitions of
rows, and only their sums are worked out again. An evaluation stays in the partition in
which it was first stored, so its corrected rows replace the old ones there, whichever
month they now count for.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.latest import source_rank
from examflow.operators.merge import PARTITION, merge_rows, read_stored, write_partitions
from examflow.operators.scd import batch_date
from examflow.session import scratch_path
from examflow.sources.tables import Extracts

CONDITION = ["evaluation_id", "medical_condition_code"]


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CONDITION, PARTITION).agg(F.max("newest").alias("newest"))


def month_sums(rows: DataFrame) -> DataFrame:
    """Sums per partition, facility and month. All rows of an evaluation lie in one partition, so sums over partitions add up."""
    flat = rows.select(PARTITION, "evaluation_id", "newest.facility_code", F.trunc("newest.evaluation_date", "month").alias("month"),
                       F.col("newest.report_completeness_score").alias("score"))
    return flat.groupBy(PARTITION, "facility_code", "month").agg(
        F.count_distinct("evaluation_id").alias("evaluations"), F.count("*").alias("evaluated_conditions"),
        F.sum("score").alias("score_sum"), F.count("score").alias("scores"))


def add_batch(spark: SparkSession, target: str, evaluations: DataFrame) -> list[int]:
    """Add a batch of evaluation rows; returns the partitions whose sums were worked out again.

    Adding a batch again, or older rows late, changes nothing. A run that was cut short is
    made good by adding the batch once more.
    """
    newest = F.struct("extraction_timestamp", source_rank("OMS").alias("rank"), "source_record_id", "facility_code", "evaluation_date",
                      "report_completeness_score")
    month = F.year("evaluation_date") * 100 + F.month("evaluation_date")
    first = evaluations.groupBy("evaluation_id").agg(F.coalesce(F.min(month), F.lit(0)).alias(PARTITION))
    changes = _newest(evaluations.select(*CONDITION, newest.alias("newest")).join(first, "evaluation_id"))
    touched = merge_rows(spark, f"{target}/rows", changes, ["evaluation_id"], lambda stored, new: _newest(stored.unionByName(new)))
    if touched:
        rows = read_stored(spark, f"{target}/rows").where(F.col(PARTITION).isin(touched))
        write_partitions(month_sums(rows), f"{target}/sums")
    return touched


def facility_months(spark: SparkSession, target: str) -> DataFrame:
    """The summary as it stands: one row per facility and month."""
    sums = read_stored(spark, f"{target}/sums")
    if sums is None:
        return spark.createDataFrame([], "facility_code string, month date, evaluations bigint, evaluated_conditions bigint, avg_completeness double")
    return sums.groupBy("facility_code", "month").agg(
        F.sum("evaluations").alias("evaluations"), F.sum("evaluated_conditions").alias("evaluated_conditions"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("scores")).alias("avg_completeness"))


def maintain_facility_month_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Evaluations per facility and month, from a stored summary to which batches are added.

    A new summary starts from all batches but those of the last day, which are then added
    one after another. With the ``target`` of an earlier run, all rows are added to it at once.
    """
    rows = Extracts(spark, folder).evaluation_extracts
    if target is None or read_stored(spark, f"{target}/rows") is None:
        target = target or scratch_path(spark, f"facility-months-{uuid4().hex}")
        last = rows.agg(F.max(batch_date("batch_id"))).first()[0]
        is_last = F.coalesce(batch_date("batch_id") == F.lit(last), F.lit(False))
        add_batch(spark, target, rows.where(~is_last))
        # A source delivers one batch a day, so these are few.
        for batch in sorted(r[0] for r in rows.where(is_last).select("batch_id").distinct().collect()):
            add_batch(spark, target, rows.where(F.col("batch_id") == batch))
    else:
        add_batch(spark, target, rows)
    return facility_months(spark, target)
