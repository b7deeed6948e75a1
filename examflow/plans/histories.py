"""Reports over stored histories: data checks, table refreshes, quality summaries and examiner workload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.dates import as_ts
from examflow.operators.stats import ratio
from examflow.sources.tables import read_table

AS_OF = "2026-01-15 00:00:00"


def _latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row of each key, by a partial aggregate."""
    rest = [c for c in rows.columns if c not in (*keys, *order)]
    return rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("r")).select(*keys, "r.*")


def latest_checks(results: DataFrame, as_of=AS_OF) -> DataFrame:
    """Latest result of each data check, and the pass rate among those of its category."""
    columns = ["test_name", "execution_timestamp", "result_id", "test_category", "test_severity", "failure_action", "test_status"]
    last = _latest(results.where(F.col("execution_timestamp") <= as_ts(as_of)).select(*columns), ["test_name"],
                   ["execution_timestamp", "result_id"])
    blocks = F.col("test_status").isin("FAIL", "ERROR") & (F.col("failure_action") == "BLOCK")
    passed = F.count(F.when(F.col("test_status") == "PASS", 1)).over(Window.partitionBy("test_category"))
    return last.select(
        "test_name", "test_category", "test_severity", "failure_action", "test_status", "execution_timestamp",
        F.coalesce(blocks, F.lit(False)).alias("blocks_load"),
        (passed * 100.0 / F.count("*").over(Window.partitionBy("test_category"))).cast("double").alias("category_pass_rate_pct"))


def check_stability(results: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """How often each data check passed in the days up to ``as_of``, both ends included."""
    end = as_ts(as_of)
    recent = results.where(F.col("execution_timestamp").between(end - F.expr(f"INTERVAL {days} DAYS"), end))

    def count(status: str) -> Column:
        return F.count(F.when(F.col("test_status") == status, 1))

    return recent.groupBy("test_name").agg(
        F.count("*").alias("total_executions"), count("PASS").alias("pass_count"), count("FAIL").alias("fail_count"),
        count("ERROR").alias("error_count"), (count("PASS") * 100.0 / F.count("*")).cast("double").alias("stability_pct"),
        F.max("execution_timestamp").alias("last_run"),
        F.avg(F.col("execution_duration_seconds").cast("double")).alias("mean_duration_seconds"))


def refresh_health(refreshes: DataFrame, as_of=AS_OF) -> DataFrame:
    """Health of each refreshed table, and whether its data is within the target lag.

    A failed or running refresh has no data time, so it never makes data newer.
    """
    known = refreshes.where(F.col("refresh_start_time") <= as_ts(as_of))
    last = _latest(known.select("table_name", "refresh_start_time", "refresh_id", "target_lag", "scheduling_state"),
                   ["table_name"], ["refresh_start_time", "refresh_id"])
    newest = known.groupBy("table_name").agg(F.max("data_timestamp").alias("newest"))

    def seconds(moment: Column) -> Column:
        return F.unix_timestamp(F.date_trunc("second", moment).cast("timestamp"))

    number = F.substring_index("target_lag", " ", 1).try_cast("long")
    allowed = F.when(F.col("target_lag").contains("minute"), number * 60).when(
        F.col("target_lag").contains("hour"), number * 3600).otherwise(3600)
    health = F.when(F.col("scheduling_state") == "ACTIVE", "HEALTHY").when(
        F.col("scheduling_state") == "SUSPENDED", "SUSPENDED").when(
        F.col("scheduling_state") == "FAILED", "UNHEALTHY").otherwise("UNKNOWN")
    aged = last.join(newest, "table_name").withColumn("data_age_seconds", seconds(as_ts(as_of)) - seconds(F.col("newest")))
    return aged.select("table_name", "target_lag", health.alias("health_status"), "data_age_seconds",
                       F.when(F.col("data_age_seconds") <= allowed, "FRESH").otherwise("STALE").alias("freshness_status"))


def score_changes(summaries: DataFrame) -> DataFrame:
    """Each table's quality score against its previous refresh; a retried refresh counts once."""
    rows = _latest(summaries.select("table_name", "last_refresh_timestamp", "summary_id", "avg_dq_score", "poor_records"),
                   ["table_name", "last_refresh_timestamp"], ["summary_id"])
    before = Window.partitionBy("table_name").orderBy("last_refresh_timestamp")
    previous = F.lag("avg_dq_score").over(before)
    rows = rows.withColumns({
        "prev_avg_dq_score": previous,
        "dq_score_change": (F.col("avg_dq_score") - previous).cast("decimal(6,2)"),
        "poor_records_change": F.col("poor_records") - F.lag("poor_records").over(before)})
    status = F.when(F.col("avg_dq_score") < 70, "CRITICAL").when(F.col("avg_dq_score") < 80, "WARNING").when(
        F.col("dq_score_change") < -5, "DECLINING").otherwise("GOOD")
    return rows.select("table_name", "last_refresh_timestamp", "avg_dq_score", "prev_avg_dq_score", "dq_score_change",
                       "poor_records_change", status.alias("dq_status"))


def daily_utilization(events: DataFrame) -> DataFrame:
    """Examiner capacity used per facility and day, from each examiner's last event there."""
    known = events.where("examiner_current_workload IS NOT NULL AND examiner_available_capacity IS NOT NULL").select(
        "facility_code", F.to_date("event_timestamp").alias("utilization_date"), "evaluator_npi", "event_timestamp",
        "assignment_event_id", "examiner_current_workload", "examiner_available_capacity")
    last = _latest(known, ["facility_code", "utilization_date", "evaluator_npi"], ["event_timestamp", "assignment_event_id"])
    days = last.groupBy("facility_code", "utilization_date").agg(
        F.count("evaluator_npi").alias("examiners"), F.sum("examiner_current_workload").alias("workload"),
        F.sum("examiner_available_capacity").alias("available_capacity"))
    used = ratio(F.col("workload") * 100, F.col("workload") + F.col("available_capacity"))
    newest = F.max("utilization_date").over(Window.partitionBy("facility_code"))
    return days.withColumns({
        "utilization_pct": used, "is_constrained": F.coalesce(used > 90, F.lit(False)),
        "is_latest": F.col("utilization_date") == newest})


def assertion_status(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Latest result of every data check, and whether it blocks the load."""
    return latest_checks(read_table(spark, folder, "assertion_results"), as_of)


def assertion_stability(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """How reliably each data check passed over the last thirty days."""
    return check_stability(read_table(spark, folder, "assertion_results"), as_of)


def refresh_lag_status(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Health and data age of every continuously refreshed table."""
    return refresh_health(read_table(spark, folder, "refresh_log"), as_of)


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each staged table's quality score from refresh to refresh."""
    return score_changes(read_table(spark, folder, "quality_summaries"))


def facility_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Examiner capacity used per facility and day."""
    return daily_utilization(read_table(spark, folder, "assignment_events"))
