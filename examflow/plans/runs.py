"""Run-log analytics and lineage: SLA flags, job health, statistics, runtime drift,
cost, golden signals, error summaries, batch lineage, freshness and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.cleanse import first_match
from examflow.functions.dates import as_ts
from examflow.operators.joins import with_scalars
from examflow.operators.stats import ratio
from examflow.sources.tables import Extracts

AS_OF = "2026-01-15"

# Duration targets in minutes per pipeline layer; any other layer gets DEFAULT_TARGET.
LAYER_TARGETS = {"RAW": 30, "STAGING": 45, "DIMENSION": 15, "FACT": 60, "MART": 30}
DEFAULT_TARGET = 60


def target_minutes(layer: Column) -> Column:
    return first_match([(layer == k, v) for k, v in LAYER_TARGETS.items()], DEFAULT_TARGET).cast("int")


def with_sla_flag(runs: DataFrame) -> DataFrame:
    t = target_minutes(F.col("pipeline_layer"))
    return runs.withColumns({"target_minutes": t, "breached": F.col("duration_minutes") > t})


def flag_run_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Flag job runs whose duration exceeds the target of their layer."""
    return with_sla_flag(Extracts(spark, folder).run_history).select("execution_id", "pipeline_name", "target_minutes",
                                                                     "breached")


def _since(days: float, as_of) -> tuple[Column, Column]:
    end = as_ts(f"{as_of} 00:00:00" if len(str(as_of)) == 10 else as_of)
    return end - F.expr(f"INTERVAL {int(days * 24)} HOURS"), end


def health(runs: DataFrame, as_of=AS_OF) -> DataFrame:
    start, end = _since(7, as_of)
    r = with_sla_flag(runs)
    t = F.col("execution_start_time")
    recent = (t >= start) & (t < end)
    order = [F.col("execution_start_time"), F.col("execution_id")]
    agg = r.groupBy("pipeline_name").agg(
        F.max(F.struct(*order, F.col("execution_status").alias("v")))["v"].alias("last_status"),
        F.max("execution_start_time").alias("last_start"),
        F.count(F.when(recent, 1)).alias("runs_7d"),
        ratio(F.count(F.when(recent & (F.col("execution_status") == "SUCCESS"), 1)), F.count(F.when(recent, 1))).alias(
            "success_rate_7d"),
        F.avg(F.when(recent, F.col("duration_minutes"))).cast("double").alias("mean_minutes_7d"),
        F.count(F.when(recent & F.col("breached"), 1)).alias("breaches_7d"),
        F.max(F.when(F.col("data_quality_score").isNotNull(),
                     F.struct(*order, F.col("data_quality_score").alias("v"))))["v"].alias("__dq"),
    )
    attention = (
        (F.col("last_status") == "FAILED") | (F.col("breaches_7d") > 0)
        | F.coalesce(F.col("__dq") < 85, F.lit(False)) | (F.col("last_start") < end - F.expr("INTERVAL 25 HOURS"))
    )
    return agg.select("pipeline_name", "last_status", "last_start", "runs_7d", "success_rate_7d", "mean_minutes_7d",
                      "breaches_7d", F.coalesce(attention, F.lit(False)).alias("needs_attention"))


def job_health(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per job: latest run, seven-day success rate, duration, breaches, needs-attention flag."""
    return health(Extracts(spark, folder).run_history, as_of)


def daily_run_stats(runs: DataFrame) -> DataFrame:
    ok = F.col("execution_status") == "SUCCESS"
    return runs.groupBy("pipeline_name", F.to_date("execution_start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(ok, 1)).alias("successes"),
        ratio(F.count(F.when(ok, 1)), F.count(F.lit(1))).alias("success_rate"),
        F.avg("duration_minutes").cast("double").alias("mean_minutes"),
        F.max(F.when(ok, F.col("execution_start_time"))).alias("last_success"),
    )


def run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily run counts, success rate, mean duration and last success per job."""
    return daily_run_stats(Extracts(spark, folder).run_history)


def degradation(runs: DataFrame, as_of=AS_OF) -> DataFrame:
    t = F.col("execution_start_time")
    means = []
    for d in (1, 7, 30):
        start, end = _since(d, as_of)
        means.append(F.avg(F.when((t >= start) & (t < end), F.col("duration_minutes"))).cast("double").alias(f"mean_{d}d"))
    agg = runs.groupBy("pipeline_name").agg(*means)
    m1, m7 = F.col("mean_1d"), F.col("mean_7d")
    status = F.coalesce(first_match([(m1 > m7 * 1.5, "DEGRADED"), (m1 > m7 * 1.25, "WATCH")], "OK"), F.lit("OK"))
    return agg.withColumn("status", status)


def runtime_degradation(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Jobs whose last-day mean runtime rose against their seven-day mean."""
    return degradation(Extracts(spark, folder).run_history, as_of)


def costs(runs: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    start, end = _since(days, as_of)
    r = runs.where((F.col("execution_start_time") >= start) & (F.col("execution_start_time") < end))
    agg = r.groupBy("pipeline_name").agg(
        F.sum("credits_used").cast("decimal(20,4)").alias("credits_30d"),
        F.coalesce(F.sum(F.when(F.col("execution_status") == "FAILED", F.col("credits_used"))), F.lit(0)).cast(
            "decimal(20,4)").alias("wasted_credits"),
    )
    share = ratio(F.col("wasted_credits"), F.col("credits_30d"))
    return agg.select("pipeline_name", "credits_30d", "wasted_credits", share.alias("waste_share"),
                      F.coalesce(share > 0.2, F.lit(False)).alias("flagged"),
                      (F.col("wasted_credits").cast("double") * 365 / days).alias("yearly_saving"))


def cost_analysis(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Thirty-day credits per job with failed-run waste and yearly saving."""
    return costs(Extracts(spark, folder).run_history, as_of)


def error_samples(runs: DataFrame, as_of=AS_OF, k: int = 5, width: int = 100) -> DataFrame:
    """Recent failed and partial runs by job and status, with up to k sorted distinct samples.

    Distinct messages are ranked per group and cut to k before they are collected,
    so no group gathers more than k values."""
    start, end = _since(7, as_of)
    r = runs.where(F.col("error_message").isNotNull() & (F.col("execution_start_time") >= start)
                   & (F.col("execution_start_time") < end))
    counts = r.groupBy("pipeline_name", "execution_status").agg(F.count(F.lit(1)).alias("runs"))
    msgs = r.select("pipeline_name", "execution_status", F.substring("error_message", 1, width).alias("m")).distinct()
    w = Window.partitionBy("pipeline_name", "execution_status").orderBy("m")
    top = msgs.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).groupBy(
        "pipeline_name", "execution_status").agg(F.array_sort(F.collect_list("m")).alias("samples"))
    return counts.join(top, ["pipeline_name", "execution_status"], "left")


def run_error_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Seven-day failed and partial runs by job and status with sample messages."""
    return error_samples(Extracts(spark, folder).run_history, as_of)


def retained(runs: DataFrame, days: int = 90, as_of=AS_OF) -> DataFrame:
    start, _ = _since(days, as_of)
    first = ["execution_id", "pipeline_name", "execution_status", "execution_start_time"]
    return runs.where(F.col("execution_start_time") >= start).select(*first, *[c for c in runs.columns if c not in first])


def golden_signal_view(runs: DataFrame, batches: DataFrame, as_of=AS_OF, window_hours: int = 24) -> DataFrame:
    """Latency, errors, quality, cost and freshness over the last day against their limits
    (2 hours mean and p95 runtime, 95% success, quality 95, 100 credits a day, 4 hours
    data age), then one ALERT row per unhealthy signal."""
    start, end = _since(window_hours / 24, as_of)
    r = runs.where((F.col("execution_start_time") >= start) & (F.col("execution_start_time") < end))
    finished = F.col("batch_end_timestamp").isNotNull() & (F.col("batch_status") == "COMPLETED")
    one = r.agg(
        F.avg(F.col("duration_minutes").cast("double")).alias("latency_mean"),
        F.percentile_approx(F.col("duration_minutes").cast("double"), 0.95, 10000).alias("latency_p95"),
        (ratio(F.count(F.when(F.col("execution_status") == "SUCCESS", 1)), F.count(F.lit(1))) * 100).alias("success"),
        F.avg(F.col("data_quality_score").cast("double")).alias("quality"),
        F.sum(F.col("credits_used").cast("double")).alias("cost"),
    )
    one = with_scalars(one, batches.agg(
        ((F.unix_micros(end.cast("timestamp")) - F.unix_micros(F.max(F.when(finished, F.col("batch_end_timestamp")))
                                                               .cast("timestamp"))) / 3.6e9).alias("freshness")))
    # (signal, value, limit, unit, healthy when value is below the limit)
    specs = [("LATENCY_MEAN", "latency_mean", 120.0, "minutes", True), ("LATENCY_P95", "latency_p95", 120.0, "minutes", True),
             ("SUCCESS_RATE", "success", 95.0, "percent", False), ("QUALITY", "quality", 95.0, "score", False),
             ("COST", "cost", 100.0, "credits", True), ("FRESHNESS", "freshness", 4.0, "hours", True)]
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(c).cast("double").alias("value"), F.lit(lim).alias("limit_value"),
                 F.lit(u).alias("unit"),
                 (F.col(c) <= lim if below else F.col(c) >= lim).alias("healthy"))
        for s, c, lim, u, below in specs])).alias("s")).select("s.*")
    view = rows.withColumn("row_type", F.lit("SIGNAL"))
    alerts = rows.where(~F.coalesce(F.col("healthy"), F.lit(True))).withColumn("row_type", F.lit("ALERT"))
    return view.unionByName(alerts).select("row_type", "signal", "value", "limit_value", "unit", "healthy")


def golden_signals(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """One health view of the golden signals plus an alert row per unhealthy signal."""
    ex = Extracts(spark, folder)
    return golden_signal_view(ex.run_history, ex.batch_control, as_of)


LINEAGE_TABLES = ("veteran_extracts", "exam_request_extracts", "appointment_extracts", "evaluation_extracts")


def lineage(batches: DataFrame, raw_tables: list[DataFrame]) -> DataFrame:
    ids = raw_tables[0].select("batch_id")
    for t in raw_tables[1:]:
        ids = ids.unionByName(t.select("batch_id"))
    landed = ids.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    dur = (F.unix_micros(F.col("batch_end_timestamp").cast("timestamp"))
           - F.unix_micros(F.col("batch_start_timestamp").cast("timestamp"))) / 6e7
    return batches.join(landed, "batch_id", "left").select(
        "batch_id", "batch_status", dur.alias("duration_minutes"), "records_extracted",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"))


def batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per source batch: duration, reported counts and raw rows actually landed."""
    ex = Extracts(spark, folder)
    return lineage(ex.batch_control, [ex.table(t) for t in LINEAGE_TABLES])


FRESHNESS_TABLES = ("veteran_extracts", "evaluator_extracts", "facility_extracts", "exam_request_extracts",
                    "appointment_extracts", "evaluation_extracts", "qa_event_extracts", "claim_extracts")


def freshness(tables: dict[str, DataFrame], as_of=AS_OF) -> DataFrame:
    _, end = _since(0, as_of)
    parts = [df.groupBy("source_system").agg(F.max("extraction_timestamp").alias("last_extract")).select(
        F.lit(name).alias("table_name"), "source_system", "last_extract") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    hours = F.floor((F.unix_micros(end.cast("timestamp")) - F.unix_micros(F.col("last_extract").cast("timestamp"))) / 3.6e9)
    h = F.col("hours_since")
    return out.withColumn("hours_since", hours.cast("bigint")).withColumn(
        "status", first_match([(h <= 24, "FRESH"), (h <= 48, "ACCEPTABLE"), (h <= 168, "STALE")], "CRITICAL"))


def data_freshness(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Hours since the last extract of each source table, graded."""
    ex = Extracts(spark, folder)
    return freshness({t: ex.table(t) for t in FRESHNESS_TABLES}, as_of)


def classify(runs: DataFrame, as_of=AS_OF) -> DataFrame:
    """Runs of the last day plus failed runs of the last week, classed FAILED, VERY_SLOW
    (over 60 minutes), SLOW (over 30) or OK."""
    day, end = _since(1, as_of)
    week, _ = _since(7, as_of)
    t = F.col("execution_start_time")
    failed = F.col("execution_status") == "FAILED"
    d = F.col("duration_minutes")
    keep = ((t >= day) & (t < end)) | (failed & (t >= week) & (t < end))
    return runs.where(keep).select(
        "execution_id", "pipeline_name", "execution_status", "execution_start_time", "duration_minutes",
        first_match([(failed, "FAILED"), (d > 60, "VERY_SLOW"), (d > 30, "SLOW")], "OK").alias("run_class"))


def classify_runs(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Recent, failed and slow job runs with their class."""
    return classify(Extracts(spark, folder).run_history, as_of)


def compliance(runs: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Thirty-day share of runs within their layer's duration target, graded at 99, 95 and 90,
    and the trend from breaches in the second half of the window against the first."""
    start, end = _since(days, as_of)
    mid, _ = _since(days / 2, as_of)
    r = with_sla_flag(runs).where((F.col("execution_start_time") >= start) & (F.col("execution_start_time") < end)
                                   & F.col("breached").isNotNull())
    late = F.col("execution_start_time") >= mid
    agg = r.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("breached"), 1)).alias("breaches"),
        F.count(F.when(F.col("breached") & late, 1)).alias("__late"), F.count(F.when(F.col("breached") & ~late, 1)).alias("__early"))
    rate = ratio((F.col("runs") - F.col("breaches")) * 100, F.col("runs"))
    return agg.select(
        "pipeline_name", "runs", "breaches", rate.alias("compliance_pct"),
        first_match([(rate >= 99, "EXCELLENT"), (rate >= 95, "GOOD"), (rate >= 90, "FAIR")], "POOR").alias("grade"),
        first_match([(F.col("__late") < F.col("__early"), "IMPROVING"), (F.col("__late") > F.col("__early"), "DEGRADING")],
                    "STABLE").alias("trend"))


def sla_compliance(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Thirty-day duration-target compliance per job, graded, with its trend."""
    return compliance(Extracts(spark, folder).run_history, as_of)
