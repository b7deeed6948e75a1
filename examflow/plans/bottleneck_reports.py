"""Reports over the per-request bottleneck fact: trends, internal and external time,
stage detail, efficiency, capacity, SLA by stage, root causes, patterns and cost.

Each report aggregates the fact (one row per request); windows run over
aggregated rows only. ``bottleneck_fact`` rows can come from
``build_bottleneck_fact`` or from a stored copy of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import first_match
from examflow.functions.dates import as_date
from examflow.operators.joins import with_scalars
from examflow.operators.stats import exact_percentiles, ratio, share_pct
from examflow.plans.bottleneck import build_bottleneck_fact
from examflow.plans.requests import AS_OF, STAGE_COLUMN

REPORT_AS_OF = "2025-12-31"
COST_PER_HOUR = 50


def _rate(cond) -> F.Column:
    return ratio(F.count(F.when(cond, 1)), F.count(F.lit(1)))


def _breach_rate() -> F.Column:
    return ratio(F.count(F.when(F.col("sla_met") == F.lit(False), 1)), F.count("sla_met"))


def monthly_trend(f: DataFrame, as_of=REPORT_AS_OF, months: int = 6) -> DataFrame:
    start = F.add_months(F.trunc(as_date(as_of), "month"), -(months - 1))
    recent = f.where(F.col("request_received_date").between(start, as_date(as_of)))
    agg = recent.groupBy(F.trunc("request_received_date", "month").alias("month"), "primary_stage").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("primary_hours").cast("double").alias("mean_hours"))
    return agg.select("*", share_pct("requests", over=["month"]).alias("share_pct"))


def bottleneck_monthly_trend(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Requests and mean hours by primary stage for each of the last six months of receipt."""
    return monthly_trend(build_bottleneck_fact(spark, folder, AS_OF), as_of)


def internal_external(f: DataFrame) -> DataFrame:
    p = F.col("internal_pct")
    band = first_match([(p >= 75, "INTERNAL_75_PLUS"), (p >= 50, "INTERNAL_50_75"), (p >= 25, "INTERNAL_25_50")],
                       "INTERNAL_UNDER_25")
    agg = f.where(p.isNotNull()).groupBy(band.alias("internal_band")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("cycle_days").cast("double").alias("mean_cycle_days"),
        F.avg("internal_pct").alias("mean_internal_pct"), _breach_rate().alias("breach_rate"))
    return agg.select("*", share_pct("requests").alias("share_pct"))


def internal_external_split(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Requests by share of cycle time spent in internal stages, with breach rates."""
    return internal_external(build_bottleneck_fact(spark, folder, as_of))


def _stage_detail(f: DataFrame, stages: tuple[str, ...]) -> DataFrame:
    long = f.select("primary_stage", "cycle_days", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(STAGE_COLUMN[s]).alias("hours")) for s in stages])).alias("e")
    ).select("primary_stage", "cycle_days", "e.stage", "e.hours")
    base = long.groupBy("stage").agg(
        _rate(F.col("primary_stage") == F.col("stage")).alias("bottleneck_rate"),
        F.avg(F.when(F.col("primary_stage") == F.col("stage"), F.col("cycle_days"))).cast("double").alias(
            "mean_cycle_days_when_primary"),
        F.avg("hours").cast("double").alias("mean_hours"))
    pct = exact_percentiles(long, ["stage"], "hours", {"median_hours": 0.5, "p90_hours": 0.9})
    return base.join(pct, "stage", "left")


def internal_stage_detail(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Validation, queue, scheduling and QA stages: how often each is the bottleneck, and its hours."""
    return _stage_detail(build_bottleneck_fact(spark, folder, as_of), ("VALIDATION", "QUEUE_WAIT", "SCHEDULING", "QA_REVIEW"))


def external_dependencies(f: DataFrame) -> DataFrame:
    wait = _stage_detail(f, ("APPOINTMENT_WAIT",)).select(
        F.lit("APPOINTMENT_WAIT").alias("dependency"), "measured", "mean_hours", "median_hours", "p90_hours",
        F.lit(None).cast("bigint").alias("incidents"), F.lit(None).cast("double").alias("incident_rate"))
    inc = f.agg(
        F.count(F.when(F.col("reschedules") > 0, 1)).alias("__r"), F.count(F.when(F.col("no_shows") > 0, 1)).alias("__n"),
        F.count(F.lit(1)).alias("__all"))
    rows = inc.select(F.explode(F.array(
        F.struct(F.lit("RESCHEDULE").alias("dependency"), F.col("__r").alias("incidents"), F.col("__all").alias("n")),
        F.struct(F.lit("NO_SHOW").alias("dependency"), F.col("__n").alias("incidents"), F.col("__all").alias("n")),
    )).alias("e")).select(
        "e.dependency", F.col("e.n").alias("measured"), F.lit(None).cast("double").alias("mean_hours"),
        F.lit(None).cast("double").alias("median_hours"), F.lit(None).cast("double").alias("p90_hours"),
        F.col("e.incidents").alias("incidents"), ratio(F.col("e.incidents"), F.col("e.n")).alias("incident_rate"))
    return wait.unionByName(rows)


def external_dependency_detail(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Appointment wait hours, and reschedule and no-show incidents across requests."""
    return external_dependencies(build_bottleneck_fact(spark, folder, as_of))


def efficiency(f: DataFrame, min_requests: int = 10, k: int = 50) -> DataFrame:
    agg = f.groupBy("facility_code", "required_specialty").agg(
        F.count(F.lit(1)).alias("requests"), _rate(F.col("bottleneck_type") == "INTERNAL").alias("internal_rate"),
        F.avg("cycle_days").cast("double").alias("mean_cycle_days"), _breach_rate().alias("breach_rate"))
    return agg.where(F.col("requests") >= min_requests).orderBy(
        F.col("internal_rate").desc(), F.col("requests").desc(), "facility_code", F.col("required_specialty").asc_nulls_first()
    ).limit(k)


def process_efficiency(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Facility by specialty with 10+ requests, top 50 by internal bottleneck rate."""
    return efficiency(build_bottleneck_fact(spark, folder, as_of))


def facility_constraints(f: DataFrame, min_requests: int = 20) -> DataFrame:
    constrained = F.coalesce("facility_constrained", F.lit(False))
    agg = f.groupBy("facility_code").agg(
        F.count(F.lit(1)).alias("requests"), _rate(constrained).alias("constraint_rate"),
        F.max("facility_utilization_pct").alias("utilization_pct"), F.max("facility_backlog").alias("open_backlog"),
        F.avg("queue_wait_hours").cast("double").alias("mean_queue_hours"),
        F.avg(F.when(constrained, F.col("queue_wait_hours"))).cast("double").alias("mean_queue_hours_constrained"))
    return agg.where(F.col("requests") >= min_requests)


def facility_capacity(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per facility with 20+ requests: examiner capacity used on its latest day, open backlog and queue hours."""
    return facility_constraints(build_bottleneck_fact(spark, folder, as_of))


def specialty_shortage(f: DataFrame) -> DataFrame:
    short = F.coalesce(F.col("queue_wait_hours") > 72, F.lit(False))
    agg = f.groupBy("required_specialty").agg(
        F.count(F.lit(1)).alias("requests"), _rate(short).alias("shortage_rate"),
        ratio(F.count(F.when(F.col("sla_status").isin("AT_RISK", "BREACHED") & F.col("request_closed_date").isNull(), 1)),
              F.count(F.when(F.col("request_closed_date").isNull(), 1))).alias("at_risk_rate"))
    pct = exact_percentiles(f, ["required_specialty"], "queue_wait_hours",
                            {"median_queue_hours": 0.5, "p90_queue_hours": 0.9}).drop("measured")
    j = agg.join(pct, agg["required_specialty"].eqNullSafe(pct["required_specialty"]), "left").drop(pct["required_specialty"])
    return j.orderBy(F.col("shortage_rate").desc(), F.col("required_specialty").asc_nulls_first())


def specialty_availability(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per specialty: share queued over 72 hours, queue-hour median and p90, at-risk rate."""
    return specialty_shortage(build_bottleneck_fact(spark, folder, as_of))


def deficiencies(f: DataFrame) -> DataFrame:
    reworked = f.where(F.col("qa_cycles") > 1)
    return reworked.groupBy(F.coalesce("qa_first_deficiency", F.lit("NONE_RECORDED")).alias("first_deficiency")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("qa_cycles").cast("double").alias("mean_qa_cycles"),
        F.avg("cycle_days").cast("double").alias("mean_cycle_days"), _breach_rate().alias("breach_rate"))


def deficiency_impact(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Reworked requests by their first deficiency category."""
    return deficiencies(build_bottleneck_fact(spark, folder, as_of))


def quality_tiers(f: DataFrame) -> DataFrame:
    q = F.col("qa_mean_quality_score")
    tier = first_match([(q >= 90, "90_PLUS"), (q >= 80, "80_89"), (q >= 70, "70_79"), (q >= 60, "60_69"),
                        (q.isNotNull(), "UNDER_60")], "NO_SCORE")
    g = f.withColumn("quality_tier", tier)
    agg = g.groupBy("quality_tier").agg(
        F.count(F.lit(1)).alias("requests"), _rate(F.col("qa_first_pass")).alias("first_pass_rate"),
        F.avg("cycle_days").cast("double").alias("mean_cycle_days"),
        ratio(F.count(F.when(F.col("sla_met"), 1)), F.count("sla_met")).alias("sla_met_rate"))
    med = exact_percentiles(g, ["quality_tier"], "cycle_days", {"median_cycle_days": 0.5}).drop("measured")
    return agg.join(med, "quality_tier", "left")


def quality_vs_cycle_time(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """QA quality tiers against first-pass rate, cycle time and SLA."""
    return quality_tiers(build_bottleneck_fact(spark, folder, as_of))


def sla_by_stage(f: DataFrame) -> DataFrame:
    s = F.col("sla_status")
    return f.groupBy("primary_stage").agg(
        F.count(F.lit(1)).alias("requests"), _rate(s == "MET").alias("met_rate"), _rate(s == "BREACHED").alias("breached_rate"),
        _rate(s == "AT_RISK").alias("at_risk_rate"), _rate(F.col("sla_variance_days") > 5).alias("severe_rate"))


def sla_by_bottleneck(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """SLA met, breached, at-risk and severe (over 5 days late) rates per primary stage."""
    return sla_by_stage(build_bottleneck_fact(spark, folder, as_of))


PATTERNS = ("has_reassignment_pattern", "has_reschedule_pattern", "has_rework_pattern", "has_overload_pattern")


def root_causes(f: DataFrame) -> DataFrame:
    agg = f.groupBy("root_cause").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("cycle_days").cast("double").alias("mean_cycle_days"),
        F.avg("primary_hours").cast("double").alias("mean_primary_hours"),
        *[_rate(F.col(p)).alias(p.replace("has_", "").replace("_pattern", "_rate")) for p in PATTERNS])
    return agg.select("*", share_pct("requests").alias("share_pct"))


def root_cause_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Share, impact and pattern rates per root cause."""
    return root_causes(build_bottleneck_fact(spark, folder, as_of))


def patterns(f: DataFrame) -> DataFrame:
    first = first_match([(F.col(p), p.replace("has_", "").replace("_pattern", "").upper()) for p in PATTERNS], "NONE")
    return f.groupBy(first.alias("pattern")).agg(
        F.count(F.lit(1)).alias("requests"), F.mode("primary_stage", True).alias("commonest_stage"),
        F.avg("cycle_days").cast("double").alias("mean_cycle_days"),
        F.avg("primary_hours").cast("double").alias("mean_primary_hours"))


def pattern_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per first pattern flag: requests, commonest primary stage and mean times."""
    return patterns(build_bottleneck_fact(spark, folder, as_of))


def overview(f: DataFrame) -> DataFrame:
    agg = f.agg(
        F.count(F.lit(1)).alias("requests"), F.avg("cycle_days").cast("double").alias("mean_cycle_days"),
        F.mode("primary_stage", True).alias("commonest_stage"), F.mode("bottleneck_type", True).alias("commonest_type"),
        ratio(F.count(F.when(F.col("sla_met"), 1)), F.count("sla_met")).alias("sla_met_rate"),
        ratio(F.count(F.when(F.col("qa_first_pass"), 1)), F.count("qa_first_pass")).alias("first_pass_rate"))
    med = exact_percentiles(f, [], "cycle_days", {"median_cycle_days": 0.5}).drop("measured")
    return with_scalars(agg, med)


def bottleneck_overview(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """One row: requests, cycle time, commonest stage and type, SLA and first-pass rates."""
    return overview(build_bottleneck_fact(spark, folder, as_of))


def weekly_trend(f: DataFrame, as_of=REPORT_AS_OF, weeks: int = 12) -> DataFrame:
    start = F.date_sub(as_date(as_of), weeks * 7)
    recent = f.where((F.col("request_received_date") > start) & (F.col("request_received_date") <= as_date(as_of)))
    from examflow.plans.requests import TIE_ORDER

    return recent.groupBy(F.to_date(F.date_trunc("week", "request_received_date")).alias("week")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count(F.when(F.col("primary_stage") == s, 1)).alias(s.lower()) for s in TIE_ORDER])


def bottleneck_weekly_trend(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Requests per week of receipt over the last 12 weeks, a count column per primary stage."""
    return weekly_trend(build_bottleneck_fact(spark, folder, AS_OF), as_of)


def cost_impact(f: DataFrame, as_of=REPORT_AS_OF, days: int = 365, per_hour: int = COST_PER_HOUR) -> DataFrame:
    recent = f.where((F.col("request_received_date") > F.date_sub(as_date(as_of), days))
                     & (F.col("request_received_date") <= as_date(as_of)))
    agg = recent.groupBy("primary_stage").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("primary_hours").alias("delay_hours"))
    cost = F.col("delay_hours") * per_hour
    from pyspark.sql import Window

    return agg.select(
        "*", cost.cast("double").alias("delay_cost"),
        F.row_number().over(Window.orderBy(F.col("delay_hours").desc(), "primary_stage")).alias("cost_rank"),
        first_match([(cost > 100_000, "HIGH"), (cost > 50_000, "MEDIUM"), (cost > 10_000, "LOW")], "MINIMAL").alias("impact"))


def bottleneck_cost_impact(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Delay cost per primary stage over the last year at 50 an hour, ranked and banded."""
    return cost_impact(build_bottleneck_fact(spark, folder, AS_OF), as_of)
