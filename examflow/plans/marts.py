"""Marts over the staged warehouse: evaluator, request, QA, appointment, condition,
financial, capacity and trend reports.

Each report reduces every input to the report's grain before joining, so no
join multiplies a measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.cleanse import blank_to_null, first_match, upper_trim
from examflow.functions.dates import as_date, date_spine, fiscal_quarter, fiscal_year, fiscal_year_start
from examflow.operators.joins import map_codes, with_scalars
from examflow.operators.latest import latest_per_key
from examflow.operators.merge import set_aside
from examflow.operators.stats import exact_percentiles, quartiles, ratio
from examflow.plans.bottleneck import distinct_qa_events
from examflow.plans.requests import AS_OF, load_request_state
from examflow.plans.staging import qa_events, staged_evaluations, staged_evaluators
from examflow.sources.tables import Extracts

REPORT_AS_OF = "2025-12-31"


def _evaluations(spark: SparkSession, folder: str) -> DataFrame:
    return staged_evaluations(Extracts(spark, folder).evaluation_extracts).withColumn(
        "evaluator_npi", F.trim("evaluator_npi")
    )


def _per_evaluation(evals: DataFrame, *keys: str) -> DataFrame:
    """Reduce condition rows to one row per evaluation (plus ``keys``)."""
    return evals.groupBy(*keys, "evaluation_id").agg(
        F.min("evaluation_date").alias("evaluation_date"),
        F.max("telehealth_flag").alias("telehealth"),
        F.sum("report_completeness_score").alias("__score_sum"),
        F.count("report_completeness_score").alias("__score_n"),
        F.sum("evaluation_cost_amount").alias("cost"),
    )


# ---------------------------------------------------------------- evaluators

def evaluator_volume(evaluators: DataFrame, evals: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    fy0 = fiscal_year_start(as_of)
    fy1 = fy0.replace(year=fy0.year + 1)
    d = F.col("evaluation_date")
    per = _per_evaluation(evals, "evaluator_npi")
    agg = per.groupBy("evaluator_npi").agg(
        F.count(F.lit(1)).alias("evaluations_total"),
        F.count(F.when((d >= F.lit(fy0)) & (d < F.lit(fy1)), 1)).alias("evaluations_fiscal_year"),
        F.count(F.when((d > F.add_months(as_date(as_of), -3)) & (d <= as_date(as_of)), 1)).alias("evaluations_3m"),
        ratio(F.sum("__score_sum"), F.sum("__score_n")).alias("mean_completeness"),
        ratio(F.count(F.when(F.col("telehealth"), 1)), F.count(F.lit(1))).alias("telehealth_rate"),
    )
    ids = evaluators.select(blank_to_null("evaluator_npi").alias("evaluator_npi")).where(
        F.col("evaluator_npi").isNotNull()).distinct()
    j = ids.join(agg, "evaluator_npi", "left")
    return j.select(
        "evaluator_npi",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("evaluations_total", "evaluations_fiscal_year", "evaluations_3m")],
        "mean_completeness", "telehealth_rate",
    )


def evaluator_performance(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per evaluator: volume overall, in the fiscal year and last 3 months, completeness and
    telehealth rate; idle evaluators included."""
    return evaluator_volume(Extracts(spark, folder).evaluator_extracts, _evaluations(spark, folder), as_of)


def capacity_by_specialty(evaluators: DataFrame, evals: DataFrame, as_of=REPORT_AS_OF, capacity: int = 50) -> DataFrame:
    month = F.trunc(as_date(as_of), "month")
    exams = evals.where(F.trunc("evaluation_date", "month") == month).groupBy("evaluator_npi").agg(
        F.count_distinct("evaluation_id").alias("exams"))
    j = evaluators.select("evaluator_npi", "specialty_code").join(exams, "evaluator_npi", "left")
    util = F.coalesce(F.col("exams"), F.lit(0)) * 100.0 / capacity
    band = first_match([(util > 100, "OVER_CAPACITY"), (util >= 90, "HIGH"), (util >= 70, "OPTIMAL"),
                        (util >= 40, "MODERATE")], "LOW")
    return j.groupBy("specialty_code", band.alias("band")).agg(
        F.count(F.lit(1)).alias("evaluators"), F.avg(util).alias("mean_utilization_pct"))


def capacity_utilization(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Evaluator exams in the month of as_of against a capacity of 50, banded, by specialty."""
    ex = Extracts(spark, folder)
    evaluators = staged_evaluators(ex.evaluator_extracts, ex.code_mappings, as_of)
    return capacity_by_specialty(evaluators, _evaluations(spark, folder), as_of)


def scorecard(evals: DataFrame, qa: DataFrame, as_of=REPORT_AS_OF, days: int = 90) -> DataFrame:
    d = F.col("evaluation_date")
    recent = evals.where((d > F.date_sub(as_date(as_of), days)) & (d <= as_date(as_of))).select(
        "evaluator_npi", "evaluation_id").distinct()
    reviews = qa.where(F.col("event_type") == "REVIEW_COMPLETED").groupBy("evaluation_id").agg(
        F.sum("overall_quality_score").alias("__qs"), F.count("overall_quality_score").alias("__qn"))
    per = recent.join(reviews, "evaluation_id", "left").groupBy("evaluator_npi").agg(
        F.count(F.lit(1)).alias("exams"), ratio(F.sum("__qs"), F.sum("__qn")).alias("quality"))
    per = set_aside(per, "examiners")
    per = quartiles(quartiles(per, ["quality", "evaluator_npi"], "quality_quartile"), ["exams", "evaluator_npi"], "volume_quartile")
    q, n = F.coalesce(F.col("quality"), F.lit(-1.0)), F.col("exams")
    tier = first_match([((q >= 95) & (n >= 40), "PLATINUM"), ((q >= 90) & (n >= 30), "GOLD"),
                        ((q >= 85) & (n >= 20), "SILVER"), (q >= 80, "BRONZE")], "DEVELOPING")
    return per.select("evaluator_npi", "exams", "quality", "quality_quartile", "volume_quartile", tier.alias("tier"))


def evaluator_scorecard(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Ninety-day evaluator scorecard with quality and volume quartiles and tiers."""
    qa = distinct_qa_events(Extracts(spark, folder).qa_event_extracts)
    return scorecard(_evaluations(spark, folder), qa, as_of)


# ---------------------------------------------------------------- requests

def request_performance(state: DataFrame) -> DataFrame:
    done = F.col("request_closed_date").isNotNull()
    return state.groupBy(
        fiscal_year("request_received_date").alias("fiscal_year"),
        fiscal_quarter("request_received_date").alias("fiscal_quarter"),
        "request_type",
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(done, 1)).alias("completed"),
        F.avg("days_to_assignment").cast("double").alias("mean_days_to_assignment"),
        F.avg("days_to_scheduling").cast("double").alias("mean_days_to_scheduling"),
        F.avg(F.when(done, F.col("cycle_days"))).cast("double").alias("mean_cycle_days"),
        (ratio(F.count(F.when(done & F.col("sla_met"), 1)), F.count(F.when(done & F.col("sla_met").isNotNull(), 1))) * 100)
        .alias("sla_met_pct"),
        F.avg(F.when(F.col("sla_variance_days") > 0, F.col("sla_variance_days"))).cast("double").alias("mean_breach_days"),
    )


def exam_request_performance(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Volume, lags and SLA by fiscal quarter of receipt and request type."""
    return request_performance(load_request_state(spark, folder, as_of))


def cycle_and_sla(state: DataFrame) -> DataFrame:
    closed = state.where(F.col("request_closed_date").isNotNull())
    cls = first_match([
        (F.col("days_to_assignment") > 5, "ASSIGNMENT_DELAY"),
        (F.datediff("appointment_scheduled_date", "assignment_date") > 10, "SCHEDULING_DELAY"),
        (F.datediff("exam_completed_date", "scheduled_exam_date") > 14, "COMPLETION_DELAY"),
    ], "ON_TRACK")
    return closed.groupBy("request_priority", cls.alias("delay_class")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("cycle_days").cast("double").alias("mean_cycle_days"),
        (ratio(F.count(F.when(F.col("sla_met"), 1)), F.count("sla_met")) * 100).alias("sla_met_pct"),
    )


def cycle_time_and_sla(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Closed requests by priority and delay class: mean cycle days and SLA rate."""
    return cycle_and_sla(load_request_state(spark, folder, as_of))


def request_aging(state: DataFrame, as_of=AS_OF) -> DataFrame:
    open_ = F.col("request_closed_date").isNull() & ~F.coalesce(F.col("request_status") == "CANCELLED", F.lit(False))
    age = F.datediff(as_date(as_of), "request_received_date")
    return state.where(open_).groupBy("request_status").agg(
        F.count(F.lit(1)).alias("requests"), F.avg(age).cast("double").alias("mean_age_days"),
        F.max(age).cast("int").alias("max_age_days"))


def open_request_aging(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Open requests by status with count, mean and maximum age."""
    return request_aging(load_request_state(spark, folder, as_of), as_of)


def sla_misses(state: DataFrame, k: int = 100) -> DataFrame:
    return (state.where(F.col("request_closed_date").isNotNull() & (F.col("sla_met") == F.lit(False)))
            .orderBy(F.col("sla_variance_days").desc(), F.col("exam_request_id").asc()).limit(k)
            .select("exam_request_id", "sla_variance_days", "facility_code",
                    F.col("assigned_evaluator_npi").alias("evaluator_npi"), "request_received_date", "request_closed_date"))


def worst_sla_misses(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The 100 closed requests that missed their SLA by the most days."""
    return sla_misses(load_request_state(spark, folder, as_of))


PIVOT_STATUSES = ("RECEIVED", "ELIGIBLE", "ASSIGNED", "SCHEDULED", "EXAM_SCHEDULED", "EXAM_COMPLETED", "CLOSED", "CANCELLED")


def status_matrix(state: DataFrame) -> DataFrame:
    p = state.groupBy("request_type").pivot("request_status", list(PIVOT_STATUSES)).count().na.fill(0, list(PIVOT_STATUSES))
    return p.select("request_type", *[F.col(s).cast("bigint").alias(s.lower()) for s in PIVOT_STATUSES])


def status_pivot(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Count matrix of request type by current status."""
    return status_matrix(load_request_state(spark, folder, as_of))


def daily_completion_trends(state: DataFrame, spark: SparkSession, as_of=REPORT_AS_OF, days: int = 365) -> DataFrame:
    start = F.date_sub(as_date(as_of), days - 1)
    done = state.where(F.col("request_closed_date").between(start, as_date(as_of))).withColumn(
        "day", F.col("request_closed_date"))
    agg = done.groupBy("day").agg(
        F.count(F.lit(1)).alias("completed"), F.avg("cycle_days").cast("double").alias("mean_cycle_days"),
        (ratio(F.count(F.when(F.col("sla_met"), 1)), F.count("sla_met")) * 100).alias("sla_met_pct"))
    med = exact_percentiles(done, ["day"], "cycle_days", {"median_cycle_days": 0.5}).drop("measured")
    spine = date_spine(spark, F.date_sub(as_date(as_of), days - 1), as_date(as_of))
    return spine.join(agg, "day", "left").join(med, "day", "left").select(
        "day", F.coalesce("completed", F.lit(0)).alias("completed"), "mean_cycle_days", "median_cycle_days", "sla_met_pct")


def daily_trends(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Every day of the last year: completions, mean and median cycle days, SLA rate."""
    return daily_completion_trends(load_request_state(spark, folder, as_of), spark, as_of)


def monthly_demand(state: DataFrame) -> DataFrame:
    m = state.groupBy(F.trunc("request_received_date", "month").alias("month")).agg(
        F.count_distinct("exam_request_id").alias("requests"))
    m = m.withColumn("__i", F.year("month") * 12 + F.month("month"))
    prev = m.select(F.col("__i").alias("__pi"), F.col("requests").alias("__prev"))
    year = m.select(F.col("__i").alias("__yi"), F.col("requests").alias("__year"))
    g = (m.join(prev, F.col("__pi") == F.col("__i") - 1, "left").join(year, F.col("__yi") == F.col("__i") - 12, "left")
         .withColumns({"mom_growth": F.try_divide(F.col("requests").cast("double"), F.col("__prev")) - 1,
                       "yoy_growth": F.try_divide(F.col("requests").cast("double"), F.col("__year")) - 1}))
    # Monthly rows only: a range frame over month numbers is cheap.
    w = Window.orderBy("__i").rangeBetween(-3, 0)
    g = g.withColumn("trend_growth", F.avg("mom_growth").over(w))
    return g.select("month", "requests", "mom_growth", "yoy_growth", "trend_growth",
                    (F.col("requests") * (1 + F.col("trend_growth"))).alias("forecast_next"))


def demand_forecast(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Monthly request volume with growth and a naive next-month forecast."""
    return monthly_demand(load_request_state(spark, folder, as_of))


# ---------------------------------------------------------------- evaluations

def condition_stats(evals: DataFrame, min_rows: int = 10) -> DataFrame:
    agg = evals.groupBy("medical_condition_code").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.avg("evaluation_duration_minutes").cast("double").alias("mean_duration_minutes"),
        F.count(F.when(F.col("evaluation_duration_minutes") > 120, 1)).alias("over_120"),
        F.count(F.when(F.col("evaluation_duration_minutes") > 60, 1)).alias("over_60"),
    ).where(F.col("evaluations") >= min_rows)
    med = exact_percentiles(evals, ["medical_condition_code"], "recommended_rating_percentage", {"median_rating": 0.5})
    return agg.join(med.drop("measured"), "medical_condition_code", "left").select(
        "medical_condition_code", "evaluations", "median_rating", "mean_duration_minutes", "over_120", "over_60")


def condition_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Per medical condition with 10+ rows: volume, median rating, duration, long exams."""
    return condition_stats(_evaluations(spark, folder))


REVENUE = {"LOW": 250, "MEDIUM": 350, "HIGH": 500}


def finance_by_complexity(evals: DataFrame, state: DataFrame) -> DataFrame:
    per = _per_evaluation(evals, "exam_request_id").join(
        state.select("exam_request_id", "condition_count"), "exam_request_id", "left")
    cc = F.col("condition_count")
    complexity = first_match([(cc <= 1, "LOW"), (cc <= 3, "MEDIUM")], "HIGH")
    revenue = first_match([(complexity == k, v) for k, v in REVENUE.items()])
    m = per.groupBy(F.trunc("evaluation_date", "month").alias("month"), complexity.alias("complexity")).agg(
        F.count_distinct("evaluation_id").alias("evaluations"),
        F.sum(revenue).cast("decimal(18,2)").alias("revenue"),
        F.sum("cost").cast("decimal(18,2)").alias("cost"),
    ).withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(18,2)"))
    prior = m.select(F.add_months("month", 12).alias("month"), "complexity", F.col("revenue").alias("__prior"))
    return m.join(prior, ["month", "complexity"], "left").select(
        "month", "complexity", "evaluations", "revenue", "cost", "margin",
        ((F.try_divide(F.col("revenue").cast("double"), F.col("__prior").cast("double")) - 1) * 100).alias("yoy_growth_pct"))


def financial_metrics(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Monthly revenue, cost and margin by complexity with year-on-year growth."""
    return finance_by_complexity(_evaluations(spark, folder), load_request_state(spark, folder, as_of))


def telehealth_by_month(evals: DataFrame) -> DataFrame:
    month = F.trunc("evaluation_date", "month")
    per = _per_evaluation(evals)
    counts = per.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("evaluations"),
        ratio(F.count(F.when(F.col("telehealth"), 1)), F.count(F.lit(1))).alias("telehealth_share"))
    scores = evals.groupBy(month.alias("month")).agg(
        F.avg(F.when(F.col("telehealth_flag"), F.col("report_completeness_score"))).cast("double").alias(
            "mean_completeness_telehealth"),
        F.avg(F.when(~F.col("telehealth_flag"), F.col("report_completeness_score"))).cast("double").alias(
            "mean_completeness_in_person"))
    return counts.join(scores, "month", "left")


def telehealth_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly telehealth share of evaluations and completeness by channel."""
    return telehealth_by_month(_evaluations(spark, folder))


# ---------------------------------------------------------------- QA reviewers, appointments, claims

def reviewer_months(qa: DataFrame) -> DataFrame:
    r = qa.where((F.col("event_type") == "REVIEW_COMPLETED")).withColumn("qa_reviewer_id", blank_to_null("qa_reviewer_id")).where(
        F.col("qa_reviewer_id").isNotNull())
    o = F.col("review_outcome")
    return r.groupBy("qa_reviewer_id", F.trunc(F.to_date("event_timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall_quality_score").cast("double").alias("mean_quality_score"),
        ratio(F.count(F.when(o == "APPROVED", 1)), F.count(F.lit(1))).alias("approval_rate"),
        ratio(F.count(F.when(o == "DEFICIENCY_FOUND", 1)), F.count(F.lit(1))).alias("deficiency_rate"),
        ratio(F.count(F.when(F.col("review_hours") <= 48, 1)), F.count("review_hours")).alias("within_48h_rate"),
    )


def qa_reviewer_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per QA reviewer and month: reviews, scores, approval, deficiency and 48-hour rates."""
    return reviewer_months(qa_events(Extracts(spark, folder).qa_event_extracts))


OUTCOME_ORDER = ("SCHEDULED", "CONFIRMED", "RESCHEDULED", "CANCELLED", "NO_SHOW", "COMPLETED")


def appointment_outcomes(appointments: DataFrame, mappings: DataFrame) -> DataFrame:
    mapped = map_codes(appointments, mappings, "APPOINTMENT_STATUS", "appointment_status", "status")
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in OUTCOME_ORDER]), F.col("status")), F.lit(0))
    latest = latest_per_key(mapped.withColumn("__rank", rank), ["appointment_id"],
                            [F.col("extraction_timestamp"), F.col("__rank"), F.col("source_record_id")],
                            ["status", "facility_code", "appointment_date"])
    s = F.col("status")
    n = F.count(F.lit(1))
    return latest.groupBy("facility_code", F.trunc("appointment_date", "month").alias("month")).agg(
        n.alias("appointments"),
        *[ratio(F.count(F.when(s == v, 1)), n).alias(f"{name}_rate")
          for v, name in (("COMPLETED", "completed"), ("CANCELLED", "cancelled"), ("RESCHEDULED", "rescheduled"),
                          ("NO_SHOW", "no_show"))])


def appointment_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of appointments ending completed, cancelled, rescheduled or no-show, by facility and month."""
    ex = Extracts(spark, folder)
    return appointment_outcomes(ex.appointment_extracts, ex.code_mappings)


def claims_by_status(claims: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    latest = latest_per_key(claims, ["claim_number"], [F.col("extraction_timestamp"), F.col("source_record_id")])
    decision = upper_trim("claim_decision")
    pending = F.datediff(F.coalesce(F.col("notification_date"), as_date(as_of)), F.col("claim_received_date"))
    return latest.groupBy(upper_trim("claim_status").alias("claim_status")).agg(
        F.count(F.lit(1)).alias("claims"), F.avg(pending).cast("double").alias("mean_days_pending"),
        ratio(F.count(F.when(decision == "GRANTED", 1)), F.count(F.when(decision.isin("GRANTED", "DENIED"), 1))).alias(
            "grant_rate"))


def claim_processing(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per current claim status: claims, mean days pending and grant rate."""
    return claims_by_status(Extracts(spark, folder).claim_extracts, as_of)




# ---------------------------------------------------------------- executive and dimensional views

def kpis(state: DataFrame, evals: DataFrame, as_of=REPORT_AS_OF, targets: dict | None = None) -> DataFrame:
    """Month-to-date against the prior month for six KPIs, with change, trend and percent of
    target. One conditional aggregate per input, then unpivoted."""
    t = {"REQUESTS_RECEIVED": 25000, "EXAMS_COMPLETED": 23000, "MEAN_CYCLE_DAYS": 14, "SLA_MET_PCT": 95,
         "MEAN_COMPLETENESS": 90, "ACTIVE_EVALUATORS": 500, **(targets or {})}
    m0 = F.trunc(as_date(as_of), "month")
    m1 = F.add_months(m0, -1)

    def period(c):
        return F.when((c >= m0) & (c <= as_date(as_of)), "cur").when((c >= m1) & (c < m0), "prev")

    closed = F.col("request_closed_date")
    r = state.agg(*[agg for p in ("cur", "prev") for agg in (
        F.count(F.when(period(F.col("request_received_date")) == p, 1)).alias(f"REQUESTS_RECEIVED_{p}"),
        F.avg(F.when(period(closed) == p, F.col("cycle_days"))).alias(f"MEAN_CYCLE_DAYS_{p}"),
        (ratio(F.count(F.when((period(closed) == p) & F.col("sla_met"), 1)),
               F.count(F.when((period(closed) == p) & F.col("sla_met").isNotNull(), 1))) * 100).alias(f"SLA_MET_PCT_{p}"),
    )])
    e = evals.agg(*[agg for p in ("cur", "prev") for agg in (
        F.count_distinct(F.when(period(F.col("evaluation_date")) == p, F.col("evaluation_id"))).alias(f"EXAMS_COMPLETED_{p}"),
        F.avg(F.when(period(F.col("evaluation_date")) == p, F.col("report_completeness_score"))).alias(f"MEAN_COMPLETENESS_{p}"),
        F.count_distinct(F.when(period(F.col("evaluation_date")) == p, F.col("evaluator_npi"))).alias(f"ACTIVE_EVALUATORS_{p}"),
    )])
    one = with_scalars(r, e)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kpi"), F.col(f"{k}_cur").cast("double").alias("month_to_date"),
                 F.col(f"{k}_prev").cast("double").alias("prior_month"), F.lit(float(v)).alias("target"))
        for k, v in t.items()])).alias("k")).select("k.*")
    lower_is_better = F.col("kpi") == "MEAN_CYCLE_DAYS"
    change = F.col("month_to_date") - F.col("prior_month")
    return rows.select(
        "kpi", "month_to_date", "prior_month", change.alias("change"),
        F.when(change.isNull() | (change == 0), "FLAT").when((change > 0) != lower_is_better, "UP_GOOD").otherwise(
            "DOWN_BAD").alias("trend"),
        (ratio(F.col("month_to_date"), F.col("target")) * 100).alias("pct_of_target"))


def kpi_overview(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Six executive KPIs, month to date against the prior month and a target."""
    return kpis(load_request_state(spark, folder, AS_OF), _evaluations(spark, folder), as_of)


def geography(state: DataFrame, facilities: DataFrame, evals: DataFrame, as_of=REPORT_AS_OF, days: int = 90) -> DataFrame:
    def within(day: str):
        return (F.col(day) > F.date_sub(as_date(as_of), days)) & (F.col(day) <= as_date(as_of))

    recent = state.where(within("request_received_date"))
    fac = facilities.select("facility_code", "state").where(F.col("facility_code").isNotNull()).dropDuplicates(["facility_code"])
    per_state = recent.join(fac, "facility_code", "left").groupBy("state").agg(
        F.count(F.lit(1)).alias("requests"),
        (ratio(F.count(F.when(F.col("sla_met"), 1)), F.count("sla_met")) * 100).alias("sla_met_pct"),
        F.avg(F.when(F.col("request_closed_date").isNotNull(), F.col("cycle_days"))).cast("double").alias("mean_cycle_days"))
    ev = evals.where(within("evaluation_date")).join(fac, "facility_code", "left").groupBy(
        "state").agg(F.count_distinct("evaluator_npi").alias("evaluators"))
    j = per_state.join(ev, per_state["state"].eqNullSafe(ev["state"]), "left").drop(ev["state"])
    return j.withColumns({
        "low_sla": F.col("sla_met_pct") < 90, "slow_cycle": F.col("mean_cycle_days") > 21,
        "few_evaluators": F.coalesce(F.col("evaluators"), F.lit(0)) < 5})


def geographic_distribution(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Requests of the last 90 days by facility state, flagging low SLA, slow cycles and few evaluators."""
    from examflow.plans.staging import staged_facilities

    ex = Extracts(spark, folder)
    return geography(load_request_state(spark, folder, AS_OF), staged_facilities(ex.facility_extracts),
                     _evaluations(spark, folder), as_of)


def facility_volume(evals: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    fy0 = fiscal_year_start(as_of)
    d = F.col("evaluation_date")
    per = _per_evaluation(evals, "facility_code", "evaluator_npi")
    return per.groupBy("facility_code").agg(
        F.count_distinct(F.when((d > F.date_sub(as_date(as_of), 30)) & (d <= as_date(as_of)), F.col("evaluation_id"))).alias(
            "evaluations_30d"),
        F.count_distinct(F.when((d >= F.lit(fy0)) & (d <= as_date(as_of)), F.col("evaluation_id"))).alias(
            "evaluations_fiscal_ytd"),
        ratio(F.sum("__score_sum"), F.sum("__score_n")).alias("mean_completeness"),
        F.count_distinct("evaluator_npi").alias("staff"))


def facility_performance(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per facility: 30-day and fiscal year-to-date evaluations, completeness and staff count."""
    return facility_volume(_evaluations(spark, folder), as_of)


def completion_by_facility_month(state: DataFrame) -> DataFrame:
    return state.groupBy("facility_code", F.trunc("request_received_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("request_closed_date").isNotNull(), 1)).alias("completed"),
        ratio(F.count(F.when(F.col("request_closed_date").isNotNull(), 1)), F.count(F.lit(1))).alias("completion_rate"))


def facility_completion_rate(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Completed share of requests by facility and month of receipt."""
    return completion_by_facility_month(load_request_state(spark, folder, as_of))


def wait_compliance(events: DataFrame, state: DataFrame, veterans: DataFrame) -> DataFrame:
    """Completed appointments by service branch: mean wait and share within the goal
    (20 days for urgent requests, 28 otherwise)."""
    from examflow.functions.cleanse import clean_ssn

    done = events.where(F.col("event_status") == "COMPLETED").select("exam_request_id", "event_date")
    req = state.select("exam_request_id", "request_received_date", "request_priority", clean_ssn("veteran_ssn").alias("veteran_ssn"))
    j = done.join(req, "exam_request_id").join(veterans.select("veteran_ssn", "service_branch"), "veteran_ssn", "left")
    wait = F.datediff("event_date", "request_received_date")
    goal = F.when(F.col("request_priority") == "URGENT", 20).otherwise(28)
    return j.groupBy("service_branch").agg(
        F.count(F.lit(1)).alias("appointments"), F.avg(wait).cast("double").alias("mean_wait_days"),
        ratio(F.count(F.when(wait <= goal, 1)), F.count(F.lit(1))).alias("within_goal_rate"))


def wait_time_compliance(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Attended appointments by service branch: mean wait and share within the wait goal."""
    from examflow.plans.staging import appointment_events, staged_veterans

    ex = Extracts(spark, folder)
    return wait_compliance(appointment_events(ex.appointment_extracts, ex.code_mappings),
                           load_request_state(spark, folder, as_of), staged_veterans(ex.veteran_extracts))


def snapshot_window(snapshot: DataFrame, as_of=REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Facility levels over the last ``days`` days: flows are summed, levels (backlog, active
    evaluators) are averaged or taken at the last day, never summed across days."""
    recent = snapshot.where(F.col("snapshot_date") > F.date_sub(as_date(as_of), days))
    return recent.groupBy("facility_code").agg(
        F.sum("received").alias("received"), F.sum("completed").alias("completed"), F.sum("closed").alias("closed"),
        F.avg("backlog").alias("mean_backlog"),
        F.max(F.struct("snapshot_date", "backlog"))["backlog"].alias("backlog_at_end"),
        F.avg("active_evaluators").alias("mean_active_evaluators"))


def snapshot_dashboard(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Facility flows and levels over the last 30 days of the daily snapshot."""
    from examflow.plans.warehouse import daily_snapshot

    ex = Extracts(spark, folder)
    snap = daily_snapshot(load_request_state(spark, folder, as_of), ex.assignment_events, "2024-01-01", as_of)
    return snapshot_window(snap, as_of)


def weekly_figures(state: DataFrame, impact: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Seven-day volume, SLA and cycle time against 5,000, 95 and 14, with the costliest bottleneck."""
    d = F.col("request_closed_date")
    week = state.where((d > F.date_sub(as_date(as_of), 7)) & (d <= as_date(as_of))).agg(
        F.count(F.lit(1)).alias("completed_7d"),
        (ratio(F.count(F.when(F.col("sla_met"), 1)), F.count("sla_met")) * 100).alias("sla_met_pct_7d"),
        F.avg("cycle_days").cast("double").alias("mean_cycle_days_7d"))
    top = impact.orderBy(F.col("delay_hours").desc(), "primary_stage").limit(1).select(
        F.col("primary_stage").alias("costliest_stage"), F.col("delay_cost").alias("costliest_stage_cost"))
    return with_scalars(week, top).withColumns({
        "volume_target_met": F.col("completed_7d") >= 5000, "sla_target_met": F.col("sla_met_pct_7d") >= 95,
        "cycle_target_met": F.col("mean_cycle_days_7d") <= 14})


def weekly_summary(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Figures of the weekly executive report: 7-day volume, SLA and cycle, costliest bottleneck."""
    from examflow.plans.bottleneck import build_bottleneck_fact
    from examflow.plans.bottleneck_reports import cost_impact

    return weekly_figures(load_request_state(spark, folder, AS_OF),
                          cost_impact(build_bottleneck_fact(spark, folder, AS_OF), as_of), as_of)


def period_summary(fact: DataFrame, date_col: str, grain: str, dims: list[str], measures: dict) -> DataFrame:
    """Stored aggregate of a fact at a date grain (day, week, month) and dimensions."""
    return fact.groupBy(F.to_date(F.date_trunc(grain, date_col)).alias("period"), *dims).agg(
        *[F.expr(e).alias(n) for n, e in measures.items()])


def daily_exam_volume(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Stored daily aggregate: requests by day of receipt and status."""
    return period_summary(load_request_state(spark, folder, as_of), "request_received_date", "day", ["request_status"],
                          {"requests": "count(1)", "mean_cycle_days": "avg(cycle_days)"})


def drill_across_facilities(state: DataFrame, evals: DataFrame, qa: DataFrame) -> DataFrame:
    """Measures of three facts on the shared facility dimension: each fact is aggregated to
    facility grain first, then the results are joined, so no measure is inflated."""
    req = state.groupBy("facility_code").agg(F.count(F.lit(1)).alias("requests"),
                                             F.avg("cycle_days").cast("double").alias("mean_cycle_days"))
    ev = evals.groupBy("facility_code").agg(F.count_distinct("evaluation_id").alias("evaluations"),
                                            F.sum("evaluation_cost_amount").alias("evaluation_cost"))
    fac_of_eval = evals.select("evaluation_id", "facility_code").dropDuplicates(["evaluation_id"])
    reviews = qa.where(F.col("event_type") == "REVIEW_COMPLETED").join(fac_of_eval, "evaluation_id").groupBy(
        "facility_code").agg(F.count(F.lit(1)).alias("qa_reviews"),
                             F.avg("overall_quality_score").cast("double").alias("mean_quality_score"))
    return req.join(ev, "facility_code", "full").join(reviews, "facility_code", "full")


def drill_across(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Requests, evaluations and QA reviews side by side per facility."""
    return drill_across_facilities(load_request_state(spark, folder, as_of), _evaluations(spark, folder),
                                   distinct_qa_events(Extracts(spark, folder).qa_event_extracts))
