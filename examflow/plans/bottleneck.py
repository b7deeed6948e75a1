"""Bottleneck analysis of exam processing: stage profiles, assignment, QA rework,
SLA risk and the per-request bottleneck fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import first_match, upper_trim
from examflow.functions.dates import as_date, hours_between
from examflow.operators.latest import latest_per_key
from examflow.operators.stats import exact_percentiles, ratio, share_pct
from examflow.plans.histories import daily_utilization
from examflow.plans.requests import (
    AS_OF,
    CLOSED_STATUSES,
    STAGES,
    load_request_state,
    stage_hours,
    stages_long,
)
from examflow.sources.tables import Extracts

OVERLOAD_WORKLOAD = 20


# ---------------------------------------------------------------- stage reports

def frequency_by_stage(hours: DataFrame) -> DataFrame:
    """Count, share, mean and exact median hours per (primary stage, type)."""
    counts = hours.groupBy("primary_stage", "bottleneck_type").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("primary_hours").alias("mean_hours")
    )
    medians = exact_percentiles(hours, ["primary_stage", "bottleneck_type"], "primary_hours", {"median_hours": 0.5})
    return counts.join(medians.drop("measured"), ["primary_stage", "bottleneck_type"], "left").select(
        "primary_stage",
        "bottleneck_type",
        "requests",
        share_pct("requests", digits=2).alias("share_pct"),
        F.col("mean_hours").cast("double"),
        "median_hours",
    )


def bottleneck_frequency(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Which stage most often holds up a request, and by how much."""
    return frequency_by_stage(stage_hours(load_request_state(spark, folder, as_of)))


def duration_profile(hours: DataFrame) -> DataFrame:
    """Per stage over requests where it is measured: count, mean, exact median, p75, p90
    and percent above the stage threshold. One scan of the request rows."""
    long = stages_long(hours)
    thresholds = F.create_map(*[x for name, _, _, _, t in STAGES for x in (F.lit(name), F.lit(t))])
    basic = long.groupBy("stage").agg(
        F.avg("hours").cast("double").alias("mean_hours"),
        (F.avg(F.when(F.col("hours") > thresholds[F.col("stage")], 1.0).otherwise(0.0)) * 100).alias("flagged_pct"),
    )
    pct = exact_percentiles(long, ["stage"], "hours", {"median_hours": 0.5, "p75_hours": 0.75, "p90_hours": 0.9})
    return pct.join(basic, "stage").select(
        "stage", "measured", "mean_hours", "median_hours", "p75_hours", "p90_hours", "flagged_pct"
    )


def stage_duration_profile(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Distribution of hours for each processing stage."""
    return duration_profile(stage_hours(load_request_state(spark, folder, as_of)))


def approx_stage_percentiles(spark: SparkSession, folder: str, as_of=AS_OF, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 of stage hours per facility and stage, exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy),
    merged across partitions, so a facility with a large share of requests costs
    no more memory than a small one.
    """
    hours = stage_hours(load_request_state(spark, folder, as_of))
    long = stages_long(hours, extra=("facility_code",))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return long.groupBy("facility_code", "stage").agg(F.count(F.lit(1)).alias("measured"), q.alias("__q")).select(
        "facility_code",
        "stage",
        "measured",
        F.col("__q")[0].cast("double").alias("p50_hours"),
        F.col("__q")[1].cast("double").alias("p90_hours"),
    )


def degradation_against_baseline(hours: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Stages whose mean over the last 7 days (before as_of) exceeds the 8-60 day
    baseline mean by one (WARNING) or two (CRITICAL) sample standard deviations."""
    age = F.datediff(as_date(as_of), F.col("request_received_date"))
    long = stages_long(hours.withColumn("__age", age).where(F.col("__age").between(1, 60)), extra=("__age",))
    recent = F.col("__age") <= 7
    agg = long.groupBy("stage").agg(
        F.avg(F.when(recent, F.col("hours"))).cast("double").alias("recent_mean"),
        F.avg(F.when(~recent, F.col("hours"))).cast("double").alias("baseline_mean"),
        F.stddev_samp(F.when(~recent, F.col("hours"))).cast("double").alias("baseline_sd"),
    )
    status = first_match([
        (F.col("recent_mean") > F.col("baseline_mean") + 2 * F.col("baseline_sd"), "CRITICAL"),
        (F.col("recent_mean") > F.col("baseline_mean") + F.col("baseline_sd"), "WARNING"),
    ])
    return agg.withColumn("status", status).where(F.col("status").isNotNull())


def baseline_degradation(spark: SparkSession, folder: str, as_of="2025-12-31") -> DataFrame:
    """Stages whose recent mean duration drifted above their baseline."""
    return degradation_against_baseline(stage_hours(load_request_state(spark, folder, as_of)), as_of)


def at_risk(state: DataFrame, as_of=AS_OF, k: int = 500) -> DataFrame:
    """Open requests with an SLA that breached or have at most 5 days left, most urgent first."""
    open_ = (
        F.col("request_closed_date").isNull()
        & ~F.coalesce(F.col("request_status").isin(*CLOSED_STATUSES), F.lit(False))
        & F.col("sla_days_allowed").isNotNull()
    )
    days_left = (F.col("sla_days_allowed") - F.datediff(as_date(as_of), F.col("request_received_date"))).cast("int")
    return (
        state.where(open_)
        .withColumn("days_left", days_left)
        .where(F.col("days_left") <= 5)
        .withColumn(
            "risk",
            first_match([(F.col("days_left") < 0, "BREACHED"), (F.col("days_left") <= 1, "DUE_1"),
                         (F.col("days_left") <= 3, "DUE_3")], "DUE_5"),
        )
        .orderBy(F.col("days_left").asc(), F.col("exam_request_id").asc())
        .limit(k)
        .select("exam_request_id", "facility_code", "request_priority", "days_left", "risk")
    )


def at_risk_worklist(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Worklist of open requests that breached or are close to their SLA (top 500)."""
    return at_risk(load_request_state(spark, folder, as_of), as_of)


# ---------------------------------------------------------------- assignments

def assignment_rollup(events: DataFrame) -> DataFrame:
    """Per exam request: attempts, rejections, reassignments, mean response hours,
    peak workload, overload flag and the evaluator of the latest acceptance."""
    t = F.col("event_type")
    accepted_order = [F.col("event_timestamp"), F.col("assignment_event_id")]
    return events.groupBy("exam_request_id").agg(
        F.count(F.when(t.isin("ASSIGNED", "REASSIGNED"), 1)).alias("attempts"),
        F.count(F.when(t == "REJECTED", 1)).alias("rejections"),
        F.count(F.when(t == "REASSIGNED", 1)).alias("reassignments"),
        F.avg(F.col("time_to_response_hours").cast("double")).alias("mean_response_hours"),
        F.max("examiner_current_workload").alias("peak_workload"),
        F.max(F.when(t == "ACCEPTED", F.struct(*accepted_order, F.col("evaluator_npi").alias("v"))))["v"].alias(
            "final_evaluator_npi"
        ),
    ).withColumn("overloaded", F.coalesce(F.col("peak_workload") > OVERLOAD_WORKLOAD, F.lit(False))).select(
        "exam_request_id", "attempts", "rejections", "reassignments", "mean_response_hours",
        "peak_workload", "overloaded", "final_evaluator_npi",
    )


def assignment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per exam request assignment attempts, rejections, reassignments and workload."""
    return assignment_rollup(Extracts(spark, folder).assignment_events)


def examiner_overload(events: DataFrame, min_assignments: int = 5, k: int = 100) -> DataFrame:
    """Examiners ranked by the share of assignments taken while overloaded."""
    t = F.col("event_type")
    assign = t.isin("ASSIGNED", "REASSIGNED")
    over = F.coalesce(F.col("examiner_current_workload") > OVERLOAD_WORKLOAD, F.lit(False))
    agg = events.groupBy("evaluator_npi").agg(
        F.count(F.when(assign, 1)).alias("assignments"),
        F.count(F.when(assign & over, 1)).alias("__over"),
        F.count(F.when(t == "REJECTED", 1)).alias("rejections"),
        F.avg(F.when(over & F.col("time_to_response_hours").isNotNull(), F.col("time_to_response_hours").cast("double"))).alias(
            "mean_response_hours_overloaded"
        ),
    )
    return (
        agg.where(F.col("assignments") >= min_assignments)
        .withColumn("overload_rate", ratio(F.col("__over"), F.col("assignments")))
        .orderBy(F.col("overload_rate").desc(), F.col("assignments").desc(), F.col("evaluator_npi").asc())
        .limit(k)
        .select("evaluator_npi", "assignments", "overload_rate", "rejections", "mean_response_hours_overloaded")
    )


def examiner_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 examiners by overload rate among those with 5 or more assignments."""
    return examiner_overload(Extracts(spark, folder).assignment_events)


# ---------------------------------------------------------------- QA cycles

def distinct_qa_events(qa: DataFrame) -> DataFrame:
    """One row per qa_event_id from its newest extract."""
    return latest_per_key(qa, ["qa_event_id"], [F.col("extraction_timestamp"), F.col("source_record_id")])


def qa_rollup(qa_events: DataFrame) -> DataFrame:
    """Per evaluation: cycles, deficiency and clarification reviews, first-pass approval,
    mean quality score and hours from first submission to the last approval."""
    outcome, t = F.col("review_outcome"), F.col("event_type")
    review = t == "REVIEW_COMPLETED"
    return qa_events.groupBy("evaluation_id").agg(
        F.max("qa_cycle_number").alias("cycles"),
        F.count(F.when(review & (outcome == "DEFICIENCY_FOUND"), 1)).alias("deficiencies"),
        F.count(F.when(review & (outcome == "CLARIFICATION_REQUESTED"), 1)).alias("clarifications"),
        F.coalesce(F.max(review & (outcome == "APPROVED") & (F.col("qa_cycle_number") == 1)), F.lit(False)).alias(
            "first_pass"
        ),
        F.avg(F.when(review, F.col("overall_quality_score"))).cast("double").alias("mean_quality_score"),
        F.min(F.when(t == "SUBMITTED", F.col("event_timestamp"))).alias("__first_submit"),
        F.max(F.when(review & (outcome == "APPROVED"), F.col("event_timestamp"))).alias("__last_approval"),
        F.min(F.when(t == "DELIVERED_TO_VA", F.col("event_timestamp"))).alias("first_delivery"),
        F.max(F.when(review & (outcome == "CLARIFICATION_REQUESTED"), True)).alias("__clar"),
        F.min(F.when(review & (outcome == "DEFICIENCY_FOUND") & F.col("deficiency_category").isNotNull(),
                     F.struct("event_timestamp", "deficiency_category")))["deficiency_category"].alias("first_deficiency"),
    ).select(
        "evaluation_id", "cycles", "deficiencies", "clarifications", "first_pass", "mean_quality_score",
        hours_between("__first_submit", "__last_approval").alias("hours_to_approval"),
        F.col("__first_submit").alias("first_submission"),
        "first_delivery",
        F.coalesce(F.col("__clar"), F.lit(False)).alias("had_clarification"),
        "first_deficiency",
    )


QA_METRIC_COLUMNS = (
    "evaluation_id", "cycles", "deficiencies", "clarifications", "first_pass", "mean_quality_score", "hours_to_approval",
)


def qa_cycle_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per evaluation QA cycles, deficiencies, clarifications, first pass and hours to approval."""
    return qa_rollup(distinct_qa_events(Extracts(spark, folder).qa_event_extracts)).select(*QA_METRIC_COLUMNS)


def evaluation_requests(evaluations: DataFrame) -> DataFrame:
    """Distinct (evaluation_id, exam_request_id) links."""
    return evaluations.select("evaluation_id", "exam_request_id").where(F.col("exam_request_id").isNotNull()).distinct()


def rework_by_cycles(qa_metrics: DataFrame, links: DataFrame, state: DataFrame) -> DataFrame:
    """Time, quality and SLA of requests by number of QA cycles (1, 2, 3, 4+)."""
    per_request = qa_metrics.join(links, "evaluation_id").groupBy("exam_request_id").agg(
        F.max("cycles").alias("cycles"), F.avg("mean_quality_score").alias("quality")
    )
    band = first_match([(F.col("cycles") >= 4, "4+"), (F.col("cycles") <= 1, "1")], F.col("cycles").cast("string"))
    joined = per_request.join(state.select("exam_request_id", "request_closed_date", "cycle_days", "sla_met"),
                              "exam_request_id", "left")
    agg = joined.groupBy(band.alias("cycle_band")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.when(F.col("request_closed_date").isNotNull(), F.col("cycle_days"))).cast("double").alias("mean_cycle_days"),
        F.avg("quality").cast("double").alias("mean_quality_score"),
        (F.avg(F.when(F.col("sla_met").isNotNull(), F.when(F.col("sla_met"), 0.0).otherwise(1.0))) * 100).alias(
            "sla_breach_pct"
        ),
    )
    return agg.select("cycle_band", "requests", share_pct("requests").alias("share_pct"), "mean_cycle_days",
                      "mean_quality_score", "sla_breach_pct")


def rework_impact(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Time, quality and SLA outcome of requests grouped by QA cycle count."""
    ex = Extracts(spark, folder)
    qa = qa_rollup(distinct_qa_events(ex.qa_event_extracts))
    return rework_by_cycles(qa, evaluation_requests(ex.evaluation_extracts), load_request_state(spark, folder, as_of))


# ---------------------------------------------------------------- bottleneck fact

def appointment_rollup(appointments: DataFrame) -> DataFrame:
    """Per exam request: appointments, reschedules, cancellations, no-shows and mean wait days."""
    latest = latest_per_key(
        appointments, ["appointment_id"], [F.col("extraction_timestamp"), F.col("source_record_id")],
        ["exam_request_id", "appointment_status", "no_show_flag", "previous_appointment_id",
         "appointment_date", "scheduled_date", "cancelled_date"],
    )
    status = upper_trim("appointment_status")
    return latest.groupBy("exam_request_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(F.col("previous_appointment_id").isNotNull(), 1)).alias("reschedules"),
        F.count(F.when(F.col("cancelled_date").isNotNull(), 1)).alias("cancellations"),
        F.count(F.when(F.coalesce(F.col("no_show_flag"), F.lit(False)) | status.isin("NS", "NO SHOW", "NO_SHOW"), 1)).alias(
            "no_shows"
        ),
        F.avg(F.datediff("appointment_date", "scheduled_date")).cast("double").alias("mean_wait_days"),
    )


def peer_benchmark(fact: DataFrame) -> DataFrame:
    """Compare each request's cycle time with closed requests of the same type and specialty:
    gap to the mean, a pseudo-percentile and a performance label."""
    peers = fact.where(F.col("request_closed_date").isNotNull()).groupBy("request_type", "required_specialty").agg(
        F.avg("cycle_days").alias("peer_mean_days"), F.stddev_samp("cycle_days").alias("peer_sd_days")
    )
    j = fact.join(peers, ["request_type", "required_specialty"], "left")
    c, m, s = F.col("cycle_days"), F.col("peer_mean_days"), F.col("peer_sd_days")
    return j.withColumns({
        "gap_to_peer_days": c - m,
        "peer_percentile": first_match([(c <= m - s, 25), (c <= m, 50), (c <= m + s, 75)], 90),
        "peer_rating": first_match([(c <= 0.8 * m, "EXCELLENT"), (c <= m, "GOOD"), (c <= 1.2 * m, "AVERAGE"),
                                    (c <= 1.5 * m, "POOR")], "CRITICAL"),
    })


def root_cause(df: DataFrame) -> DataFrame:
    """Likely cause of delay, first that holds, plus the list of contributing factors."""
    over = F.coalesce(F.col("overloaded"), F.lit(False))
    queue = F.coalesce(F.col("queue_wait_hours"), F.lit(0))
    cycles = F.coalesce(F.col("qa_cycles"), F.lit(0))
    resched = F.coalesce(F.col("reschedules"), F.lit(0))
    wait = F.coalesce(F.col("appointment_wait_hours"), F.lit(0))
    reassign = F.coalesce(F.col("reassignments"), F.lit(0))
    checks = [
        (over & (queue > 72), "EXAMINER_OVERLOAD"),
        (cycles > 2, "QA_REWORK"),
        (resched > 2, "REPEATED_RESCHEDULING"),
        (wait > 168, "APPOINTMENT_AVAILABILITY"),
        (reassign > 1, "ASSIGNMENT_CHURN"),
    ]
    # Factors have looser limits than causes and patterns: one repeat is enough to contribute.
    factors = F.concat_ws(", ", F.when(over, "HIGH_WORKLOAD"), F.when(cycles > 1, "QA_REWORK"),
                          F.when(resched > 0, "RESCHEDULED"))
    return df.withColumns({
        "root_cause": first_match(checks, "STANDARD_VARIATION"),
        "contributing_factors": F.when(F.length(factors) > 0, factors),
        "has_overload_pattern": over,
        "has_rework_pattern": cycles > 2,
        "has_reschedule_pattern": resched > 2,
        "has_reassignment_pattern": reassign > 1,
    })


def bottleneck_fact(state: DataFrame, assignments: DataFrame, appointments: DataFrame,
                    qa_metrics: DataFrame, links: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per request: stage hours, primary bottleneck, assignment, appointment and QA
    metrics, peer benchmark, root cause and SLA state. Every input is reduced to request
    grain before it is joined, so no join multiplies rows."""
    hours = stage_hours(state)
    qa_req = qa_metrics.join(links, "evaluation_id").groupBy("exam_request_id").agg(
        F.max("cycles").alias("qa_cycles"),
        F.sum("deficiencies").alias("qa_deficiencies"),
        F.sum("clarifications").alias("qa_clarifications"),
        F.min(F.col("first_pass").cast("int")).cast("boolean").alias("qa_first_pass"),
        F.avg("mean_quality_score").alias("qa_mean_quality_score"),
        F.max("hours_to_approval").alias("qa_hours_to_approval"),
        F.min(F.when(F.col("first_deficiency").isNotNull(),
                     F.struct("first_submission", "first_deficiency")))["first_deficiency"].alias("qa_first_deficiency"),
    )
    fact = (
        hours.join(assignment_rollup(assignments), "exam_request_id", "left")
        .join(appointment_rollup(appointments), "exam_request_id", "left")
        .join(qa_req, "exam_request_id", "left")
    )
    open_ = F.col("request_closed_date").isNull()
    days_left = F.col("sla_days_allowed") - F.datediff(as_date(as_of), F.col("request_received_date"))
    fact = fact.withColumns({
        "sla_days_remaining": F.when(open_, days_left).cast("int"),
        "sla_status": first_match([
            (~open_ & F.col("sla_met"), "MET"),
            (~open_ & ~F.col("sla_met"), "BREACHED"),
            (open_ & (days_left < 0), "BREACHED"),
            (open_ & (days_left <= 0.2 * F.col("sla_days_allowed")), "AT_RISK"),
            (open_ & days_left.isNotNull(), "ON_TRACK"),
        ]),
        "internal_hours": sum((F.coalesce(F.col(c), F.lit(0)) for c in
                               ("validation_hours", "queue_wait_hours", "qa_review_hours")), F.lit(0)),
        "external_hours": F.coalesce(F.col("appointment_wait_hours"), F.lit(0)),
    })
    total = sum((F.coalesce(F.col(col), F.lit(0)) for _, col, _, _, _ in STAGES), F.lit(0))
    fact = fact.withColumns({
        "internal_pct": ratio(F.col("internal_hours") * 100, total),
        "external_pct": ratio(F.col("external_hours") * 100, total),
    })
    return root_cause(peer_benchmark(fact.join(facility_load(state, assignments), "facility_code", "left")))


def facility_load(state: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per facility: examiner capacity used on its latest day, whether that is too much, and its open requests."""
    used = daily_utilization(assignments).where("is_latest").select(
        "facility_code", F.col("utilization_pct").alias("facility_utilization_pct"), F.col("is_constrained").alias("facility_constrained"))
    backlog = state.where("facility_code IS NOT NULL").groupBy("facility_code").agg(
        F.count(F.when(F.col("request_closed_date").isNull(), 1)).alias("facility_backlog"))
    return backlog.join(used, "facility_code", "left")


def build_bottleneck_fact(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The per-request bottleneck fact from requests, assignments, appointments and QA."""
    ex = Extracts(spark, folder)
    state = load_request_state(spark, folder, as_of)
    qa = qa_rollup(distinct_qa_events(ex.qa_event_extracts))
    return bottleneck_fact(state, ex.assignment_events, ex.appointment_extracts, qa,
                           evaluation_requests(ex.evaluation_extracts), as_of)

