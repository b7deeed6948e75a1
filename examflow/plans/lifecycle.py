"""Event lifecycles of appointments and QA reviews: reschedule chains, cancellations,
status funnel, first-pass outcomes, cycles, deficiencies and review durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import first_match, upper_trim
from examflow.operators.chains import walk_chains
from examflow.operators.joins import map_codes, with_scalars
from examflow.operators.latest import latest_non_null, latest_per_key, source_rank
from examflow.operators.stats import exact_percentiles, ratio, share_pct
from examflow.plans.bottleneck import distinct_qa_events, qa_rollup
from examflow.plans.staging import appointment_events, qa_events
from examflow.sources.tables import Extracts


def appointment_links(appointments: DataFrame) -> DataFrame:
    """One row per appointment with the appointment it replaces (newest non-NULL link)."""
    order = [F.col("extraction_timestamp"), F.col("source_record_id")]
    return appointments.groupBy("appointment_id").agg(
        latest_non_null("previous_appointment_id", order, "previous_appointment_id"),
        F.max(F.struct(*order, F.col("exam_request_id").alias("v")))["v"].alias("exam_request_id"),
    )


def chains(appointments: DataFrame) -> DataFrame:
    links = appointment_links(appointments)
    walked = walk_chains(links, node="appointment_id", parent="previous_appointment_id")
    return walked.withColumnRenamed("root", "root_appointment_id")


def reschedule_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every appointment's chain root, depth and path over replacement links."""
    return chains(Extracts(spark, folder).appointment_extracts)


def reschedule_histogram(appointments: DataFrame) -> DataFrame:
    c = chains(appointments)
    per = c.join(appointment_links(appointments).select("appointment_id", "exam_request_id"), "appointment_id").where(
        F.col("exam_request_id").isNotNull()).groupBy("exam_request_id").agg(F.max("depth").alias("reschedules"))
    agg = per.groupBy("reschedules").agg(F.count(F.lit(1)).alias("requests"))
    return agg.select(F.col("reschedules").cast("int"), "requests", share_pct("requests").alias("share_pct"))


def reschedule_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many times requests were rescheduled, by full chain depth."""
    return reschedule_histogram(Extracts(spark, folder).appointment_extracts)


def cancellations(appointments: DataFrame, mappings: DataFrame) -> DataFrame:
    mapped = map_codes(appointments, mappings, "APPOINTMENT_STATUS", "appointment_status", "status").where(
        F.col("status") == "CANCELLED")
    latest = latest_per_key(mapped, ["appointment_id"], [F.col("extraction_timestamp"), F.col("source_record_id")],
                            ["appointment_date", "cancelled_date", "cancelled_by"])
    h = F.datediff("appointment_date", "cancelled_date") * 24
    band = F.when(h.isNull(), None).when(h >= 168, "7D_PLUS").when(h >= 72, "3_7D").when(h >= 24, "1_3D").when(
        h >= 2, "SAME_DAY").otherwise("LAST_MINUTE")
    return latest.groupBy(upper_trim("cancelled_by").alias("cancelled_by"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("appointments"))


def cancellation_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled appointments by notice band and by who cancelled."""
    ex = Extracts(spark, folder)
    return cancellations(ex.appointment_extracts, ex.code_mappings)


def funnel(events: DataFrame) -> DataFrame:
    total = events.agg(F.count_distinct("appointment_id").alias("__all"))
    per = events.where(F.col("event_status").isNotNull()).groupBy("event_status").agg(
        F.count_distinct("appointment_id").alias("appointments"))
    return with_scalars(per, total).select("event_status", "appointments",
                                       (F.col("appointments") * 100.0 / F.col("__all")).alias("share_pct"))


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct appointments reaching each standard status and their share of all appointments."""
    ex = Extracts(spark, folder)
    return funnel(appointment_events(ex.appointment_extracts, ex.code_mappings))


def first_pass_mix(qa: DataFrame) -> DataFrame:
    r = qa.where((F.col("event_type") == "REVIEW_COMPLETED") & (F.col("qa_cycle_number") == 1)
                 & F.col("review_outcome").isNotNull())
    agg = r.groupBy("review_outcome").agg(F.count(F.lit(1)).alias("reviews"))
    return agg.select("review_outcome", "reviews", share_pct("reviews").alias("share_pct"))


def first_pass_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome mix of first-cycle QA reviews."""
    return first_pass_mix(qa_events(Extracts(spark, folder).qa_event_extracts))


def _latest_evaluation_attrs(evaluations: DataFrame) -> DataFrame:
    order = [F.col("extraction_timestamp"), source_rank("OMS"), F.col("source_record_id")]
    return latest_per_key(evaluations, ["evaluation_id"], order, ["evaluation_type", "evaluator_npi"])


def cycles_by_type(qa: DataFrame, evaluations: DataFrame) -> DataFrame:
    m = qa_rollup(qa).where(F.col("first_delivery").isNotNull()).join(
        _latest_evaluation_attrs(evaluations), "evaluation_id", "left")
    agg = m.groupBy("evaluation_type").agg(
        F.count(F.lit(1)).alias("evaluations"), F.avg("cycles").cast("double").alias("mean_cycles"),
        F.min("cycles").alias("min_cycles"), F.max("cycles").alias("max_cycles"))
    med = exact_percentiles(m, ["evaluation_type"], "cycles", {"median_cycles": 0.5}).drop("measured")
    return agg.join(med, agg["evaluation_type"].eqNullSafe(med["evaluation_type"]), "left").select(
        agg["evaluation_type"], "evaluations", "mean_cycles", "min_cycles", "max_cycles", "median_cycles")


def qa_cycles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """QA cycles of delivered evaluations per evaluation type: mean, min, max, median."""
    ex = Extracts(spark, folder)
    return cycles_by_type(distinct_qa_events(ex.qa_event_extracts), ex.evaluation_extracts)


def deficiency_ranking(qa: DataFrame, k: int = 10) -> DataFrame:
    d = qa.where((F.col("review_outcome") == "DEFICIENCY_FOUND") & F.col("deficiency_category").isNotNull())
    agg = d.groupBy("deficiency_category", "deficiency_severity").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("evaluation_id").alias("evaluations"))
    return agg.select("*", share_pct("occurrences").alias("share_pct")).orderBy(
        F.col("occurrences").desc(), F.col("deficiency_category"), F.col("deficiency_severity").asc_nulls_first()).limit(k)


def top_deficiencies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent deficiency category and severity pairs."""
    return deficiency_ranking(distinct_qa_events(Extracts(spark, folder).qa_event_extracts))


def examiner_tiers(qa: DataFrame, evaluations: DataFrame, min_evaluations: int = 20, k: int = 20) -> DataFrame:
    m = qa_rollup(qa).join(_latest_evaluation_attrs(evaluations), "evaluation_id")
    agg = m.groupBy(F.trim("evaluator_npi").alias("evaluator_npi")).agg(
        F.count(F.lit(1)).alias("evaluations"),
        ratio(F.count(F.when(F.col("first_pass"), 1)), F.count(F.lit(1))).alias("first_pass_rate"),
        F.avg("mean_quality_score").cast("double").alias("mean_quality"),
    ).where(F.col("evaluations") >= min_evaluations)
    fp, q = F.col("first_pass_rate"), F.col("mean_quality")
    tier = first_match([((fp >= 0.80) & (q >= 90), "EXCELLENT"), ((fp >= 0.65) & (q >= 80), "GOOD"), (fp >= 0.50, "FAIR")],
                       "NEEDS_IMPROVEMENT")
    return agg.withColumn("tier", tier).orderBy(F.col("first_pass_rate").desc(), "evaluator_npi").limit(k)


def examiner_qa_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Examiners with 20+ reviewed evaluations tiered by first-pass rate and quality (top 20)."""
    ex = Extracts(spark, folder)
    return examiner_tiers(distinct_qa_events(ex.qa_event_extracts), ex.evaluation_extracts)


def duration_by_cycles(qa: DataFrame) -> DataFrame:
    m = qa_rollup(qa).where(F.col("first_delivery").isNotNull())
    days = (F.unix_micros(F.col("first_delivery").cast("timestamp")) - F.unix_micros(F.col("first_submission").cast("timestamp"))) / 8.64e10
    m = m.withColumn("days", days)
    counts = m.groupBy("cycles", "had_clarification").agg(F.count(F.lit(1)).alias("evaluations"))
    pct = exact_percentiles(m, ["cycles", "had_clarification"], "days", {"median_days": 0.5, "p90_days": 0.9}).drop(
        "measured")
    return counts.join(pct, ["cycles", "had_clarification"], "left")


def qa_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Days from first submission to delivery by cycles and clarification: median and p90."""
    return duration_by_cycles(distinct_qa_events(Extracts(spark, folder).qa_event_extracts))


def timeline(events: DataFrame, state: DataFrame) -> DataFrame:
    """Ordered history per appointment with the request's current status and the previous and
    next event dates (windows per appointment, a handful of events each)."""
    from pyspark.sql import Window

    w = Window.partitionBy("appointment_id").orderBy("event_sequence")
    return events.join(state.select("exam_request_id", F.col("request_status").alias("request_status")), "exam_request_id",
                       "left").select(
        "appointment_id", "event_sequence", "event_status", "event_date", "exam_request_id", "request_status",
        F.lag("event_date").over(w).alias("previous_event_date"), F.lead("event_date").over(w).alias("next_event_date"),
        F.datediff("event_date", F.lag("event_date").over(w)).alias("days_since_previous"))


def event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered status history of every appointment with its request's state."""
    from examflow.plans.requests import load_request_state

    ex = Extracts(spark, folder)
    return timeline(appointment_events(ex.appointment_extracts, ex.code_mappings), load_request_state(spark, folder))


def qa_timeline(events: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Every QA event in its evaluation's order, with its neighbours' times and whether the report was delivered."""
    from pyspark.sql import Window

    order = Window.partitionBy("evaluation_id").orderBy("event_timestamp", "qa_event_id")
    first = F.min("event_timestamp").over(Window.partitionBy("evaluation_id"))
    delivered = evaluations.groupBy("evaluation_id").agg(
        F.max(F.col("report_delivered_to_va_date").isNotNull()).alias("is_delivered"))
    return events.join(delivered, "evaluation_id", "left").select(
        "qa_event_id", "evaluation_id", F.row_number().over(order).alias("event_sequence"), "event_type", "qa_cycle_number",
        "review_outcome", "event_timestamp", F.lag("event_timestamp").over(order).alias("previous_event_timestamp"),
        F.lead("event_timestamp").over(order).alias("next_event_timestamp"),
        F.datediff(F.to_date("event_timestamp"), F.to_date(first)).alias("days_in_qa"), "is_delivered")


def evaluation_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Complete QA history of every evaluation in order."""
    ex = Extracts(spark, folder)
    return qa_timeline(distinct_qa_events(ex.qa_event_extracts), ex.evaluation_extracts)
