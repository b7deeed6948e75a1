"""Exam requests that need somebody's attention: stuck ones, and ones that ask for the same twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.cleanse import clean_ssn, upper_trim
from examflow.functions.dates import as_date, days_between
from examflow.operators.chains import linked_groups
from examflow.operators.merge import set_aside
from examflow.plans.appointments import newest_first
from examflow.plans.requests import AS_OF, request_state
from examflow.plans.staging import staged_evaluations
from examflow.sources.tables import Extracts

LONGEST_PENDING_DAYS = 14
MOST_REFUSALS = 3
MOST_FAILED_REVIEWS = 2


def exceptions(state: DataFrame, requests: DataFrame, assignments: DataFrame, evaluations: DataFrame, qa_events: DataFrame, as_of) -> DataFrame:
    """One row per open request and reason to escalate it, with its measure: days, examiners or failed reviews."""
    is_open = F.col("request_closed_date").isNull() & ~F.coalesce(F.col("request_status").isin("CLOSED", "CANCELLED"), F.lit(False))
    live = state.where(is_open).select("exam_request_id", "request_received_date", "eligibility_confirmed_date")

    pending = requests.groupBy("exam_request_id").agg(F.min(newest_first("eligibility_status"))["eligibility_status"].alias("eligibility"))
    waited = days_between("request_received_date", as_date(as_of))
    incomplete = live.where("eligibility_confirmed_date IS NULL").join(pending.where(upper_trim("eligibility") == "PENDING"), "exam_request_id").select(
        "exam_request_id", F.lit("INCOMPLETE_REQUEST").alias("exception_type"), waited.cast("long").alias("measure")).where(
        F.col("measure") > LONGEST_PENDING_DAYS)

    refused = assignments.where(upper_trim("event_type") == "REJECTED").groupBy("exam_request_id").agg(
        F.count_distinct(F.trim("evaluator_npi")).alias("measure")).where(F.col("measure") >= MOST_REFUSALS)

    outcome = upper_trim("review_outcome")
    reviews = qa_events.groupBy("evaluation_id").agg(
        F.count_distinct(F.when(outcome == "DEFICIENCY_FOUND", F.col("qa_event_id"))).alias("failed"), F.count(F.when(outcome == "APPROVED", 1)).alias("approved"))
    rejected = evaluations.select("exam_request_id", "evaluation_id").distinct().join(
        reviews.where((F.col("failed") >= MOST_FAILED_REVIEWS) & (F.col("approved") == 0)), "evaluation_id").groupBy("exam_request_id").agg(
        F.max("failed").alias("measure"))

    def of_open(found: DataFrame, kind: str) -> DataFrame:
        return found.join(live, "exam_request_id", "left_semi").select("exam_request_id", F.lit(kind).alias("exception_type"), "measure")

    return incomplete.unionByName(of_open(refused, "ASSIGNMENT_REJECTED")).unionByName(of_open(rejected, "REPORT_REJECTED"))


def escalate_exceptions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Open requests that are stuck: information missing too long, examiners refusing, or reports failing review."""
    ex = Extracts(spark, folder)
    return exceptions(request_state(ex.exam_request_extracts, ex.code_mappings, as_of), ex.exam_request_extracts, ex.assignment_events,
                      staged_evaluations(ex.evaluation_extracts), ex.qa_event_extracts, as_of)


def _newest_filled(column: str) -> Column:
    return F.min(F.when(F.length(F.trim(column)) > 0, newest_first(column)))[column].alias(column)


def requested_examinations(state: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request that isn't cancelled: the veteran, the distinct conditions, and when it was open."""
    asked = requests.groupBy("exam_request_id").agg(_newest_filled("veteran_ssn"), _newest_filled("requested_conditions"))
    items = F.transform(F.split("requested_conditions", ","), lambda c: F.upper(F.trim(c)))
    live = state.where("NOT request_status <=> 'CANCELLED'").select("exam_request_id", "request_received_date", "request_closed_date")
    return live.join(asked, "exam_request_id").select(
        "exam_request_id", clean_ssn("veteran_ssn").alias("ssn"), F.array_distinct(F.filter(items, lambda c: F.length(c) > 0)).alias("conditions"),
        F.col("request_received_date").alias("received"), F.coalesce("request_closed_date", F.lit("9999-12-31").cast("date")).alias("closed")).where(
        "ssn IS NOT NULL AND size(conditions) > 0")


def duplicate_links(asked: DataFrame) -> DataFrame:
    """Link requests of one veteran that share a condition and were open at the same time.

    In order of time, each request is linked to the one before it that stays open longest;
    through it, it reaches every other that it overlaps with, so pairs need not be listed. A
    request closed before it was received, which does occur, overlaps with those open on
    both days.
    """
    each = asked.where("received IS NOT NULL").select("exam_request_id", "ssn", "received", "closed", F.explode("conditions").alias("condition"))
    regular = F.col("closed") >= F.col("received")
    before = Window.partitionBy("ssn", "condition").orderBy(F.least("received", "closed"), F.when(regular, 0).otherwise(1), "exam_request_id").rowsBetween(
        Window.unboundedPreceding, -1)
    longest = F.max(F.when(regular, F.struct("closed", "exam_request_id"))).over(before)
    return each.withColumn("other", longest).where("other.closed >= received").select("exam_request_id", F.col("other.exam_request_id").alias("other"))


def consolidate_duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that ask for the same examination more than once, each with the one of its group to keep."""
    ex = Extracts(spark, folder)
    asked = set_aside(requested_examinations(request_state(ex.exam_request_extracts, ex.code_mappings), ex.exam_request_extracts), "asked")
    members = set_aside(linked_groups(duplicate_links(asked), "exam_request_id", "other").withColumnRenamed("node", "exam_request_id").join(
        asked, "exam_request_id"), "duplicates")
    groups = members.groupBy("root").agg(F.min(F.struct("received", "exam_request_id"))["exam_request_id"].alias("kept_request_id"), F.count("*").alias("group_size"))
    conditions = members.select("root", F.explode("conditions").alias("c")).groupBy("root").agg(F.array_join(F.array_sort(F.collect_set("c")), ", ").alias("all_conditions"))
    return members.join(groups, "root").join(conditions, "root").select(
        "exam_request_id", "kept_request_id", (F.col("exam_request_id") == F.col("kept_request_id")).alias("is_kept"), "group_size", "all_conditions")
