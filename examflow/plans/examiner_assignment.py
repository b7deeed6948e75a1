"""Assign waiting exam requests to examiners with free capacity, urgent ones first."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.changes import global_sequence
from examflow.operators.merge import add_once, set_aside
from examflow.plans.requests import AS_OF, load_request_state
from examflow.plans.staging import staged_evaluators
from examflow.session import scratch_path
from examflow.sources.tables import Extracts


def numbered_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number each group's rows from 1 in ``order``, spread over tasks however large a group is."""
    rows = set_aside(global_sequence(rows, [group, *order], "at"), "numbered")
    starts = rows.groupBy(F.col(group).alias("of")).agg(F.min("at").alias("first"))
    return rows.join(starts, F.col(group).eqNullSafe(F.col("of"))).withColumn(name, F.col("at") - F.col("first") + 1).drop("of", "first", "at")


def waiting_requests(state: DataFrame) -> DataFrame:
    """Requests confirmed as eligible, not assigned, closed or cancelled, with their place in their specialty's queue."""
    waiting = state.where("eligibility_confirmed_date IS NOT NULL AND assignment_date IS NULL AND request_closed_date IS NULL"
                          " AND NOT request_status <=> 'CANCELLED'")
    urgency = F.when(F.col("request_priority") == "URGENT", 0).when(F.col("request_priority") == "PRIORITY", 1).when(
        F.col("request_priority") == "ROUTINE", 2).otherwise(3)
    queue = waiting.select("exam_request_id", F.col("required_specialty").alias("specialty"), urgency.alias("urgency"),
                           F.coalesce("request_received_date", F.lit("9999-12-31").cast("date")).alias("received"))
    return numbered_within(queue, "specialty", ["urgency", "received", "exam_request_id"], "queue_position")


def free_slots(evaluators: DataFrame, assignments: DataFrame) -> DataFrame:
    """Examiners who may take requests, with their free slots as of their latest assignment event."""
    latest = assignments.groupBy(F.trim("evaluator_npi").alias("evaluator_npi")).agg(
        F.max(F.struct("event_timestamp", "assignment_event_id", "examiner_available_capacity"))["examiner_available_capacity"].alias("slots"))
    able = evaluators.where("active_flag AND va_certified_flag AND license_expired = false AND specialty_code IS NOT NULL")
    return able.join(latest, "evaluator_npi").where("slots > 0").select("evaluator_npi", F.col("specialty_code").alias("specialty"), "slots")


def assign(queue: DataFrame, free: DataFrame) -> DataFrame:
    """Give each specialty's first requests a slot each, always of an examiner with the most slots left.

    Each free slot is a row that knows how many slots its examiner has before giving it.
    Taken from the highest number down, the slots level out the examiners' remaining
    capacity, and the n-th slot goes to the n-th request of the queue: one join, no loop.
    """
    waiting = queue.groupBy("specialty").agg(F.count("*").alias("waiting"))
    # Nobody can give more slots than there are requests.
    spread = free.join(waiting, "specialty").select(
        "specialty", "evaluator_npi", F.explode(F.sequence(F.greatest(F.col("slots") - F.col("waiting") + 1, F.lit(1)), "slots")).alias("left"))
    slots = numbered_within(spread.withColumn("taken_last", -F.col("left")), "specialty", ["taken_last", "evaluator_npi"], "queue_position")
    taken = queue.join(slots.select("specialty", "queue_position", "evaluator_npi"), ["specialty", "queue_position"], "left")
    return taken.select("exam_request_id", "specialty", "queue_position", F.col("evaluator_npi").isNotNull().alias("is_assigned"), "evaluator_npi")


def assign_examiners(spark: SparkSession, folder: str, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """Assign every waiting request that a free slot is there for; new assignments are stored once."""
    ex = Extracts(spark, folder)
    queue = set_aside(waiting_requests(load_request_state(spark, folder, as_of)), "queue")
    free = free_slots(staged_evaluators(ex.evaluator_extracts, ex.code_mappings, as_of), ex.assignment_events)
    found = set_aside(assign(queue, free), "assigned")
    add_once(spark, target or scratch_path(spark, f"assignments-{uuid4().hex}"), found.where("is_assigned").drop("is_assigned"), ["exam_request_id"])
    return found
