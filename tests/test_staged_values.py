"""Expected rows written by hand for NULL, blank and unmapped values, and for reruns of a batch."""

import pytest

from examflow.operators.stats import exact_percentiles
from examflow.plans.bottleneck import assignment_rollup, root_cause
from examflow.plans.bottleneck_reports import patterns


def test_percentiles_of_the_null_group(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), (None, 4), (None, 8), (None, 9)], "g string, v int")
    got = exact_percentiles(rows, ["g"], "v", {"median": 0.5}).collect()
    assert {r.g: r.median for r in got} == {"a": 2.0, None: 8.0}


def test_no_workload_is_not_overloaded(spark):
    events = spark.createDataFrame(
        [("r1", "ASSIGNED", None), ("r2", "ASSIGNED", 21)],
        "exam_request_id string, event_type string, examiner_current_workload long").selectExpr(
        "*", "1L assignment_event_id", "timestamp'2025-01-01' event_timestamp", "1.0 time_to_response_hours", "'e' evaluator_npi")
    assert {r.exam_request_id: r.overloaded for r in assignment_rollup(events).collect()} == {"r1": False, "r2": True}


def test_patterns_need_more_than_factors(spark):
    rows = spark.createDataFrame(
        [("calm", False, 1, 0, 0), ("factors", False, 2, 2, 1), ("rework", False, 3, 0, 0), ("all", True, 3, 3, 2)],
        "id string, overloaded boolean, qa_cycles int, reschedules int, reassignments int").selectExpr(
        "*", "10 queue_wait_hours", "10 appointment_wait_hours", "'QA' primary_stage", "1 cycle_days", "1 primary_hours")
    got = root_cause(rows)
    assert {r.id: r.contributing_factors for r in got.collect()} == {
        "calm": None, "factors": "QA_REWORK, RESCHEDULED", "rework": "QA_REWORK",
        "all": "HIGH_WORKLOAD, QA_REWORK, RESCHEDULED"}
    assert {r.pattern: r.requests for r in patterns(got).collect()} == {"NONE": 2, "REWORK": 1, "REASSIGNMENT": 1}
