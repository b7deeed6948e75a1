"""Checks must fail on what they look for: rules, survivorship, conflicts, windows and quartiles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from examflow.operators.stats import quartiles
from examflow.plans import quality, warehouse
from examflow.sources.tables import read_table

GOOD_DAY = dt.datetime(2026, 1, 14, 5)


VETERAN = {"veteran_ssn": "900000001", "first_name": "Ann", "last_name": "Lee", "disability_rating": 10, "email": "ann@example.org",
           "service_branch": "Navy", "state": "TX"}
REQUEST = {"exam_request_id": "q", "veteran_ssn": "900000001", "facility_code": "F", "request_received_date": dt.date(2026, 1, 2), "request_status": "ASSIGNED"}
EVALUATOR = {"evaluator_npi": "1000000001", "last_name": "Ray"}


def statuses(spark, folder):
    return {r.rule_code: r.status for r in quality.run_quality_rules(spark, folder).collect()}


def test_evaluations_answer_requests_of_their_type(spark):
    state = spark.createDataFrame([("q", "9-1", "INITIAL", dt.date(2025, 1, 1), dt.date(2025, 1, 31))],
                                  "exam_request_id string, veteran_ssn string, request_type string, appointment_scheduled_date date, exam_completed_date date")
    rows = [("a", "91", "INITIAL_EXAM", 2, 30, 10), ("a", "91", "INITIAL_EXAM", 2, 15, 5), ("b", "91", "REVIEW_EXAM", 3, 1, 1),
            ("c", "92", "INITIAL_EXAM", 3, 1, 1), ("d", "91", "INITIAL_EXAM", 40, 1, 1)]
    evaluations = spark.createDataFrame([(i, s, t, dt.date(2025, 1, 1) + dt.timedelta(days=d), m, c) for i, s, t, d, m, c in rows],
                                        "evaluation_id string, veteran_ssn string, evaluation_type string, evaluation_date date, "
                                        "evaluation_duration_minutes long, evaluation_cost_amount long")
    (found,) = warehouse.evaluations_in_window(state, evaluations).collect()
    assert (found.evaluations, found.evaluated_conditions, found.total_minutes, found.total_cost) == (1, 2, 45, 15)


@pytest.mark.parametrize("n", [1, 3, 4, 10, 23])
def test_quartiles_are_those_of_ntile(spark, n):
    from pyspark.sql import Window
    rows = spark.range(n).select((F.col("id") * 7 % n).alias("v"), "id")
    found = quartiles(rows, ["v", "id"], "q").withColumn("want", F.ntile(4).over(Window.orderBy("v", "id"))).collect()
    assert len(found) == n and all(r.q == r.want for r in found)
