from datetime import datetime
from decimal import Decimal

from examflow.plans import histories as H


def test_checks(spark):
    rows = [(1, "a", "UNIT", "HIGH", "BLOCK", "PASS", "2026-01-01 00:00:00", 1.0), (2, "a", "UNIT", "HIGH", "BLOCK", "FAIL", "2026-01-02 00:00:00", None),
            (3, "a", "UNIT", "HIGH", "LOG", "ERROR", "2026-01-02 00:00:00", 3.0), (4, "b", "UNIT", "LOW", "WARN", "PASS", "2025-12-16 00:00:00", None),
            (5, "b", "UNIT", "LOW", "WARN", "FAIL", "2026-02-01 00:00:00", None), (6, "c", "E2E", "LOW", "BLOCK", "FAIL", "2025-01-01 00:00:00", None)]
    results = spark.createDataFrame(rows, "result_id long, test_name string, test_category string, test_severity string, failure_action string,"
                                    " test_status string, t string, execution_duration_seconds double").selectExpr("*", "cast(t as timestamp_ntz) execution_timestamp")
    got = {r.test_name: (r.test_status, r.blocks_load, r.category_pass_rate_pct) for r in H.latest_checks(results).collect()}
    assert got == {"a": ("ERROR", False, 50.0), "b": ("PASS", False, 50.0), "c": ("FAIL", True, 0.0)}
    got = {r.test_name: tuple(r)[1:6] + (r.mean_duration_seconds,) for r in H.check_stability(results).collect()}
    assert got == {"a": (3, 1, 1, 1, 100 / 3, 2.0), "b": (1, 1, 0, 0, 100.0, None)}


def test_refreshes(spark):
    rows = [(1, "a", "15 minutes", "ACTIVE", "2026-01-14 23:40:00", "2026-01-14 23:45:00.900"), (2, "a", "15 minutes", "FAILED", "2026-01-14 23:50:00", None),
            (3, "b", "DOWNSTREAM", "ACTIVE", "2026-01-14 22:00:00", "2026-01-14 22:59:59"), (4, "c", "2 hours", None, "2026-01-14 22:00:00", None)]
    log = spark.createDataFrame(rows, "refresh_id long, table_name string, target_lag string, scheduling_state string, s string, d string").selectExpr(
        "*", "cast(s as timestamp_ntz) refresh_start_time", "cast(d as timestamp_ntz) data_timestamp")
    got = {r.table_name: tuple(r)[2:] for r in H.refresh_health(log).collect()}
    assert got == {"a": ("UNHEALTHY", 900, "FRESH"), "b": ("HEALTHY", 3601, "STALE"), "c": ("UNKNOWN", None, "STALE")}


def test_score_changes(spark):
    rows = [(1, "t", 1, "95.00", 3), (2, "t", 2, "60.00", 9), (3, "t", 2, "89.00", 5), (4, "t", 3, "79.00", 5), (5, "u", 1, "69.99", 1)]
    summaries = spark.createDataFrame(rows, "summary_id long, table_name string, d int, s string, poor_records long").selectExpr(
        "*", "make_timestamp_ntz(2025, 1, d, 0, 0, 0) last_refresh_timestamp", "cast(s as decimal(5,2)) avg_dq_score")
    got = [(r.table_name, r.last_refresh_timestamp, r.dq_score_change, r.poor_records_change, r.dq_status)
           for r in H.score_changes(summaries).orderBy("table_name", "last_refresh_timestamp").collect()]
    day = lambda d: datetime(2025, 1, d)
    assert got == [("t", day(1), None, None, "GOOD"), ("t", day(2), Decimal("-6.00"), 2, "DECLINING"),
                   ("t", day(3), Decimal("-10.00"), 0, "WARNING"), ("u", day(1), None, None, "CRITICAL")]


def test_utilization(spark):
    rows = [(1, "f", "e1", "2025-01-01 08:00:00", 5, 5), (2, "f", "e1", "2025-01-01 08:00:00", 19, 1), (3, "f", "e2", "2025-01-01 09:00:00", 0, 0),
            (4, "f", "e1", "2025-01-02 08:00:00", 0, 0), (5, "f", "e1", "2025-01-03 08:00:00", None, 4)]
    events = spark.createDataFrame(rows, "assignment_event_id long, facility_code string, evaluator_npi string, t string,"
                                   " examiner_current_workload long, examiner_available_capacity long").selectExpr("*", "cast(t as timestamp_ntz) event_timestamp")
    got = [tuple(r)[2:] for r in H.daily_utilization(events).orderBy("utilization_date").collect()]
    assert got == [(2, 19, 1, 95.0, True, False), (1, 0, 0, None, False, True)]
