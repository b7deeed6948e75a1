"""Payments, matching without a key, examiner assignment, closure forecast and the monthly summary."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from examflow.operators.merge import read_stored
from examflow.operators.scd import batch_date
from examflow.plans import closure_forecast, examiner_assignment, facility_months, matching, payments
from examflow.plans.requests import load_request_state
from examflow.sources.tables import read_table


def test_a_second_run_authorises_nothing(spark, odd_dir, tmp_path):
    ledger = str(tmp_path / "ledger")
    decided = payments.authorize_examiner_payments(spark, odd_dir, ledger)
    entered = sorted(map(tuple, read_stored(spark, ledger).select("evaluation_id", "evaluator_npi", "amount").collect()))
    assert entered == sorted((r.evaluation_id, r.evaluator_npi, r.amount) for r in decided.collect() if r.payment_status == "AUTHORIZED")
    dearer = decided.withColumn("amount", F.col("amount") + 1)
    assert payments.authorize_payments(spark, ledger, dearer).count() == 0
    assert read_stored(spark, ledger).count() == len(entered) > 100


def test_matches_are_added_to_the_crosswalk_once(spark, odd_dir, tmp_path):
    crosswalk = str(tmp_path / "crosswalk")
    for _ in range(2):
        found = matching.match_unkeyed_veterans(spark, odd_dir, crosswalk).where("match_confidence IS NOT NULL").count()
        assert read_stored(spark, crosswalk).count() == found > 0


@pytest.mark.parametrize("seed", range(3))
def test_examiners_are_levelled(spark, seed):
    draw = random.Random(seed)
    queue = [(f"q{i}", s, n + 1) for s in ("A", "B", None) for n, i in enumerate(range(draw.randint(0, 60)))]
    queue = [(f"{s}{q}", s, n) for q, s, n in queue]
    free = [(f"e{i}", draw.choice("ABC"), draw.randint(1, 12)) for i in range(12)]
    found = examiner_assignment.assign(spark.createDataFrame(queue, "exam_request_id string, specialty string, queue_position long"),
                                       spark.createDataFrame(free, "evaluator_npi string, specialty string, slots long")).collect()
    assert sorted(r.exam_request_id for r in found) == sorted(q[0] for q in queue)
    given = Counter(r.evaluator_npi for r in found if r.is_assigned)
    slots = defaultdict(int)
    for npi, specialty, n in free:
        slots[specialty] += n
        assert given[npi] <= n
        colleagues = [m - given[other] for other, s, m in free if s == specialty]
        assert not given[npi] or n - given[npi] >= max(colleagues) - 1
    specialty = {npi: s for npi, s, _ in free}
    for r in found:
        assert r.is_assigned == (r.specialty is not None and r.queue_position <= slots[r.specialty])
        assert not r.is_assigned or specialty[r.evaluator_npi] == r.specialty


def test_queue_order(spark):
    day = dt.date(2025, 1, 1)
    state = [("late", "URGENT", "A", dt.date(2025, 2, 1)), ("b", "URGENT", "A", day), ("a", "URGENT", "A", day), ("r", "ROUTINE", "A", day),
             ("x", None, "A", day), ("p", "PRIORITY", "A", None), ("n", "ROUTINE", None, day)]
    rows = spark.createDataFrame([(*r, day, None, None, None) for r in state],
                                 "exam_request_id string, request_priority string, required_specialty string, request_received_date date, "
                                 "eligibility_confirmed_date date, assignment_date date, request_closed_date date, request_status string")
    found = {r.exam_request_id: r.queue_position for r in examiner_assignment.waiting_requests(rows).collect()}
    assert found == {"a": 1, "b": 2, "late": 3, "p": 4, "r": 5, "x": 6, "n": 1}


def test_forecast_beats_the_plain_guess(spark, data_root):
    folder, day = f"{data_root}/sf0.1", dt.date(2025, 9, 30)
    predicted = {r.exam_request_id: r.predicted_close_date for r in closure_forecast.predict_request_closure(spark, folder, day).collect()}
    assert min(predicted.values()) > day
    known = read_table(spark, folder, "exam_request_extracts").where(F.to_date("extraction_timestamp") <= str(day))
    from examflow.plans.requests import request_state
    closed = request_state(known, read_table(spark, folder, "code_mappings")).where("request_closed_date IS NOT NULL AND request_status <> 'CANCELLED'")
    usual = closed.agg(F.median(F.datediff("request_closed_date", "request_received_date"))).first()[0]
    errors, plain = [], []
    for r in load_request_state(spark, folder).where("request_closed_date > '2025-09-30' AND request_status <> 'CANCELLED'").collect():
        if r.exam_request_id in predicted:
            errors.append(abs((predicted[r.exam_request_id] - r.request_closed_date).days))
            guess = max(r.request_received_date + dt.timedelta(days=usual), day + dt.timedelta(days=1))
            plain.append(abs((guess - r.request_closed_date).days))
    assert len(errors) > 500
    assert sum(errors) <= 0.9 * sum(plain)


def test_batches_are_added_to_the_monthly_summary(spark, odd_dir, tmp_path):
    rows, target = read_table(spark, odd_dir, "evaluation_extracts"), str(tmp_path / "summary")
    content = lambda path: sorted(map(str, facility_months.facility_months(spark, path).withColumn("avg_completeness", F.round("avg_completeness", 9)).collect()))
    late = batch_date("batch_id") >= "2025-10-01"
    facility_months.add_batch(spark, target, rows.where(late))
    facility_months.add_batch(spark, target, rows.where(~late))
    facility_months.add_batch(spark, str(tmp_path / "at_once"), rows)
    assert content(target) == content(str(tmp_path / "at_once"))
    one = rows.where("evaluation_date >= '2025-03-01' AND evaluation_date < '2025-04-01'").orderBy(F.desc("extraction_timestamp")).limit(1)
    moved = one.withColumns({"extraction_timestamp": F.lit("2030-01-01").cast("timestamp_ntz"), "facility_code": F.lit("elsewhere")})
    touched = facility_months.add_batch(spark, target, moved)
    assert len(touched) == 1
    assert any("elsewhere" in r for r in content(target))
    changed = set(content(target)) ^ set(content(str(tmp_path / "at_once")))
    assert 2 <= len(changed) <= 3
    assert facility_months.add_batch(spark, target, rows.limit(0)) == []


def test_groups_of_links_take_few_rounds(spark):
    from examflow.operators.chains import linked_groups
    draw = random.Random(4)
    order = draw.sample(range(300), 300)
    links = list(zip(order[:200], order[1:200])) + [(order[200], order[201]), (order[201], order[200]), (order[202], order[202])]
    found = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    pair = min(order[200], order[201])
    assert found == {n: min(order[:200]) for n in order[:200]} | {order[200]: pair, order[201]: pair}
