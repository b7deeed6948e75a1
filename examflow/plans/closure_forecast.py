"""Predict when open exam requests will close, from how long closed ones took."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.dates import as_date
from examflow.operators.merge import set_aside
from examflow.plans.requests import MILESTONES, request_state
from examflow.sources.tables import Extracts

LONGEST_DAYS = 730
STEPS = tuple(m for m in MILESTONES if m != "request_closed_date")


def remaining_days(closed: DataFrame) -> DataFrame:
    """For each milestone and number of days waited since: the median of the days until closure, from that milestone on.

    Learnt from closed requests that had waited at least as long. The table has a row per
    milestone and day, whatever the number of requests.
    """
    passed = F.explode(F.array(*(F.struct(F.lit(i).alias("step"), F.col(m).alias("since")) for i, m in enumerate(STEPS))))
    took = closed.select("request_closed_date", passed.alias("p")).select(
        "p.step", F.least(F.datediff("request_closed_date", "p.since"), F.lit(LONGEST_DAYS)).alias("took")).where("took >= 0")
    counts = took.groupBy("step", "took").agg(F.count("*").alias("requests"))
    up_to = Window.partitionBy("step").orderBy("took")
    ranked = set_aside(counts.withColumn("upto", F.sum("requests").over(up_to)), "durations")
    totals = ranked.groupBy("step").agg(F.max("upto").alias("total"), F.max("took").alias("longest"))
    waited = totals.select("step", "total", F.explode(F.sequence(F.lit(0), "longest")).alias("waited"))
    # Requests that had closed by then no longer count.
    gone = waited.join(ranked.select(F.col("step").alias("s"), F.col("took").alias("t"), F.col("requests").alias("r")),
                       (F.col("step") == F.col("s")) & (F.col("t") <= F.col("waited")), "left").groupBy("step", "waited", "total").agg(
        F.coalesce(F.sum("r"), F.lit(0)).alias("gone"))
    middle = (F.col("gone") + F.col("total")) / 2
    return gone.join(ranked, "step").where(F.col("upto") >= middle).where(F.col("took") > F.col("waited")).groupBy("step", "waited").agg(
        F.min("took").alias("takes"))


def predict_closures(known: DataFrame, as_of) -> DataFrame:
    """Expected closing date of each open request in a state of requests as known at ``as_of``."""
    live = known.where("NOT request_status <=> 'CANCELLED'")
    day = as_date(as_of)
    learnt = remaining_days(live.where("request_closed_date IS NOT NULL"))
    step = F.coalesce(*(F.when(F.col(m).isNotNull() & (F.col(m) <= day), F.struct(F.lit(i).alias("step"), F.col(m).alias("since")))
                        for i, m in reversed(list(enumerate(STEPS)))))
    waiting = live.where("request_closed_date IS NULL").select("exam_request_id", step.alias("at")).select(
        "exam_request_id", "at.step", "at.since", F.datediff(day, "at.since").alias("waited"))
    found = waiting.join(learnt, ["step", "waited"], "left")
    # Nobody is known to have waited longer: it is due.
    expected = F.date_add("since", F.col("takes"))
    return found.select("exam_request_id", F.greatest(F.coalesce(expected, day), F.date_add(day, 1)).alias("predicted_close_date"))


def predict_request_closure(spark: SparkSession, folder: str, as_of="2025-09-30") -> DataFrame:
    """When each request that was open at ``as_of`` will close, learnt only from what was known by then."""
    ex = Extracts(spark, folder)
    known = ex.exam_request_extracts.where(F.to_date("extraction_timestamp") <= as_date(as_of))
    return predict_closures(set_aside(request_state(known, ex.code_mappings, as_of), "known-requests"), as_of)
