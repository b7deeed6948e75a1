"""Decide which examiners can be paid for their evaluations, and record each payment once."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import first_match
from examflow.operators.merge import add_once, set_aside
from examflow.plans.staging import staged_evaluations
from examflow.session import scratch_path
from examflow.sources.tables import Extracts

KEYS = ["evaluation_id", "evaluator_npi"]


def payment_decisions(evaluations: DataFrame, qa_events: DataFrame, evaluators: DataFrame) -> DataFrame:
    """One row per evaluation and examiner: the amount, and what holds the payment up, if anything.

    The amount adds up the evaluation's conditions, each at its newest cost, so re-sent rows
    never raise it.
    """
    owed = staged_evaluations(evaluations).groupBy("evaluation_id", F.trim("evaluator_npi").alias("evaluator_npi")).agg(
        F.sum("evaluation_cost_amount").cast("decimal(18,2)").alias("amount"))
    delivered = evaluations.groupBy("evaluation_id").agg(F.max("report_delivered_to_va_date").alias("delivered_date"))
    approved = qa_events.where("review_outcome = 'APPROVED'").select("evaluation_id", F.lit(True).alias("approved")).distinct()
    licences = evaluators.groupBy(F.trim("evaluator_npi").alias("evaluator_npi")).agg(F.max("license_expiration_date").alias("licensed_until"))
    joined = owed.join(delivered, "evaluation_id", "left").join(approved, "evaluation_id", "left").join(licences, "evaluator_npi", "left")
    hold = first_match([
        (F.col("approved").isNull(), "NOT_APPROVED"),
        (F.col("delivered_date").isNull(), "NOT_DELIVERED"),
        (F.col("licensed_until").isNull() | (F.col("licensed_until") < F.col("delivered_date")), "CREDENTIALS_EXPIRED"),
    ])
    return joined.select(*KEYS, "amount", "delivered_date", F.when(hold.isNull(), "AUTHORIZED").otherwise("HELD").alias("payment_status"),
                         hold.alias("hold_reason"))


def authorize_payments(spark: SparkSession, ledger: str, decisions: DataFrame) -> DataFrame:
    """Enter authorised payments that are not in the ledger yet, and return those.

    A payment stays as first entered, even if its amount would be another one now.
    """
    due = decisions.where("payment_status = 'AUTHORIZED'").select(*KEYS, "amount", "delivered_date")
    return add_once(spark, ledger, due, KEYS)


def authorize_examiner_payments(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Payment decision for every evaluation; what is authorised goes to the ledger, once."""
    ex = Extracts(spark, folder)
    decisions = set_aside(payment_decisions(ex.evaluation_extracts, ex.qa_event_extracts, ex.evaluator_extracts), "payments")
    authorize_payments(spark, ledger or scratch_path(spark, f"payments-{uuid4().hex}"), decisions)
    return decisions
