"""Current state of exam requests and the hours spent in each processing stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import count_list_items, upper_trim
from examflow.functions.dates import as_date, days_between
from examflow.operators.joins import map_codes
from examflow.operators.latest import latest_non_null, latest_struct, source_rank
from examflow.sources.tables import Extracts

AS_OF = "2026-01-15"

MILESTONES = (
    "request_received_date",
    "eligibility_confirmed_date",
    "assignment_date",
    "appointment_scheduled_date",
    "scheduled_exam_date",
    "exam_completed_date",
    "request_closed_date",
)

# Columns carried from the newest extract row of a request.
LATEST_COLUMNS = (
    "source_system",
    "request_status",
    "request_priority",
    "request_type",
    "required_specialty",
    "facility_code",
    "sla_days_allowed",
    "requires_specialist_flag",
    "requested_conditions",
)

CLOSED_STATUSES = ("CLOSED", "CANCELLED", "EXAM_COMPLETED")


def row_order() -> list:
    """Newest extract first; on equal time OMS wins; then a stable id."""
    return [F.col("extraction_timestamp"), source_rank("OMS"), F.col("source_record_id")]


def request_state(requests: DataFrame, mappings: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per exam request with its current state.

    Status, priority, type, specialty and facility come from the newest row;
    each milestone is the newest non-NULL value, so a late row never erases it.
    One partial-aggregating ``groupBy``: no window, no skew exposure.
    """
    order = row_order()
    agg = requests.groupBy("exam_request_id").agg(
        latest_struct(LATEST_COLUMNS, order, "__last"),
        *[latest_non_null(m, order, m) for m in MILESTONES],
        latest_non_null("veteran_ssn", order, "veteran_ssn"),
        latest_non_null("assigned_evaluator_npi", order, "assigned_evaluator_npi"),
        latest_non_null("va_request_number", order, "va_request_number"),
    )
    flat = agg.select(
        "exam_request_id",
        *[F.col(f"__last.{c}").alias(f"__{c}" if c in ("request_type", "required_specialty") else c) for c in LATEST_COLUMNS],
        *MILESTONES,
        "veteran_ssn",
        "assigned_evaluator_npi",
        "va_request_number",
    )
    flat = map_codes(flat, mappings, "REQUEST_TYPE", "__request_type", "request_type")
    flat = map_codes(flat, mappings, "SPECIALTY", "__required_specialty", "required_specialty")
    received, closed = F.col("request_received_date"), F.col("request_closed_date")
    cycle = days_between(received, F.coalesce(closed, as_date(as_of)))
    is_closed = closed.isNotNull() & F.col("sla_days_allowed").isNotNull()
    priority = upper_trim("request_priority")
    specialist = F.coalesce(F.col("requires_specialist_flag"), F.lit(False))
    conditions = count_list_items("requested_conditions")
    return flat.select(
        "exam_request_id",
        upper_trim("request_status").alias("request_status"),
        priority.alias("request_priority"),
        "request_type",
        "required_specialty",
        "facility_code",
        "veteran_ssn",
        "request_received_date",
        "eligibility_confirmed_date",
        "assignment_date",
        "appointment_scheduled_date",
        "scheduled_exam_date",
        "exam_completed_date",
        "request_closed_date",
        conditions.alias("condition_count"),
        (conditions > 3).alias("is_complex"),
        F.when((priority == "URGENT") & specialist, "CRITICAL")
        .when((priority == "URGENT") | specialist, "HIGH")
        .otherwise("STANDARD")
        .alias("urgency"),
        days_between(received, "assignment_date").alias("days_to_assignment"),
        days_between(received, "appointment_scheduled_date").alias("days_to_scheduling"),
        cycle.alias("cycle_days"),
        "sla_days_allowed",
        F.when(is_closed, cycle <= F.col("sla_days_allowed")).alias("sla_met"),
        F.when(is_closed, (cycle - F.col("sla_days_allowed")).cast("int")).alias("sla_variance_days"),
        "assigned_evaluator_npi",
        "va_request_number",
        "requires_specialist_flag",
        F.col("source_system").alias("latest_source_system"),
    )


STATE_COLUMNS = (
    "exam_request_id", "request_status", "request_priority", "request_type", "required_specialty",
    "facility_code", "veteran_ssn", "request_received_date", "assignment_date",
    "appointment_scheduled_date", "exam_completed_date", "request_closed_date", "condition_count",
    "is_complex", "urgency", "days_to_assignment", "days_to_scheduling", "cycle_days",
    "sla_days_allowed", "sla_met", "sla_variance_days",
)


def load_request_state(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    ex = Extracts(spark, folder)
    return request_state(ex.exam_request_extracts, ex.code_mappings, as_of)


def stage_exam_requests(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Current state of every exam request: milestones, lags, cycle time, urgency,
    complexity and SLA outcome."""
    return load_request_state(spark, folder, as_of).select(*STATE_COLUMNS)


# Stage name, start milestone, end milestone, flag threshold in hours.
STAGES = (
    ("VALIDATION", "validation_hours", "request_received_date", "eligibility_confirmed_date", 48),
    ("QUEUE_WAIT", "queue_wait_hours", "eligibility_confirmed_date", "assignment_date", 72),
    ("SCHEDULING", "scheduling_hours", "assignment_date", "appointment_scheduled_date", 48),
    ("APPOINTMENT_WAIT", "appointment_wait_hours", "appointment_scheduled_date", "scheduled_exam_date", 168),
    ("QA_REVIEW", "qa_review_hours", "exam_completed_date", "request_closed_date", 72),
)
STAGE_COLUMN = {name: col for name, col, _, _, _ in STAGES}
STAGE_THRESHOLD = {name: t for name, _, _, _, t in STAGES}
# Order that decides ties for the longest stage.
TIE_ORDER = ("QUEUE_WAIT", "QA_REVIEW", "SCHEDULING", "APPOINTMENT_WAIT", "VALIDATION")
INTERNAL_STAGES = ("QUEUE_WAIT", "QA_REVIEW", "VALIDATION")
EXTERNAL_STAGES = ("APPOINTMENT_WAIT",)


def stage_durations(state: DataFrame) -> DataFrame:
    """Add hours per stage: day differences times 24, NULL when either date is NULL."""
    return state.withColumns(
        {col: (F.datediff(F.col(end), F.col(start)) * 24).cast("bigint") for _, col, start, end, _ in STAGES}
    )


def classify_bottleneck(df: DataFrame) -> DataFrame:
    """Add primary stage (longest, NULL as 0, ties by TIE_ORDER), its hours, bottleneck
    type (INTERNAL, EXTERNAL or MIXED) and the number of stages over their threshold."""
    z = {name: F.coalesce(F.col(STAGE_COLUMN[name]), F.lit(0)) for name in TIE_ORDER}
    longest = F.greatest(*z.values())
    primary = None
    for name in TIE_ORDER:
        primary = F.when(z[name] == longest, name) if primary is None else primary.when(z[name] == longest, name)
    internal = F.lit(False)
    for name in INTERNAL_STAGES:
        internal = internal | (z[name] == longest)
    external = F.lit(False)
    for name in EXTERNAL_STAGES:
        external = external | (z[name] == longest)
    flags = sum(
        (F.when(F.col(STAGE_COLUMN[name]) > t, 1).otherwise(0) for name, _, _, _, t in STAGES), F.lit(0)
    )
    return df.withColumns({
        "primary_stage": primary,
        "primary_hours": longest.cast("bigint"),
        "bottleneck_type": F.when(internal, "INTERNAL").when(external, "EXTERNAL").otherwise("MIXED"),
        "flag_count": flags.cast("int"),
    })


def stage_hours(state: DataFrame) -> DataFrame:
    return classify_bottleneck(stage_durations(state))


STAGE_HOURS_COLUMNS = (
    "exam_request_id", "validation_hours", "queue_wait_hours", "scheduling_hours",
    "appointment_wait_hours", "qa_review_hours", "primary_stage", "primary_hours",
    "bottleneck_type", "flag_count",
)


def request_stage_hours(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per exam request: hours in each stage, the primary bottleneck stage, its type and flags."""
    return stage_hours(load_request_state(spark, folder, as_of)).select(*STAGE_HOURS_COLUMNS)


def stages_long(hours: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot stage hours to (stage, hours) rows, NULL hours dropped."""
    pairs = ", ".join(f"'{name}', {col}" for name, col, _, _, _ in STAGES)
    return (
        hours.selectExpr(*extra, f"stack({len(STAGES)}, {pairs}) as (stage, hours)")
        .where(F.col("hours").isNotNull())
    )
