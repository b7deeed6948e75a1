"""Warehouse loads: type-2 and hybrid dimensions replayed over extract batches,
accumulating and append-only facts, claim transitions, the daily facility
snapshot, and queries that read the dimensions.

A replay over many batches is one set-based plan that gives the same result
as applying the batches one by one (the one-batch merges are in
``examflow.operators``). Rows are reduced to one per (key, batch) before any
window, so a key's window is bounded by the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.cleanse import blank_to_null, clean_ssn, upper_trim
from examflow.functions.dates import as_date, business_days, days_between
from examflow.operators.joins import flag_known, point_in_time_join, with_scalars
from examflow.operators.latest import source_rank
from examflow.operators.scd import (
    batch_order,
    running_source_state,
    scd2_history,
    validate_scd2,
    versions_from_states,
)
from examflow.plans.requests import AS_OF, MILESTONES, load_request_state
from examflow.plans.staging import (
    EVALUATOR_FIELDS,
    FACILITY_FIELDS,
    VETERAN_FIELDS,
    golden_evaluators,
    golden_facilities,
    golden_veterans,
    match_facilities,
    staged_evaluations,
    staged_veterans,
)
from examflow.session import checkpoint_dir
from examflow.sources.tables import Extracts

VERSION_TIME_COLUMNS = ("effective_start", "effective_end", "is_current")


# ---------------------------------------------------------------- veteran dimension

def veteran_dimension(raw: DataFrame, by_extraction_time: bool = False) -> DataFrame:
    """Type-2 veteran versions over all batches: a version opens when the staged record hash
    of an SSN seen in a batch differs from its current version.

    With ``by_extraction_time`` every distinct extraction time is a batch of its own.
    """
    keyed = raw.withColumn("veteran_ssn", clean_ssn("veteran_ssn")).where(F.col("veteran_ssn").isNotNull())
    if by_extraction_time:
        keyed = keyed.withColumns({"step": F.col("extraction_timestamp"), "batch_ts": F.col("extraction_timestamp")})
        states = running_source_state(keyed, "veteran_ssn", VETERAN_FIELDS)
    else:
        states = running_source_state(keyed, "veteran_ssn", VETERAN_FIELDS, batch_order(raw))
    golden = golden_veterans(states, extra=("batch_ts", "step"))
    return versions_from_states(golden, ["veteran_ssn"], "step", "batch_ts", ["record_hash"])


VETERAN_DIM_COLUMNS = (
    "veteran_ssn", "version_number", "first_name", "last_name", "email", "phone", "disability_rating",
    "record_hash", *VERSION_TIME_COLUMNS,
)


# ---------------------------------------------------------------- evaluator dimension

EVALUATOR_TRACKED = (
    "first_name", "last_name", "specialty_code", "credentials", "license_number", "license_expiration_date",
    "va_certified_flag", "active_flag",
)


def evaluator_dimension(raw: DataFrame, mappings: DataFrame, as_of=AS_OF) -> DataFrame:
    keyed = raw.withColumn("evaluator_npi", blank_to_null("evaluator_npi")).where(F.col("evaluator_npi").isNotNull())
    states = running_source_state(keyed, "evaluator_npi", EVALUATOR_FIELDS, batch_order(raw))
    golden = golden_evaluators(states, mappings, as_of, extra=("batch_ts", "step"))
    return versions_from_states(golden, ["evaluator_npi"], "step", "batch_ts", list(EVALUATOR_TRACKED))


EVALUATOR_DIM_COLUMNS = (
    "evaluator_npi", "version_number", "specialty_code", "credentials", "license_number", "license_expiration_date",
    "va_certified_flag", "active_flag", *VERSION_TIME_COLUMNS,
)


# ---------------------------------------------------------------- facility dimension (hybrid)

def facility_states(raw: DataFrame) -> DataFrame:
    """Golden facilities after every batch, from the newest row of each record up to it.

    Each record's newest row is carried forward over the batches until it next
    changes, so the work is records x batches. The facility register is a small
    fixed-size table, which keeps this bounded.
    """
    steps = batch_order(raw)
    per = raw.join(steps.select("batch_id", "step"), "batch_id").groupBy(
        "source_system", "source_record_id", "step"
    ).agg(F.max(F.struct(F.col("extraction_timestamp").alias("__ts"), *[F.col(f) for f in FACILITY_FIELDS])).alias("r"))
    w = Window.partitionBy("source_system", "source_record_id").orderBy("step")
    per = per.withColumn("r", F.max("r").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "__next", F.lead("step").over(w)
    )
    per = per.select("source_system", "source_record_id", "step", "__next",
                     *[F.col(f"r.{f}").alias(f) for f in FACILITY_FIELDS])
    last_step = steps.agg(F.max("step").alias("__last"))
    records = with_scalars(per, last_step).select(
        "source_system", "source_record_id", *FACILITY_FIELDS,
        F.explode(F.sequence(F.col("step"), F.coalesce(F.col("__next") - 1, F.col("__last")))).alias("step"),
    )
    # The per-batch records feed several joins of the matching; materialise them once.
    checkpoint_dir(raw.sparkSession)
    records = records.withColumn("__name", upper_trim("facility_name")).checkpoint()
    golden = golden_facilities(match_facilities(records, group=("step",)))
    return golden.join(steps.select("step", "batch_ts"), "step")


FACILITY_TRACKED = ("__tracked_name", "facility_type", "state")
FACILITY_OVERWRITTEN = ("phone", "email", "operating_hours", "active_flag")


def facility_dimension(raw: DataFrame) -> DataFrame:
    """Hybrid facility dimension: name, type and state changes open versions; phone, email,
    hours and active flag are overwritten on the current version."""
    states = facility_states(raw).withColumn("__tracked_name", upper_trim("facility_name"))
    return versions_from_states(states, ["master_facility_id"], "step", "batch_ts", list(FACILITY_TRACKED),
                                last_value=list(FACILITY_OVERWRITTEN))


FACILITY_DIM_COLUMNS = (
    "master_facility_id", "version_number", "facility_name", "facility_type", "state", "active_flag",
    *VERSION_TIME_COLUMNS,
)


def load_dim_facilities_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Facility dimension with versioned identity and overwritten contact fields."""
    return facility_dimension(Extracts(spark, folder).facility_extracts).select(*FACILITY_DIM_COLUMNS)


# ---------------------------------------------------------------- exam request fact

REQUEST_FACT_OVERWRITTEN = ("request_status", "request_priority", "assigned_evaluator_npi", "sla_days_allowed")
REQUEST_FACT_FIRST = ("request_received_date", "va_request_number", "facility_code")


def request_fact(requests: DataFrame, veterans: DataFrame, evaluators: DataFrame, facilities: DataFrame) -> DataFrame:
    """Accumulating exam-request fact after all batches in order.

    Equivalent to merging the batches one at a time: per request and batch the
    newest row; across batches milestones keep the newest non-NULL value,
    so does the veteran; status, priority, evaluator and SLA the last batch's value (even NULL), and
    received date and request number the first. One ``groupBy`` per step.
    """
    steps = batch_order(requests)
    cols = [*REQUEST_FACT_OVERWRITTEN, *REQUEST_FACT_FIRST, "veteran_ssn", *[m for m in MILESTONES if m != "request_received_date"]]
    per_batch = requests.groupBy("exam_request_id", "batch_id").agg(
        F.max(F.struct(F.col("extraction_timestamp"), source_rank("OMS").alias("__rank"), F.col("source_record_id"),
                       *[F.col(c) for c in cols])).alias("r")
    ).join(steps.select("batch_id", "step"), "batch_id")
    agg = per_batch.groupBy("exam_request_id").agg(
        F.max(F.struct("step", "r")).alias("__last"),
        F.min(F.struct("step", "r")).alias("__first"),
        *[F.max(F.when(F.col(f"r.{m}").isNotNull(), F.struct(F.col("step"), F.col(f"r.{m}").alias("v"))))["v"].alias(m)
          for m in ("veteran_ssn", *MILESTONES) if m != "request_received_date"],
    )
    fact = agg.select(
        "exam_request_id",
        *[F.col(f"__last.r.{c}").alias(c) for c in REQUEST_FACT_OVERWRITTEN],
        *[F.col(f"__first.r.{c}").alias(c) for c in REQUEST_FACT_FIRST],
        "veteran_ssn",
        *[m for m in MILESTONES if m != "request_received_date"],
    ).withColumn("request_status", upper_trim("request_status"))
    fact = fact.withColumns({
        "days_to_assignment": days_between("request_received_date", "assignment_date"),
        "days_to_scheduling": days_between("assignment_date", "appointment_scheduled_date"),
        "days_exam_to_completion": days_between("scheduled_exam_date", "exam_completed_date"),
        "cycle_days": days_between("request_received_date", "request_closed_date"),
    })
    fact = flag_known(fact, veterans.select(clean_ssn("veteran_ssn")), clean_ssn("veteran_ssn"), "veteran_known")
    fact = flag_known(fact, evaluators.select(F.trim("evaluator_npi")), F.trim(F.col("assigned_evaluator_npi")), "evaluator_known")
    return flag_known(fact, facilities.select(F.trim("facility_code")), F.trim(F.col("facility_code")), "facility_known")


REQUEST_FACT_COLUMNS = (
    "exam_request_id", "request_status", *MILESTONES, "assigned_evaluator_npi", "days_to_assignment",
    "days_to_scheduling", "days_exam_to_completion", "cycle_days", "veteran_known", "evaluator_known",
    "facility_known",
)


# ---------------------------------------------------------------- evaluation fact

EVALUATION_FACT_FIELDS = ("exam_request_id", "evaluation_date", "evaluation_cost_amount", "report_delivered_to_va_date",
                          "qa_outcome")


def evaluation_fact(evaluations: DataFrame) -> DataFrame:
    """Evaluation facts at (evaluation, condition) grain as first loaded: per batch the newest
    row of each pair, and of those the first batch's."""
    steps = batch_order(evaluations)
    per_batch = evaluations.groupBy("evaluation_id", "medical_condition_code", "batch_id").agg(
        F.max(F.struct(F.col("extraction_timestamp"), source_rank("OMS").alias("__rank"), F.col("source_record_id"),
                       *[F.col(c) for c in EVALUATION_FACT_FIELDS])).alias("r")
    ).join(steps.select("batch_id", "step"), "batch_id")
    first = per_batch.groupBy("evaluation_id", "medical_condition_code").agg(F.min(F.struct("step", "batch_id", "r")).alias("f"))
    return first.select(
        "evaluation_id", "medical_condition_code", F.col("f.batch_id").alias("first_batch_id"),
        *[F.col(f"f.r.{c}").alias(c) for c in EVALUATION_FACT_FIELDS],
    )


# ---------------------------------------------------------------- claim transitions

def claim_transitions(claims: DataFrame) -> DataFrame:
    """Status transitions per claim: each status at its first appearance, in time order."""
    status = upper_trim("claim_status")
    firsts = claims.withColumn("claim_status", status).where(F.col("claim_status").isNotNull()).groupBy(
        "claim_number", "claim_status"
    ).agg(F.min("extraction_timestamp").alias("__first"))
    received = claims.groupBy("claim_number").agg(
        F.max(F.struct("extraction_timestamp", "source_record_id", "claim_received_date"))["claim_received_date"].alias(
            "__received"
        )
    )
    w = Window.partitionBy("claim_number").orderBy("__first", "claim_status")
    change = F.to_date("__first")
    return firsts.join(received, "claim_number").select(
        "claim_number", "claim_status",
        F.lag("claim_status").over(w).alias("previous_status"),
        change.alias("change_date"),
        F.datediff(change, F.to_date(F.lag("__first").over(w))).cast("int").alias("days_in_previous_status"),
        F.datediff(change, F.col("__received")).cast("int").alias("days_pending"),
        F.lead("claim_status").over(w).isNull().alias("is_final"),
    )


def build_claim_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Claim status transitions with previous status, days in it and days pending."""
    return claim_transitions(Extracts(spark, folder).claim_extracts)


# ---------------------------------------------------------------- daily facility snapshot

def daily_snapshot(state: DataFrame, assignments: DataFrame, start="2024-01-01", end="2025-12-31") -> DataFrame:
    """Facility-by-day periodic snapshot. Daily counts are aggregated first; the backlog is a
    running sum of receipts less closures per facility over days (a window bounded by the
    number of days, whatever the facility's volume)."""
    day = F.col("day")
    wait = F.datediff("exam_completed_date", "request_received_date")
    closure_day = F.when(F.col("request_closed_date").isNotNull(),
                         F.greatest("request_received_date", "request_closed_date"))
    events = state.select(
        "facility_code",
        F.explode(F.array(
            F.struct(F.col("request_received_date").alias("day"), F.lit("r").alias("k"), F.lit(None).cast("int").alias("w")),
            F.struct(F.col("exam_completed_date").alias("day"), F.lit("c").alias("k"), wait.cast("int").alias("w")),
            F.struct(F.col("request_closed_date").alias("day"), F.lit("x").alias("k"), F.lit(None).cast("int").alias("w")),
            F.struct(closure_day.alias("day"), F.lit("b").alias("k"), F.lit(None).cast("int").alias("w")),
        )).alias("e"),
    ).where(F.col("e.day").isNotNull())
    k, w = F.col("e.k"), F.col("e.w")
    daily = events.groupBy("facility_code", F.col("e.day").alias("day")).agg(
        F.count(F.when(k == "r", 1)).alias("received"),
        F.count(F.when(k == "c", 1)).alias("completed"),
        F.count(F.when(k == "x", 1)).alias("closed"),
        F.count(F.when(k == "b", 1)).alias("__closures"),
        F.count(F.when((k == "c") & (w <= 20), 1)).alias("wait_le_20"),
        F.count(F.when((k == "c") & w.between(21, 30), 1)).alias("wait_21_30"),
        F.count(F.when((k == "c") & (w > 30), 1)).alias("wait_over_30"),
    )
    # Receipts before the first day still count toward the backlog.
    opening = daily.where(day < as_date(start)).groupBy("facility_code").agg(
        (F.sum("received") - F.sum("__closures")).alias("__opening")
    )
    active = assignments.where(F.col("event_type") == "ACCEPTED").groupBy(
        "facility_code", F.to_date("event_timestamp").alias("day")
    ).agg(F.count_distinct("evaluator_npi").alias("active_evaluators"))
    facilities = state.select("facility_code").union(assignments.select("facility_code")).where(
        F.col("facility_code").isNotNull()).distinct()
    grid = facilities.select("facility_code", F.explode(F.sequence(as_date(start), as_date(end))).alias("day"))
    g = (grid.join(daily, ["facility_code", "day"], "left").join(active, ["facility_code", "day"], "left")
         .join(opening, "facility_code", "left").na.fill(0))
    wr = Window.partitionBy("facility_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    backlog = F.col("__opening") + F.sum(F.col("received") - F.col("__closures")).over(wr)
    return g.select(
        "facility_code", F.col("day").alias("snapshot_date"), "received", "completed", "closed",
        backlog.cast("bigint").alias("backlog"), F.col("active_evaluators").cast("bigint").alias("active_evaluators"),
        "wait_le_20", "wait_21_30", "wait_over_30",
    )


def build_daily_facility_snapshot(spark: SparkSession, folder: str, as_of="2025-12-31") -> DataFrame:
    """Facility-by-day snapshot of volumes, completions, backlog and active evaluators."""
    ex = Extracts(spark, folder)
    return daily_snapshot(load_request_state(spark, folder, as_of), ex.assignment_events, "2024-01-01", as_of)


# ---------------------------------------------------------------- reading the veteran dimension

def veteran_rating_history(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Rating history per veteran version with neighbouring values, days active and version counts."""
    dim = veteran_dimension(Extracts(spark, folder).veteran_extracts)
    h = scd2_history(dim, ["veteran_ssn"], "disability_rating", as_of)
    return h.select("veteran_ssn", "version_number", "disability_rating",
                    F.col("previous_disability_rating").alias("previous_rating"),
                    F.col("next_disability_rating").alias("next_rating"), "days_active", "versions")


def validate_veteran_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the type-2 rules in the veteran dimension; none for a sound load."""
    return validate_scd2(veteran_dimension(Extracts(spark, folder).veteran_extracts), ["veteran_ssn"])


def rating_at_request_time(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Each exam request with the veteran's rating valid when the request was received."""
    ex = Extracts(spark, folder)
    state = load_request_state(spark, folder, as_of).select(
        "exam_request_id", clean_ssn("veteran_ssn").alias("veteran_ssn"), "request_received_date"
    )
    dim = veteran_dimension(ex.veteran_extracts).select(
        F.col("veteran_ssn").alias("__ssn"), "version_number", "disability_rating", "effective_start", "effective_end"
    )
    at = F.col("request_received_date").cast("timestamp_ntz")
    j = point_in_time_join(state, dim, "veteran_ssn", "__ssn", at)
    return j.select("exam_request_id", "veteran_ssn", "version_number", "disability_rating")


def orphan_keys(state: DataFrame, veterans: DataFrame, evaluators: DataFrame, facilities: DataFrame) -> DataFrame:
    """(request, dimension, key) where the request's key appears in no row of the entity extracts."""
    def missing(kind, key_col, dim_keys):
        keys = dim_keys.toDF("__k").where(F.col("__k").isNotNull()).distinct()
        req = state.select("exam_request_id", key_col.alias("missing_key")).where(F.col("missing_key").isNotNull())
        return req.join(keys, F.col("missing_key") == F.col("__k"), "left_anti").select(
            "exam_request_id", F.lit(kind).alias("missing_dimension"), "missing_key"
        )

    return (
        missing("VETERAN", clean_ssn("veteran_ssn"), veterans.select(clean_ssn("veteran_ssn")))
        .unionByName(missing("EVALUATOR", F.trim("assigned_evaluator_npi"), evaluators.select(F.trim("evaluator_npi"))))
        .unionByName(missing("FACILITY", F.trim("facility_code"), facilities.select(F.trim("facility_code"))))
    )


def orphan_request_keys(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Exam requests whose veteran, evaluator or facility is missing from the entity extracts."""
    ex = Extracts(spark, folder)
    return orphan_keys(load_request_state(spark, folder, as_of), ex.veteran_extracts, ex.evaluator_extracts,
                       ex.facility_extracts)


def veterans_without_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: staged veterans, those with an evaluation and those without (coverage gap)."""
    ex = Extracts(spark, folder)
    vets = staged_veterans(ex.veteran_extracts).select("veteran_ssn", "state")
    with_eval = ex.evaluation_extracts.select(clean_ssn("veteran_ssn").alias("veteran_ssn")).where(
        F.col("veteran_ssn").isNotNull()).distinct().withColumn("__has", F.lit(True))
    j = vets.join(with_eval, "veteran_ssn", "left")
    return j.groupBy("state").agg(
        F.count(F.lit(1)).alias("veterans"),
        F.count(F.when(F.col("__has"), 1)).alias("with_evaluation"),
        F.count(F.when(F.col("__has").isNull(), 1)).alias("without_evaluation"),
    )


def request_business_days(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Business days from receipt to closure of each closed request (weekend-boundary formula)."""
    s = load_request_state(spark, folder, as_of).where(F.col("request_closed_date").isNotNull())
    return s.select("exam_request_id", business_days("request_received_date", "request_closed_date").alias("business_days"))


# ---------------------------------------------------------------- one batch end to end

def load_warehouse_batch(spark: SparkSession, folder: str, batch_date: str | None = None, target: str | None = None) -> DataFrame:
    """Run the load for one batch date end to end, from the raw extracts up to that date through
    staging, crosswalk, dimensions and facts, and report the row count of every table.

    ``batch_date`` defaults to the latest batch in the extracts. With ``target``, every
    table is written under it (one folder per table) and the counts are read back.
    """
    from examflow.plans.staging import (
        appointment_events,
        qa_events,
        staged_evaluators,
        staged_facilities,
        veteran_crosswalk,
    )
    from examflow.operators.scd import batch_date as bdate
    from examflow.plans.requests import request_state

    ex = Extracts(spark, folder)
    if batch_date is None:
        batch_date = ex.batch_control.agg(F.max(bdate("batch_id"))).first()[0]

    def upto(df: DataFrame) -> DataFrame:
        return df.where(bdate("batch_id") <= as_date(batch_date))

    vets, evs, facs = upto(ex.veteran_extracts), upto(ex.evaluator_extracts), upto(ex.facility_extracts)
    reqs, evals = upto(ex.exam_request_extracts), upto(ex.evaluation_extracts)
    maps = ex.code_mappings
    tables = {
        "crosswalk_veterans": veteran_crosswalk(vets),
        "stg_veterans": staged_veterans(vets),
        "stg_evaluators": staged_evaluators(evs, maps),
        "stg_facilities": staged_facilities(facs),
        "stg_exam_requests": request_state(reqs, maps),
        "stg_evaluations": staged_evaluations(evals),
        "stg_appointment_events": appointment_events(upto(ex.appointment_extracts), maps),
        "stg_qa_events": qa_events(upto(ex.qa_event_extracts)),
        "dim_veterans": veteran_dimension(vets),
        "dim_evaluators": evaluator_dimension(evs, maps),
        "fact_exam_requests": request_fact(reqs, vets, evs, facs),
        "fact_evaluations": evaluation_fact(evals),
    }
    counts = []
    for name, df in tables.items():
        if target:
            df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")
            df = spark.read.parquet(f"{target.rstrip('/')}/{name}")
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("batch_date", as_date(batch_date))



# ---------------------------------------------------------------- calendar

# US federal holidays with fixed dates, as (month, day, name).
FIXED_HOLIDAYS = ((1, 1, "New Year's Day"), (7, 4, "Independence Day"), (11, 11, "Veterans Day"), (12, 25, "Christmas Day"))


def holiday_name(d) -> F.Column:
    """Fixed-date holidays plus the last Monday of May, the first Monday of September and the
    fourth Thursday of November. No observed-day shift."""
    m, day, dow = F.month(d), F.dayofmonth(d), F.dayofweek(d)  # dayofweek: Sunday = 1
    cases = [((m == mm) & (day == dd), name) for mm, dd, name in FIXED_HOLIDAYS]
    cases += [((m == 5) & (dow == 2) & (day > 24), "Memorial Day"),
              ((m == 9) & (dow == 2) & (day <= 7), "Labor Day"),
              ((m == 11) & (dow == 5) & day.between(22, 28), "Thanksgiving Day")]
    from examflow.functions.cleanse import first_match

    return first_match(cases)


def date_dimension(spark: SparkSession, start, end, fiscal_start_month: int = 10) -> DataFrame:
    """One row per day with its key (yyyyMMdd), calendar parts and names, week of month,
    weekend flag (Saturday and Sunday), fiscal year, quarter and month, and holidays."""
    from examflow.functions.dates import date_spine

    d = F.col("full_date")
    shift = 13 - fiscal_start_month
    days = date_spine(spark, start, end, "full_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"), F.ceil(F.dayofmonth(d) / 7).cast("int").alias("week_of_month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (F.year(d) + F.when(F.month(d) >= fiscal_start_month, 1).otherwise(0)).cast("int").alias("fiscal_year"),
        (F.floor(((F.month(d) + shift - 1) % 12) / 3) + 1).cast("int").alias("fiscal_quarter"),
        (((F.month(d) + shift - 1) % 12) + 1).cast("int").alias("fiscal_month"),
        holiday_name(d).isNotNull().alias("is_holiday"), holiday_name(d).alias("holiday_name"),
    )


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar covering every date the exam requests carry, from the first receipt to the last closure."""
    from examflow.plans.requests import MILESTONES

    req = Extracts(spark, folder).exam_request_extracts
    bounds = req.select(F.least(*[F.col(m) for m in MILESTONES]).alias("lo"),
                        F.greatest(*[F.col(m) for m in MILESTONES]).alias("hi")).agg(F.min("lo"), F.max("hi")).first()
    return date_dimension(spark, bounds[0], bounds[1])


# ---------------------------------------------------------------- dimension queries

def rating_increases(dim: DataFrame, year: int) -> DataFrame:
    """Keys whose current rating exceeds that of their last version closed in ``year``."""
    closed = dim.where(~F.col("is_current") & (F.year("effective_end") == year)).groupBy("veteran_ssn").agg(
        F.max(F.struct("effective_end", "disability_rating"))["disability_rating"].alias("closed_rating"))
    cur = dim.where("is_current").select("veteran_ssn", F.col("disability_rating").alias("current_rating"))
    return cur.join(closed, "veteran_ssn").where(F.col("current_rating") > F.col("closed_rating"))


def veteran_rating_increases(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Veterans whose current rating is higher than the version closed last in a year."""
    return rating_increases(veteran_dimension(Extracts(spark, folder).veteran_extracts), year)


def evaluations_in_window(state: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Per request, evaluations of the same veteran and type dated from its appointment scheduling
    to its exam completion (an equi-join plus a range condition), with totals.

    An evaluation of type ``<type>_EXAM`` answers a request of that type.
    """
    req = state.select("exam_request_id", clean_ssn("veteran_ssn").alias("ssn"), F.concat("request_type", F.lit("_EXAM")).alias("type"),
                       "appointment_scheduled_date", "exam_completed_date")
    j = req.join(evaluations.withColumn("of_ssn", clean_ssn("veteran_ssn")), (F.col("ssn") == F.col("of_ssn"))
                 & (F.col("type") == F.col("evaluation_type"))
                 & F.col("evaluation_date").between(F.col("appointment_scheduled_date"), F.col("exam_completed_date")))
    return j.groupBy(req["exam_request_id"]).agg(
        F.count_distinct("evaluation_id").alias("evaluations"), F.min("evaluation_date").alias("first_evaluation"),
        F.max("evaluation_date").alias("last_evaluation"), F.count("*").alias("evaluated_conditions"),
        F.sum("evaluation_duration_minutes").alias("total_minutes"), F.sum("evaluation_cost_amount").alias("total_cost"))


def evaluations_in_request_window(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Evaluations that answer a request, dated between its scheduling and exam completion, with their totals."""
    return evaluations_in_window(load_request_state(spark, folder, as_of), staged_evaluations(Extracts(spark, folder).evaluation_extracts))


def keyed_request_fact(fact: DataFrame, vet_dim: DataFrame, eval_dim: DataFrame) -> DataFrame:
    """Swap business keys for the surrogate keys of current dimension rows (NULL when missing)
    and dates for yyyyMMdd date keys. The current rows are one per key, so joins never
    multiply fact rows."""
    vets = vet_dim.where("is_current").select(F.col("veteran_ssn").alias("__vssn"), "veteran_key")
    evs = eval_dim.where("is_current").select(F.col("evaluator_npi").alias("__npi"), "evaluator_key")
    f = (fact.join(vets, clean_ssn("veteran_ssn") == F.col("__vssn"), "left")
         .join(evs, F.trim("assigned_evaluator_npi") == F.col("__npi"), "left").drop("__vssn", "__npi"))
    return f.withColumns({f"{m.replace('_date', '')}_date_key": F.date_format(m, "yyyyMMdd").cast("int") for m in MILESTONES})
