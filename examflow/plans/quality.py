"""Data quality: seeded rules over staged tables, completeness, column profiles,
volume anomalies and unmapped codes.

Rules are aggregates: all rules of one table are evaluated in a single
``agg`` over it and unpivoted afterwards, one scan per table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from examflow.functions.cleanse import blank_to_null, first_match
from examflow.functions.dates import as_date, as_ts
from examflow.operators.scd import batch_date
from examflow.operators.stats import exact_percentiles, ratio
from examflow.plans.requests import request_state
from examflow.plans.staging import evaluator_pairs, staged_evaluators, staged_veterans
from examflow.sources.tables import Extracts

AS_OF = "2026-01-15"


@dataclass(frozen=True)
class QualityRule:
    """A rule over one table: an aggregate counting failures, the rows checked, and the
    share of failures (percent) up to which the rule passes."""

    code: str
    name: str
    dimension: str
    severity: str
    table: str
    failed: Column
    threshold_pct: float = 0.0
    checked: Column | None = None


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def run_rules(tables: dict[str, DataFrame], rules: list[QualityRule]) -> DataFrame:
    """Evaluate rules with one aggregate per table. Status: PASS when the failure share is
    at most the threshold, WARN up to twice it, else FAIL."""
    parts = []
    for table, df in tables.items():
        rs = [r for r in rules if r.table == table]
        if not rs:
            continue
        aggs = []
        for i, r in enumerate(rs):
            aggs.append(r.failed.cast("bigint").alias(f"f{i}"))
            aggs.append((r.checked if r.checked is not None else F.count(F.lit(1))).cast("bigint").alias(f"c{i}"))
        row = df.agg(*aggs)
        entries = [F.struct(F.lit(r.code).alias("rule_code"), F.col(f"f{i}").alias("failed"), F.col(f"c{i}").alias("checked"))
                   for i, r in enumerate(rs)]
        parts.append(row.select(F.explode(F.array(*entries)).alias("e")).select("e.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    meta = out.sparkSession.createDataFrame(
        [(r.code, r.name, r.dimension, r.severity, r.table, float(r.threshold_pct)) for r in rules],
        "rule_code string, rule_name string, quality_dimension string, severity string, table_name string, "
        "threshold_pct double",
    )
    j = F.broadcast(meta).join(out, "rule_code")
    pct = F.coalesce(ratio(F.col("failed") * 100, F.col("checked")), F.lit(0.0))
    status = F.when(pct <= F.col("threshold_pct"), "PASS").when(pct <= 2 * F.col("threshold_pct"), "WARN").otherwise("FAIL")
    return j.select("rule_code", "rule_name", "quality_dimension", "severity", "table_name", "checked", "failed",
                    pct.alias("failure_pct"), "threshold_pct", status.alias("status"))


BRANCHES = ("ARMY", "NAVY", "AIR FORCE", "MARINES", "COAST GUARD", "SPACE FORCE")
WORKFLOW_STATUSES = ("RECEIVED", "ELIGIBLE", "ASSIGNED", "SCHEDULED", "EXAM_SCHEDULED", "EXAM_COMPLETED", "CLOSED", "CANCELLED")


def seeded_rules(as_of=AS_OF) -> list[QualityRule]:
    """The 21 seeded rules: completeness 4, accuracy 5, consistency 3, timeliness 3,
    validity 3, uniqueness 3. Thresholds are percents of rows checked.

    Missing and repeated keys are looked for in the extracts as received, because staging
    drops the one and merges the other; a key may come once per source and batch."""
    c = F.col
    now = as_ts(f"{as_of} 00:00:00")
    def fresh(col, hours):
        return (F.max(col) < now - F.expr(f"INTERVAL {hours} HOURS")).cast("int")

    def missing(*cols):
        return count_if(reduce(or_, (blank_to_null(x).isNull() for x in cols)))

    def repeated(key):
        parts = (blank_to_null(key), c("source_system"), c("batch_id"))
        return count_if(reduce(and_, (p.isNotNull() for p in parts))) - F.count_distinct(*parts)

    def newest(table):
        return F.max(F.when(c("table") == table, c("extraction_timestamp")))

    one = F.lit(1)
    return [
        QualityRule("COMP_001", "Veteran SSN not null", "COMPLETENESS", "CRITICAL", "raw_veterans", missing("veteran_ssn")),
        QualityRule("COMP_002", "Exam request id not null", "COMPLETENESS", "CRITICAL", "raw_requests", missing("exam_request_id")),
        QualityRule("COMP_003", "Evaluator NPI not null", "COMPLETENESS", "HIGH", "raw_evaluators", missing("evaluator_npi")),
        QualityRule("COMP_004", "Critical veteran columns complete", "COMPLETENESS", "HIGH", "raw_veterans",
                    missing("veteran_ssn", "first_name", "last_name"), 5.0),
        QualityRule("ACC_001", "SSN has 9 digits", "ACCURACY", "CRITICAL", "veterans", count_if(~c("veteran_ssn").rlike(r"^[0-9]{9}$"))),
        QualityRule("ACC_002", "NPI has 10 digits", "ACCURACY", "HIGH", "evaluators", count_if(~c("evaluator_npi").rlike(r"^[0-9]{10}$"))),
        QualityRule("ACC_003", "Disability rating within 0-100", "ACCURACY", "HIGH", "veterans",
                    count_if(c("__raw_rating").isNotNull() & ~c("__raw_rating").between(0, 100)), 1.0),
        QualityRule("ACC_004", "Email well formed", "ACCURACY", "MEDIUM", "veterans",
                    count_if(c("email").isNotNull() & ~c("email").rlike(r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$")), 1.0),
        QualityRule("ACC_005", "No received date in the future", "ACCURACY", "HIGH", "requests",
                    count_if(c("request_received_date") > as_date(as_of))),
        QualityRule("CONS_001", "Request veteran and facility exist", "CONSISTENCY", "CRITICAL", "requests",
                    count_if(~c("__veteran_known") | ~c("__facility_known")), 1.0),
        QualityRule("CONS_002", "Evaluator names agree across sources", "CONSISTENCY", "HIGH", "evaluator_pairs",
                    count_if(c("__name_differs")), 5.0, count_if(c("__both"))),
        QualityRule("CONS_003", "Request dates inside the calendar", "CONSISTENCY", "CRITICAL", "requests",
                    count_if(~c("request_received_date").between(as_date("2000-01-01"), as_date("2099-12-31")))),
        QualityRule("TIME_001", "Veteran extracts within 24 hours", "TIMELINESS", "HIGH", "raw_veterans",
                    fresh(c("extraction_timestamp"), 24), 0.0, F.max(one)),
        QualityRule("TIME_002", "Evaluation extracts within 2 hours of the veterans'", "TIMELINESS", "HIGH", "deliveries",
                    F.coalesce(newest("evaluations") < newest("veterans") - F.expr("INTERVAL 2 HOURS"), F.lit(True)).cast("int"), 0.0, F.max(one)),
        QualityRule("TIME_003", "Requests refreshed by 8 in the morning", "TIMELINESS", "CRITICAL", "raw_requests",
                    F.coalesce(F.max(F.when(F.hour("extraction_timestamp") < 8, F.to_date("extraction_timestamp")))
                               < F.date_sub(as_date(as_of), 1), F.lit(True)).cast("int"), 0.0, F.max(one)),
        QualityRule("VAL_001", "Known service branch", "VALIDITY", "MEDIUM", "veterans",
                    count_if(c("service_branch").isNotNull() & ~c("service_branch").isin(*BRANCHES)), 1.0),
        QualityRule("VAL_002", "State is a 2-letter code", "VALIDITY", "MEDIUM", "veterans",
                    count_if(c("state").isNotNull() & ~c("state").rlike(r"^[A-Z]{2}$")), 1.0),
        QualityRule("VAL_003", "Request status in the workflow", "VALIDITY", "HIGH", "requests",
                    count_if(~F.coalesce(c("request_status").isin(*WORKFLOW_STATUSES), F.lit(False)))),
        QualityRule("UNQ_001", "Veteran SSN unique", "UNIQUENESS", "CRITICAL", "raw_veterans", repeated("veteran_ssn")),
        QualityRule("UNQ_002", "Exam request id unique", "UNIQUENESS", "CRITICAL", "raw_requests", repeated("exam_request_id")),
        QualityRule("UNQ_003", "Evaluator NPI unique", "UNIQUENESS", "CRITICAL", "raw_evaluators", repeated("evaluator_npi")),
    ]


def run_quality_rules(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Run the seeded rules over the extracts and staged tables: pass, warn or fail per rule."""
    ex = Extracts(spark, folder)
    vets = staged_veterans(ex.veteran_extracts)
    reqs = request_state(ex.exam_request_extracts, ex.code_mappings, as_of)
    from examflow.functions.cleanse import clean_ssn
    from examflow.operators.joins import flag_known

    reqs = flag_known(reqs, vets.select("veteran_ssn"), clean_ssn("veteran_ssn"), "__veteran_known")
    reqs = flag_known(reqs, ex.facility_extracts.select(F.trim("facility_code")), F.trim("facility_code"), "__facility_known")
    pairs = evaluator_pairs(ex.evaluator_extracts).select(
        (F.col("oms").isNotNull() & F.col("vems").isNotNull()).alias("__both"),
        (F.upper(F.trim("oms.last_name")) != F.upper(F.trim("vems.last_name"))).alias("__name_differs"),
    )
    tables = {
        "veterans": vets,
        "requests": reqs,
        "evaluators": staged_evaluators(ex.evaluator_extracts, ex.code_mappings, as_of),
        "evaluator_pairs": pairs,
        "raw_veterans": ex.veteran_extracts,
        "raw_requests": ex.exam_request_extracts,
        "raw_evaluators": ex.evaluator_extracts,
        "deliveries": ex.veteran_extracts.select(F.lit("veterans").alias("table"), "extraction_timestamp").unionByName(
            ex.evaluation_extracts.select(F.lit("evaluations").alias("table"), "extraction_timestamp")),
    }
    return run_rules(tables, seeded_rules(as_of))


# ---------------------------------------------------------------- completeness

CRITICAL_COLUMNS = {
    "veteran_extracts": ("veteran_ssn", "first_name", "last_name", "date_of_birth"),
    "exam_request_extracts": ("exam_request_id", "veteran_ssn", "request_received_date", "sla_days_allowed"),
    "evaluation_extracts": ("evaluation_id", "evaluator_npi", "evaluation_date", "report_completeness_score"),
}


def completeness(df: DataFrame, table: str, critical) -> DataFrame:
    types = dict(df.dtypes)
    filled = [blank_to_null(c).isNotNull() if types[c] == "string" else F.col(c).isNotNull() for c in critical]
    complete = filled[0]
    for f in filled[1:]:
        complete = complete & f
    agg = df.agg(F.count(F.lit(1)).alias("rows"), count_if(complete).alias("complete_rows"))
    pct = F.coalesce(ratio(F.col("complete_rows") * 100, F.col("rows")), F.lit(0.0))
    return agg.select(F.lit(table).alias("table_name"), "rows", "complete_rows", pct.alias("complete_pct"),
                      first_match([(pct >= 95, "PASS"), (pct >= 90, "WARN")], "FAIL").alias("status"))


def completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows with every critical column filled per extract table, graded."""
    ex = Extracts(spark, folder)
    parts = [completeness(ex.table(t), t, cols) for t, cols in CRITICAL_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- column profile

def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct values and their rates; min, max, mean, exact median
    and sample sd for integer columns. Distinct counts come from one long-form
    (column, value) aggregate that is combined on the map side."""
    cols = df.columns
    numeric = [c for c, t in df.dtypes if t == "bigint"]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("e")).select("e.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    base = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        count_if(F.col("value").isNotNull()).alias("distinct_values"))
    base = base.select("column_name", "rows", F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"), "distinct_values")
    if numeric:
        num_long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric
        ])).alias("e")).select("e.*")
        stats = num_long.groupBy("column_name").agg(
            F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.avg("v").alias("mean_value"),
            F.stddev_samp("v").alias("sd_value"))
        med = exact_percentiles(num_long, ["column_name"], "v", {"median_value": 0.5}).drop("measured")
        base = base.join(stats, "column_name", "left").join(med, "column_name", "left")
    else:
        for c in ("min_value", "max_value", "mean_value", "median_value", "sd_value"):
            base = base.withColumn(c, F.lit(None).cast("double"))
    return base.select(
        "column_name", "rows", "nulls", ratio(F.col("nulls"), F.col("rows")).alias("null_rate"), "distinct_values",
        ratio(F.col("distinct_values"), F.col("rows")).alias("distinct_rate"),
        "min_value", "max_value", "mean_value", "median_value", "sd_value")


def profile_request_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the exam request extracts."""
    return profile_columns(Extracts(spark, folder).exam_request_extracts)


# ---------------------------------------------------------------- volume anomalies

def volume_anomalies(batches: DataFrame, days: int = 30) -> DataFrame:
    """Batches whose extracted count deviates from the source's prior 30 days by |z| > 3.

    The window runs over batch rows per source (one per day), bounded by time."""
    b = batches.withColumn("__day", F.datediff(batch_date("batch_id"), F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("source_system").orderBy("__day").rangeBetween(-days, -1)
    b = b.withColumns({
        "baseline_mean": F.avg(F.col("records_extracted").cast("double")).over(w),
        "baseline_sd": F.stddev_samp(F.col("records_extracted").cast("double")).over(w),
        "__n": F.count(F.lit(1)).over(w),
    })
    z = F.when((F.col("__n") >= 2) & (F.col("baseline_sd") != 0),
               (F.col("records_extracted") - F.col("baseline_mean")) / F.col("baseline_sd"))
    b = b.withColumn("z_score", z).where(F.abs(F.col("z_score")) > 3)
    sev = first_match([(F.abs(F.col("z_score")) > 5, "CRITICAL"), (F.abs(F.col("z_score")) > 4, "HIGH")], "MEDIUM")
    return b.select("batch_id", "source_system", "records_extracted", "baseline_mean", "baseline_sd", "z_score",
                    sev.alias("severity"))


def detect_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Source batches whose row count deviates strongly from the previous 30 days."""
    return volume_anomalies(Extracts(spark, folder).batch_control)


# ---------------------------------------------------------------- unmapped codes

def unmapped(evaluators: DataFrame, requests: DataFrame, appointments: DataFrame, mappings: DataFrame) -> DataFrame:
    codes = (
        evaluators.select("source_system", F.lit("SPECIALTY").alias("category"), F.col("specialty").alias("source_code"))
        .unionByName(requests.select("source_system", F.lit("SPECIALTY").alias("category"),
                                     F.col("required_specialty").alias("source_code")))
        .unionByName(requests.select("source_system", F.lit("REQUEST_TYPE").alias("category"),
                                     F.col("request_type").alias("source_code")))
        .unionByName(appointments.select("source_system", F.lit("APPOINTMENT_STATUS").alias("category"),
                                         F.col("appointment_status").alias("source_code")))
        .where(F.col("source_code").isNotNull())
    )
    counted = codes.groupBy("source_system", "category", "source_code").agg(F.count(F.lit(1)).cast(LongType()).alias("rows"))
    active = mappings.where(F.col("active_flag")).select("source_system", "category", "source_code").distinct()
    return counted.join(active, ["source_system", "category", "source_code"], "left_anti")


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source codes in the extracts without an active standard mapping."""
    ex = Extracts(spark, folder)
    return unmapped(ex.evaluator_extracts, ex.exam_request_extracts, ex.appointment_extracts, ex.code_mappings)


# ---------------------------------------------------------------- assertions

@dataclass(frozen=True)
class Assertion:
    """A scalar data check: an aggregate over one table and what it must be."""

    name: str
    category: str
    priority: str
    table: str
    actual: Column
    expect: str  # ZERO, POSITIVE or TRUE
    blocks: bool = False


def run_assertion_cases(tables: dict[str, DataFrame], cases: list[Assertion]) -> DataFrame:
    """Evaluate every case with one aggregate per table. A failed blocking case, or one
    whose value cannot be computed (NULL), blocks the load."""
    parts = []
    for table, df in tables.items():
        cs = [c for c in cases if c.table == table]
        if not cs:
            continue
        row = df.agg(*[c.actual.cast("double").alias(f"a{i}") for i, c in enumerate(cs)])
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("case_name"), F.lit(c.category).alias("category"), F.lit(c.priority).alias("priority"),
                     F.lit(c.expect).alias("expected"), F.col(f"a{i}").alias("actual"), F.lit(c.blocks).alias("blocking"))
            for i, c in enumerate(cs)])).alias("e")).select("e.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    a, e = F.col("actual"), F.col("expected")
    passed = F.when(e == "ZERO", a == 0).when(e == "POSITIVE", a > 0).when(e == "TRUE", a == 1)
    return out.withColumn("passed", F.coalesce(passed, F.lit(False))).withColumn(
        "blocks_load", F.col("blocking") & ~F.col("passed"))


def run_assertions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Integration, data-quality, unit and end-to-end checks over the staged and loaded tables."""
    from examflow.functions.cleanse import clean_ssn
    from examflow.functions.dates import business_days
    from examflow.operators.scd import validate_scd2
    from examflow.plans.warehouse import request_fact, veteran_dimension

    ex = Extracts(spark, folder)
    vets = staged_veterans(ex.veteran_extracts)
    state = request_state(ex.exam_request_extracts, ex.code_mappings, as_of)
    fact = request_fact(ex.exam_request_extracts, ex.veteran_extracts, ex.evaluator_extracts, ex.facility_extracts)
    dim = veteran_dimension(ex.veteran_extracts)
    probe = spark.range(1).select(
        business_days(F.lit("2024-01-01").cast("date"), F.lit("2024-01-05").cast("date")).alias("bd"),
        clean_ssn(F.lit("123-45-6789")).alias("ssn"))
    cases = [
        Assertion("staged veterans exist", "INTEGRATION", "HIGH", "veterans", F.count(F.lit(1)), "POSITIVE", True),
        Assertion("one staged row per SSN", "DATA_QUALITY", "CRITICAL", "veterans",
                  F.count(F.lit(1)) - F.count_distinct("veteran_ssn"), "ZERO", True),
        Assertion("scores within 0-100", "DATA_QUALITY", "HIGH", "veterans", count_if(~F.col("dq_score").between(0, 100)), "ZERO"),
        Assertion("request state exists", "INTEGRATION", "HIGH", "requests", F.count(F.lit(1)), "POSITIVE", True),
        Assertion("closed before received", "DATA_QUALITY", "MEDIUM", "requests",
                  count_if(F.col("request_closed_date") < F.col("request_received_date")), "ZERO"),
        Assertion("one fact row per request", "INTEGRATION", "CRITICAL", "fact",
                  F.count(F.lit(1)) - F.count_distinct("exam_request_id"), "ZERO", True),
        Assertion("received date never erased", "DATA_QUALITY", "HIGH", "fact", count_if(F.col("request_received_date").isNull()),
                  "ZERO"),
        Assertion("one current version per veteran", "DATA_QUALITY", "CRITICAL", "dimension_checks",
                  count_if(F.col("check_name").isin("MULTIPLE_CURRENT", "NO_CURRENT")), "ZERO", True),
        Assertion("versions do not overlap or leave gaps", "DATA_QUALITY", "HIGH", "dimension_checks",
                  count_if(F.col("check_name").isin("OVERLAP", "GAP")), "ZERO"),
        Assertion("business days Monday to Friday is 4", "UNIT", "LOW", "probe", F.max(F.col("bd") == 4).cast("int"), "TRUE"),
        Assertion("SSN cleansing drops dashes", "UNIT", "LOW", "probe", F.max(F.col("ssn") == "123456789").cast("int"), "TRUE"),
        Assertion("every fact request is staged", "END_TO_END", "HIGH", "fact_vs_state",
                  count_if(F.col("__in_state").isNull()), "ZERO"),
    ]
    in_state = fact.select("exam_request_id").join(state.select("exam_request_id", F.lit(True).alias("__in_state")),
                                                   "exam_request_id", "left")
    tables = {"veterans": vets, "requests": state, "fact": fact, "dimension_checks": validate_scd2(dim, ["veteran_ssn"]),
              "probe": probe, "fact_vs_state": in_state}
    return run_assertion_cases(tables, cases)
