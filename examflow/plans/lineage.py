"""Reconciliation and lineage: conflict summaries, survivorship checks, lineage traces,
load fingerprints, review queues, remediation, warehouse health and batch validation."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import clean_ssn, first_match, upper_trim
from examflow.functions.dates import as_ts
from examflow.operators.joins import with_scalars
from examflow.operators.merge import read_stored
from examflow.operators.scd import batch_date, running_source_state
from examflow.operators.stats import ratio, share_pct
from examflow.plans.loads import stage_veterans
from examflow.plans.quality import run_quality_rules
from examflow.plans.staging import (
    VETERAN_FIELDS,
    conflicts_from_pairs,
    golden_veterans,
    staged_facilities,
    veteran_crosswalk,
    veteran_pairs,
)
from examflow.session import scratch_path
from examflow.sources.tables import Extracts

AS_OF = "2026-01-15"


def veteran_conflict_log(raw: DataFrame) -> DataFrame:
    """Every disagreement there has been between the sources about a veteran, with the first and
    last extraction at which it stood."""
    keyed = raw.withColumn("veteran_ssn", clean_ssn("veteran_ssn")).where("veteran_ssn IS NOT NULL").withColumns(
        {"step": F.col("extraction_timestamp"), "batch_ts": F.col("extraction_timestamp")})
    states = running_source_state(keyed, "veteran_ssn", VETERAN_FIELDS)
    # The time goes along as part of the key.
    at = states.withColumn("veteran_ssn", F.struct("veteran_ssn", "step"))
    seen = conflicts_from_pairs(at).select(F.col("veteran_ssn.veteran_ssn").alias("entity_id"), "conflict_type", "veteran_ssn.step")
    return seen.groupBy("entity_id", "conflict_type").agg(F.min("step").alias("first_seen"), F.max("step").alias("last_seen"))


def conflict_log(veterans: DataFrame, facilities: DataFrame) -> DataFrame:
    """Reconciliation log of both entity types: (entity_type, entity_id, conflict_type, first_seen, last_seen).

    Facilities keep no history, so theirs are those that stand now.
    """
    vets = veteran_conflict_log(veterans).select(F.lit("VETERAN").alias("entity_type"), "*")
    facs = staged_facilities(facilities).where("has_conflict").select(
        F.lit("FACILITY").alias("entity_type"), F.col("master_facility_id").alias("entity_id"),
        F.lit("FACILITY_ATTRIBUTE_MISMATCH").alias("conflict_type"), F.col("last_extract").alias("first_seen"), F.col("last_extract").alias("last_seen"))
    return vets.unionByName(facs)


def summarize_conflicts(log: DataFrame) -> DataFrame:
    agg = log.groupBy("entity_type", "conflict_type").agg(
        F.count(F.lit(1)).alias("conflicts"), F.count_distinct("entity_id").alias("entities"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return agg.select("*", share_pct("conflicts", over=["entity_type"]).alias("share_within_type_pct"))


def conflict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicts per entity type and kind: counts, entities, first and last seen, share."""
    ex = Extracts(spark, folder)
    return summarize_conflicts(conflict_log(ex.veteran_extracts, ex.facility_extracts))


def survivorship_breaks(staged: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per golden field: values that break the system-of-record rule (OMS value when present,
    else VEMS), compared null-safely against a stored staged table."""
    rules = {"first_name": upper_trim(F.coalesce("oms.first_name", "vems.first_name")),
             "last_name": upper_trim(F.coalesce("oms.last_name", "vems.last_name")),
             "date_of_birth": F.coalesce("oms.date_of_birth", "vems.date_of_birth"),
             "state": upper_trim(F.coalesce("oms.state", "vems.state"))}
    expected = pairs.select("veteran_ssn", *[v.alias(f"__e_{k}") for k, v in rules.items()])
    j = staged.join(expected, "veteran_ssn")
    return j.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("field"), (~F.col(k).eqNullSafe(F.col(f"__e_{k}"))).cast("int").alias("broken"))
        for k in rules])).alias("e")).groupBy("e.field").agg(
        F.sum("e.broken").alias("violations"), F.count(F.lit(1)).alias("checked"))


def verify_survivorship(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Count stored staged values that break the system-of-record rule, per field.

    ``target`` is the folder of an earlier `loads.stage_veterans`, which is checked as it
    is; without one the veterans are staged first.
    """
    target = target or scratch_path(spark, f"staged-veterans-{uuid4().hex}")
    staged = read_stored(spark, f"{target}/staged")
    if staged is None:
        stage_veterans(spark, folder, target)
        staged = read_stored(spark, f"{target}/staged")
    return survivorship_breaks(staged, veteran_pairs(Extracts(spark, folder).veteran_extracts))


def lineage_trace(dim_current: DataFrame, crosswalk: DataFrame, pairs: DataFrame, as_of=AS_OF) -> DataFrame:
    """Current golden row with its match, each source's newest record and its age in hours,
    and the latest conflict."""
    now = as_ts(f"{as_of} 00:00:00")

    def age(c):
        return (F.unix_micros(now.cast("timestamp")) - F.unix_micros(F.col(c).cast("timestamp"))) / 3.6e9

    src = pairs.select("veteran_ssn", F.col("oms.source_record_id").alias("oms_record_id_latest"),
                       F.col("oms.extraction_timestamp").alias("oms_extracted"),
                       F.col("vems.source_record_id").alias("vems_record_id_latest"),
                       F.col("vems.extraction_timestamp").alias("vems_extracted"))
    conflicts = conflicts_from_pairs(pairs).select("veteran_ssn", F.col("conflict_type").alias("latest_conflict"))
    xw = crosswalk.select(F.col("master_veteran_id").alias("veteran_ssn"), "match_method", "match_confidence")
    return (dim_current.join(xw, "veteran_ssn", "left").join(src, "veteran_ssn", "left")
            .join(conflicts, "veteran_ssn", "left")
            .withColumns({"oms_age_hours": age("oms_extracted"), "vems_age_hours": age("vems_extracted")}))


def veteran_lineage_trace(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Each current veteran with its crosswalk match, newest source records, their age and conflicts."""
    from examflow.plans.warehouse import veteran_dimension

    raw = Extracts(spark, folder).veteran_extracts
    dim = veteran_dimension(raw).where("is_current").select("veteran_ssn", "version_number", "record_hash",
                                                            "effective_start")
    return lineage_trace(dim, veteran_crosswalk(raw), veteran_pairs(raw), as_of)


def fingerprint(df: DataFrame, key: str, score: str, columns: list[str]) -> DataFrame:
    """Row count, distinct keys, mean score and an order-free content hash (the decimal sums
    of both halves of each row's MD5), in one aggregate."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    sums = [F.sum(F.conv(F.substring(digest, at, 16), 16, 10).cast("decimal(20,0)")).cast("string") for at in (1, 17)]
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"),
                  F.avg(score).cast("double").alias("mean_score"), F.concat_ws(":", *sums).alias("content_hash"))


def compare_fingerprints(old: DataFrame, new: DataFrame) -> DataFrame:
    o = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
    n = new.select(*[F.col(c).alias(f"new_{c}") for c in new.columns])
    j = with_scalars(o, n)
    return j.withColumn("identical", F.col("old_content_hash") == F.col("new_content_hash"))


def compare_table_fingerprints(spark: SparkSession, folder: str, old_cutoff="2025-06-30") -> DataFrame:
    """Fingerprints of the staged veterans loaded up to a cut-off batch and of the full load."""
    from examflow.plans.staging import STAGED_VETERAN_COLUMNS, staged_veterans

    raw = Extracts(spark, folder).veteran_extracts
    old = staged_veterans(raw.where(batch_date("batch_id") <= F.lit(old_cutoff).cast("date")))
    new = staged_veterans(raw)
    cols = list(STAGED_VETERAN_COLUMNS)
    return compare_fingerprints(fingerprint(old, "veteran_ssn", "dq_score", cols),
                                fingerprint(new, "veteran_ssn", "dq_score", cols))


def review_rows(staged: DataFrame, crosswalk: DataFrame, pairs: DataFrame, k: int = 100) -> DataFrame:
    """Veterans to review: quality score below 60, match confidence below 95, or a source
    conflict; the k most urgent of each kind (distributed top-k per kind)."""
    low = staged.where(F.col("dq_score") < 60).orderBy("dq_score", "veteran_ssn").limit(k).select(
        F.lit("LOW_SCORE").alias("kind"), "veteran_ssn", F.col("dq_score").cast("double").alias("measure"),
        F.col("dq_issues").alias("detail"))
    weak = crosswalk.where(F.col("match_confidence") < 95).orderBy("match_confidence", "master_veteran_id").limit(k).select(
        F.lit("LOW_CONFIDENCE").alias("kind"), F.col("master_veteran_id").alias("veteran_ssn"),
        F.col("match_confidence").cast("double").alias("measure"), F.col("match_method").alias("detail"))
    conf = conflicts_from_pairs(pairs).orderBy("veteran_ssn").limit(k).select(
        F.lit("CONFLICT").alias("kind"), "veteran_ssn", F.lit(None).cast("double").alias("measure"),
        F.col("conflict_type").alias("detail"))
    return low.unionByName(weak).unionByName(conf)


def veteran_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Staged veterans to review: low quality, weak matches and source conflicts (100 each)."""
    raw = Extracts(spark, folder).veteran_extracts
    pairs = veteran_pairs(raw)
    return review_rows(golden_veterans(pairs), veteran_crosswalk(raw), pairs)


def remediate(staged: DataFrame) -> DataFrame:
    """Fix what can be fixed, reject the rest: ratings are clamped into 0..100 (a NULL stays
    NULL), a missing state becomes UNKNOWN, an email without '@' is dropped; rows without
    both names are REJECTED. ``action`` tells FIXED, REJECTED or UNCHANGED."""
    raw = F.col("__raw_rating")
    clamped = F.when(raw < 0, 0).when(raw > 100, 100).otherwise(raw)
    email_ok = F.col("email").contains("@")
    fixes = [F.when(raw.isNotNull() & ~raw.between(0, 100), F.lit("rating clamped")),
             F.when(F.col("state").isNull(), F.lit("state defaulted")),
             F.when(F.col("email").isNotNull() & ~email_ok, F.lit("email dropped"))]
    note = F.concat_ws("; ", *fixes)
    reject = F.col("first_name").isNull() | F.col("last_name").isNull()
    return staged.select(
        "veteran_ssn", "first_name", "last_name", clamped.alias("disability_rating"),
        F.coalesce("state", F.lit("UNKNOWN")).alias("state"), F.when(email_ok, F.col("email")).alias("email"),
        F.when(reject, "REJECTED").when(F.length(note) > 0, "FIXED").otherwise("UNCHANGED").alias("action"),
        F.when(F.length(note) > 0, note).alias("remediation"))


def remediate_veterans(spark: SparkSession, folder: str) -> DataFrame:
    """Staged veterans with clamped ratings and placeholders, and rows to reject."""
    return remediate(golden_veterans(veteran_pairs(Extracts(spark, folder).veteran_extracts)))


def staged_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per staged table: rows and score statistics, rows per score band and conflicts."""
    parts = []
    for name, df in tables.items():
        conflict = F.col("has_conflict") if "has_conflict" in df.columns else F.lit(False)
        s = F.col("dq_score")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"), F.avg(s).cast("double").alias("mean_score"), F.min(s).alias("min_score"),
            F.max(s).alias("max_score"), F.count(F.when(s >= 90, 1)).alias("score_90_plus"),
            F.count(F.when((s >= 80) & (s < 90), 1)).alias("score_80_89"),
            F.count(F.when((s >= 70) & (s < 80), 1)).alias("score_70_79"),
            F.count(F.when(s < 70, 1)).alias("score_under_70"),
            F.count(F.when(conflict, 1)).alias("conflicts")).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Score statistics, bands and conflicts for each staged entity table."""
    from examflow.plans.staging import staged_evaluators, staged_veterans

    ex = Extracts(spark, folder)
    vets = staged_veterans(ex.veteran_extracts)
    conflicts = conflicts_from_pairs(veteran_pairs(ex.veteran_extracts)).select("veteran_ssn").withColumn(
        "has_conflict", F.lit(True))
    vets = vets.join(conflicts, "veteran_ssn", "left").withColumn("has_conflict", F.coalesce("has_conflict", F.lit(False)))
    return staged_summary({"stg_veterans": vets, "stg_evaluators": staged_evaluators(ex.evaluator_extracts, ex.code_mappings),
                           "stg_facilities": staged_facilities(ex.facility_extracts)})


def quality_grades(results: DataFrame) -> DataFrame:
    """Per table: a score per quality dimension (100 less the mean failure share), the overall
    score and a grade A-F at 95, 85, 75, 65."""
    dims = ["ACCURACY", "COMPLETENESS", "CONSISTENCY", "TIMELINESS", "UNIQUENESS", "VALIDITY"]
    scored = results.withColumn("score", F.greatest(F.lit(0.0), 100 - F.col("failure_pct")))
    p = scored.groupBy("table_name").pivot("quality_dimension", dims).agg(F.avg("score"))
    overall = scored.groupBy("table_name").agg(F.avg("score").alias("overall_score"))
    g = F.col("overall_score")
    return p.join(overall, "table_name").withColumn(
        "grade", first_match([(g >= 95, "A"), (g >= 85, "B"), (g >= 75, "C"), (g >= 65, "D")], "F"))


def table_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores per table and dimension from the seeded rules, graded A to F."""
    return quality_grades(run_quality_rules(spark, folder))


def scorecard(results: DataFrame) -> DataFrame:
    """Per quality dimension and severity: rules, passes and pass rate, graded."""
    agg = results.groupBy("quality_dimension", "severity").agg(
        F.count(F.lit(1)).alias("rules"), F.count(F.when(F.col("status") == "PASS", 1)).alias("passed"))
    rate = ratio(F.col("passed") * 100, F.col("rules"))
    return agg.withColumn("pass_rate", rate).withColumn(
        "grade", first_match([(rate >= 95, "EXCELLENT"), (rate >= 85, "GOOD"), (rate >= 75, "FAIR")], "POOR"))


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Pass rate of the seeded rules per dimension and severity, graded."""
    return scorecard(run_quality_rules(spark, folder))


def health_checks(batches: DataFrame, runs: DataFrame, crosswalk: DataFrame, conflicts: DataFrame, dim: DataFrame,
                  as_of=AS_OF) -> DataFrame:
    """One row per check: batch age, failed batches and failed runs over 7 days, weak matches,
    conflicts and current dimension rows, each with OK, WARNING or CRITICAL."""
    now = as_ts(f"{as_of} 00:00:00")
    week = now - F.expr("INTERVAL 7 DAYS")
    b = batches.agg(
        ((F.unix_micros(now.cast("timestamp")) - F.unix_micros(
            F.max(F.when(F.col("batch_status") == "COMPLETED", F.col("batch_end_timestamp"))).cast("timestamp"))) / 3.6e9
         ).alias("hours_since_batch"),
        F.count(F.when((F.col("batch_status") == "FAILED") & (F.col("batch_start_timestamp") >= week), 1)).alias("failed_batches"))
    r = runs.agg(F.count(F.when((F.col("execution_status") == "FAILED") & (F.col("execution_start_time") >= week), 1)).alias(
        "failed_runs"))
    x = crosswalk.agg(F.count(F.when(F.col("match_confidence") < 95, 1)).alias("weak_matches"))
    c = conflicts.agg(F.count(F.lit(1)).alias("conflicts"))
    d = dim.agg(F.count(F.when(F.col("is_current"), 1)).alias("current_rows"))
    one = with_scalars(b, r, x, c, d)
    checks = [("BATCH_AGE_HOURS", "hours_since_batch", 26, 48), ("FAILED_BATCHES_7D", "failed_batches", 0, 5),
              ("FAILED_RUNS_7D", "failed_runs", 0, 10), ("WEAK_MATCHES", "weak_matches", 1000, 10000),
              ("CONFLICTS", "conflicts", 1000, 10000), ("CURRENT_DIMENSION_ROWS", "current_rows", None, None)]
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(c).cast("double").alias("value"),
                 (F.when(F.col(c) > hi, "CRITICAL").when(F.col(c) > lo, "WARNING").otherwise("OK") if lo is not None
                  else F.when(F.col(c) > 0, "OK").otherwise("CRITICAL")).alias("status"))
        for n, c, lo, hi in checks])).alias("e"))
    return rows.select("e.*")


def warehouse_health(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Pipeline health checks across batches, runs, matching, conflicts and the veteran dimension."""
    from examflow.plans.warehouse import veteran_dimension

    ex = Extracts(spark, folder)
    raw = ex.veteran_extracts
    return health_checks(ex.batch_control, ex.run_history, veteran_crosswalk(raw), conflicts_from_pairs(veteran_pairs(raw)),
                         veteran_dimension(raw), as_of)


def batch_checks(spark: SparkSession, folder: str, batch_day: str | None = None) -> DataFrame:
    """Checks after one batch date: the crosswalk is not empty, the mean veteran score is 80
    or more, conflicts stay under 1,000, and no request closed that day breached its SLA."""
    from examflow.plans.requests import request_state
    from examflow.plans.staging import staged_veterans

    ex = Extracts(spark, folder)
    day = batch_day or ex.batch_control.agg(F.max(batch_date("batch_id"))).first()[0]

    def upto(df):
        return df.where(batch_date("batch_id") <= F.lit(str(day)).cast("date"))

    vets = upto(ex.veteran_extracts)
    state = request_state(upto(ex.exam_request_extracts), ex.code_mappings, day)
    one = with_scalars(
        veteran_crosswalk(vets).agg(F.count(F.lit(1)).alias("crosswalk_rows")),
        staged_veterans(vets).agg(F.avg("dq_score").alias("mean_score")),
        conflicts_from_pairs(veteran_pairs(vets)).agg(F.count(F.lit(1)).alias("conflicts")),
        state.where(F.col("request_closed_date") == F.lit(str(day)).cast("date")).agg(
            F.count(F.when(F.col("sla_met") == F.lit(False), 1)).alias("breaches_today")))
    checks = [("CROSSWALK_NOT_EMPTY", "crosswalk_rows", F.col("crosswalk_rows") > 0),
              ("MEAN_SCORE_80_PLUS", "mean_score", F.col("mean_score") >= 80),
              ("CONFLICTS_UNDER_1000", "conflicts", F.col("conflicts") < 1000),
              ("NO_BREACHES_TODAY", "breaches_today", F.col("breaches_today") == 0)]
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(c).cast("double").alias("value"),
                 F.when(ok, "PASS").otherwise("FAIL").alias("status")) for n, c, ok in checks])).alias("e")).select(
        F.lit(str(day)).cast("date").alias("batch_date"), "e.*")


def batch_validation(spark: SparkSession, folder: str, batch_day: str | None = None) -> DataFrame:
    """Validation of the load up to one batch date (the latest by default)."""
    return batch_checks(spark, folder, batch_day)
