"""Staging: match records of the two source systems and build golden rows.

Per entity, each source's newest record is packed into one struct column
(``oms`` and ``vems``) with a single partial-aggregating ``groupBy``; the
golden row is then plain column logic over the two structs. The same
builders serve the one-shot staging jobs and the batch-by-batch replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import (
    blank_to_null,
    clean_ssn,
    clean_zip,
    default_country,
    digits_only,
    in_range,
    lower_trim,
    mask_ssn,
    record_hash,
    upper_trim,
)
from examflow.functions.dates import as_date, hours_between
from examflow.functions.scoring import EVALUATOR_RULES, FACILITY_RULES, VETERAN_RULES, issues, score
from examflow.functions.identity import age_at, business_key, display_name, full_address, years_of_service
from examflow.operators.joins import enrich, lookup_band, map_codes, with_scalars
from examflow.operators.latest import latest_per_key, source_rank
from examflow.operators.stats import share_pct
from examflow.sources.reference import priority_groups, rating_categories
from examflow.sources.tables import Extracts

AS_OF = "2026-01-15"

VETERAN_FIELDS = (
    "source_record_id", "first_name", "last_name", "date_of_birth", "email", "phone_primary", "state",
    "zip_code", "country", "disability_rating", "service_connected_flag", "combat_veteran_flag", "service_branch",
)


def _source_struct(fields, source: str) -> Column:
    """Struct of a source's row, ordered by extraction time first, NULL for other sources."""
    return F.when(
        F.col("source_system") == source,
        F.struct(F.col("extraction_timestamp"), *[F.col(f) for f in fields]),
    )


def veteran_pairs(raw: DataFrame, fields: tuple[str, ...] = VETERAN_FIELDS) -> DataFrame:
    """Per cleaned SSN: the newest OMS row and the newest VEMS row as structs."""
    keyed = raw.withColumn("veteran_ssn", clean_ssn("veteran_ssn")).where(F.col("veteran_ssn").isNotNull())
    return keyed.groupBy("veteran_ssn").agg(
        F.max(_source_struct(fields, "OMS")).alias("oms"),
        F.max(_source_struct(fields, "VEMS")).alias("vems"),
    )


def _pick(field: str) -> Column:
    """OMS value when present, else VEMS."""
    return F.coalesce(F.col(f"oms.{field}"), F.col(f"vems.{field}"))


def _newer(field: str) -> Column:
    """Value of the newer source row, falling back to the other when NULL (OMS wins equal times)."""
    vems_newer = F.col("oms").isNull() | (
        F.col("vems").isNotNull() & (F.col("vems.extraction_timestamp") > F.col("oms.extraction_timestamp"))
    )
    return F.when(vems_newer, F.coalesce(F.col(f"vems.{field}"), F.col(f"oms.{field}"))).otherwise(
        F.coalesce(F.col(f"oms.{field}"), F.col(f"vems.{field}"))
    )


def golden_veterans(pairs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Golden veteran row from the (oms, vems) structs: survivorship, cleansing, hash, score."""
    raw_first, raw_last, raw_dob = _pick("first_name"), _pick("last_name"), _pick("date_of_birth")
    raw_rating, raw_email, raw_phone = _pick("disability_rating"), _newer("email"), _newer("phone_primary")
    g = pairs.select(
        *extra,
        "veteran_ssn",
        upper_trim(raw_first).alias("first_name"),
        upper_trim(raw_last).alias("last_name"),
        raw_dob.alias("date_of_birth"),
        lower_trim(raw_email).alias("email"),
        digits_only(raw_phone).alias("phone"),
        upper_trim(_pick("state")).alias("state"),
        clean_zip(_pick("zip_code")).alias("zip_code"),
        default_country(_pick("country")).alias("country"),
        in_range(raw_rating, 0, 100).alias("disability_rating"),
        raw_rating.alias("__raw_rating"),
        F.when(F.col("oms").isNotNull(), "OMS").otherwise("VEMS").alias("primary_source"),
        (F.col("oms").isNotNull().cast("int") + F.col("vems").isNotNull().cast("int")).alias("source_count"),
        record_hash(raw_first, raw_last, raw_dob, raw_rating, raw_email, raw_phone).alias("record_hash"),
        _pick("service_connected_flag").alias("service_connected_flag"),
        _pick("combat_veteran_flag").alias("combat_veteran_flag"),
        upper_trim(_pick("service_branch")).alias("service_branch"),
    )
    return g.withColumns({"dq_score": score(VETERAN_RULES), "dq_issues": issues(VETERAN_RULES)})


STAGED_VETERAN_COLUMNS = (
    "veteran_ssn", "first_name", "last_name", "date_of_birth", "email", "phone", "state", "zip_code",
    "country", "disability_rating", "primary_source", "source_count", "dq_score", "dq_issues", "record_hash",
)


def staged_veterans(raw: DataFrame) -> DataFrame:
    return golden_veterans(veteran_pairs(raw))


# ---------------------------------------------------------------- crosswalk and conflicts

def veteran_crosswalk(raw: DataFrame) -> DataFrame:
    """SSN crosswalk: one master per cleaned SSN with each source's newest record id."""
    p = veteran_pairs(raw)
    both = F.col("oms").isNotNull() & F.col("vems").isNotNull()
    return p.select(
        F.col("veteran_ssn").alias("master_veteran_id"),
        F.col("oms.source_record_id").alias("oms_record_id"),
        F.col("vems.source_record_id").alias("vems_record_id"),
        F.when(both, "SSN_EXACT_MATCH").when(F.col("oms").isNotNull(), "SSN_OMS_ONLY").otherwise("SSN_VEMS_ONLY").alias(
            "match_method"
        ),
        F.when(both, 100).otherwise(90).cast("decimal(5,2)").alias("match_confidence"),
    )


def upsert_crosswalk(existing: DataFrame, new: DataFrame, key: str = "master_veteran_id") -> DataFrame:
    """Merge a fresh crosswalk into the stored one: a known source id survives when the new one
    is NULL, method and confidence are refreshed, and new masters are inserted."""
    e, n = existing.alias("e"), new.alias("n")
    j = e.join(n, key, "full")
    oms = F.coalesce(F.col("n.oms_record_id"), F.col("e.oms_record_id"))
    vems = F.coalesce(F.col("n.vems_record_id"), F.col("e.vems_record_id"))
    both = oms.isNotNull() & vems.isNotNull()
    return j.select(
        key,
        oms.alias("oms_record_id"),
        vems.alias("vems_record_id"),
        F.when(both, "SSN_EXACT_MATCH").when(oms.isNotNull(), "SSN_OMS_ONLY").otherwise("SSN_VEMS_ONLY").alias("match_method"),
        F.when(both, 100).otherwise(90).cast("decimal(5,2)").alias("match_confidence"),
    )


def conflicts_from_pairs(pairs: DataFrame) -> DataFrame:
    """First disagreement per veteran: rating, else birth date; OMS value survives."""
    def differs(f):
        return F.col(f"oms.{f}").isNotNull() & F.col(f"vems.{f}").isNotNull() & (F.col(f"oms.{f}") != F.col(f"vems.{f}"))

    rating, dob = differs("disability_rating"), differs("date_of_birth")
    kind = F.when(rating, "RATING_MISMATCH").when(dob, "BIRTH_DATE_MISMATCH")
    oms_v = F.when(rating, F.col("oms.disability_rating").cast("string")).otherwise(F.col("oms.date_of_birth").cast("string"))
    vems_v = F.when(rating, F.col("vems.disability_rating").cast("string")).otherwise(F.col("vems.date_of_birth").cast("string"))
    return pairs.where(rating | dob).select(
        "veteran_ssn", kind.alias("conflict_type"), oms_v.alias("oms_value"), vems_v.alias("vems_value"),
        oms_v.alias("resolved_value"), F.lit("PREFER_OMS").alias("resolution_method"),
    )


def veteran_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and birth-date disagreements between the two sources, with the surviving value."""
    return conflicts_from_pairs(veteran_pairs(Extracts(spark, folder).veteran_extracts))


COMPARED_FIELDS = {
    "first_name": upper_trim,
    "last_name": upper_trim,
    "date_of_birth": None,
    "disability_rating": None,
    "email": lower_trim,
}


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Per veteran and field: MATCH, MISSING_IN_OMS, MISSING_IN_VEMS or MISMATCH, and the winner."""
    entries = []
    for field, fn in COMPARED_FIELDS.items():
        o, v = F.col(f"oms.{field}"), F.col(f"vems.{field}")
        if fn is not None:
            o, v = fn(o), fn(v)
        entries.append(F.struct(F.lit(field).alias("field"), o.cast("string").alias("o"), v.cast("string").alias("v")))
    long = pairs.select("veteran_ssn", F.explode(F.array(*entries)).alias("e"))
    o, v = F.col("e.o"), F.col("e.v")
    status = F.when(o.isNull(), "MISSING_IN_OMS").when(v.isNull(), "MISSING_IN_VEMS").when(o == v, "MATCH").otherwise("MISMATCH")
    return long.select(
        "veteran_ssn", F.col("e.field").alias("field"), status.alias("status"), o.alias("oms_value"),
        v.alias("vems_value"), F.when(o.isNotNull(), "OMS").otherwise("VEMS").alias("winner"),
    )


def compare_veteran_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Field-by-field comparison of the two sources for every veteran."""
    return compare_pairs(veteran_pairs(Extracts(spark, folder).veteran_extracts))


# ---------------------------------------------------------------- veteran reports

def priority_group(rating: Column, connected: Column, combat: Column) -> Column:
    """Enrolment priority group, first rule that holds; a NULL input fails its test."""
    c = F.coalesce(connected, F.lit(False))
    return (
        F.when(c & (rating >= 50), 1)
        .when(c & rating.between(30, 40), 2)
        .when(c & rating.between(10, 20), 3)
        .when(F.coalesce(combat, F.lit(False)), 6)
        .otherwise(8)
        .cast("int")
    )


def veteran_priority_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment priority group of each staged veteran."""
    g = staged_veterans(Extracts(spark, folder).veteran_extracts)
    return g.select(
        "veteran_ssn",
        priority_group(F.col("disability_rating"), F.col("service_connected_flag"), F.col("combat_veteran_flag")).alias(
            "priority_group"
        ),
    )


PROFILE_FIELDS = (*VETERAN_FIELDS, "veteran_va_id", "middle_name", "address_line1", "city", "service_start_date",
                  "service_end_date")


def profile_veterans(raw: DataFrame, categories: DataFrame, groups: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per staged veteran: business key, display name, address, age and years of service,
    the rating category in force and the priority group with its copay terms.

    Identity fields follow the system-of-record rule (OMS when present, else VEMS). Both
    lookups are broadcast joins against small, size-checked reference tables.
    """
    p = veteran_pairs(raw, PROFILE_FIELDS)
    rating = in_range(_pick("disability_rating"), 0, 100)
    g = p.select(
        business_key(_pick("veteran_va_id"), F.col("veteran_ssn")).alias("veteran_id"),
        "veteran_ssn",
        display_name(_pick("last_name"), _pick("first_name"), _pick("middle_name")).alias("full_name"),
        full_address(_pick("address_line1"), _pick("city"), _pick("state"), clean_zip(_pick("zip_code"))).alias("full_address"),
        age_at(_pick("date_of_birth"), as_of).alias("age"),
        years_of_service(_pick("service_start_date"), _pick("service_end_date"), as_of).alias("years_of_service"),
        rating.alias("disability_rating"),
        priority_group(rating, _pick("service_connected_flag"), _pick("combat_veteran_flag")).alias("priority_group"),
    )
    g = lookup_band(g, "disability_rating", categories, as_of, attrs=("category_label", "benefit_tier"))
    g = enrich(g, "priority_group", groups, "priority_group",
               ("group_name", "copay_required", "income_limits_apply", "pharmacy_copay_tier", "inpatient_copay_tier"))
    return g.withColumnRenamed("category_label", "rating_category").withColumnRenamed("group_name", "priority_group_name")


def veteran_profiles(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Profile of every staged veteran with rating category and priority-group copay terms."""
    return profile_veterans(Extracts(spark, folder).veteran_extracts, rating_categories(spark), priority_groups(spark), as_of)


def masked_veterans(staged: DataFrame, role: str = "PARTIAL", state: str | None = None) -> DataFrame:
    """Per-role extract: SSN in full, last four digits or hidden; rows of one state or all."""
    df = staged if state is None else staged.where(F.col("state") == state)
    return df.select(
        mask_ssn("veteran_ssn", role.upper()).alias("veteran_ssn_display"), "first_name", "last_name", "state",
        "disability_rating",
    )


def publish_masked_veterans(spark: SparkSession, folder: str, role: str = "PARTIAL", state: str | None = None) -> DataFrame:
    """Masked extract of staged veterans for one role and state."""
    return masked_veterans(staged_veterans(Extracts(spark, folder).veteran_extracts), role, state)


def score_band(c: Column) -> Column:
    return (
        F.when(c >= 90, "EXCELLENT").when(c >= 80, "GOOD").when(c >= 70, "FAIR").when(c >= 60, "POOR").otherwise("CRITICAL")
    )


def veteran_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of staged veterans in each quality score band."""
    g = staged_veterans(Extracts(spark, folder).veteran_extracts)
    agg = g.groupBy(score_band(F.col("dq_score")).alias("band")).agg(F.count(F.lit(1)).alias("veterans"))
    return agg.select("band", "veterans", share_pct("veterans").alias("share_pct"))


def issue_counts(staged: DataFrame, k: int = 50) -> DataFrame:
    """Occurrences of each issue in the issue lists, as a share of all rows; first k."""
    total = staged.agg(F.count(F.lit(1)).alias("__n"))
    items = staged.select(F.explode(F.split(F.col("dq_issues"), ";")).alias("issue")).select(F.trim("issue").alias("issue"))
    counts = items.where(F.length("issue") > 0).groupBy("issue").agg(F.count(F.lit(1)).alias("occurrences"))
    return (
        with_scalars(counts, total)
        .select("issue", "occurrences", (F.col("occurrences") * 100.0 / F.col("__n")).alias("pct_of_rows"))
        .orderBy(F.col("occurrences").desc(), F.col("issue"))
        .limit(k)
    )


def veteran_issue_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each data quality issue occurs among staged veterans (top 50)."""
    return issue_counts(staged_veterans(Extracts(spark, folder).veteran_extracts))


def match_summary(crosswalk: DataFrame) -> DataFrame:
    agg = crosswalk.groupBy("match_method").agg(
        F.count(F.lit(1)).alias("masters"),
        F.avg(F.col("match_confidence").cast("double")).alias("mean_confidence"),
        F.min(F.col("match_confidence").cast("double")).alias("min_confidence"),
        F.max(F.col("match_confidence").cast("double")).alias("max_confidence"),
    )
    return agg.select("*", share_pct("masters").alias("share_pct"))


def match_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Veteran match summary: exact and one-sided matches with confidence statistics."""
    return match_summary(veteran_crosswalk(Extracts(spark, folder).veteran_extracts))


def volume_reconciliation(raw: DataFrame) -> DataFrame:
    """Raw against staged counts per source; a merged golden row counts toward each contributor."""
    raw_counts = raw.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(clean_ssn("veteran_ssn")).alias("raw_keys")
    )
    g = golden_veterans(veteran_pairs(raw), extra=("oms", "vems"))
    contrib = g.select(
        "dq_score",
        F.explode(F.array_compact(F.array(
            F.when(F.col("oms").isNotNull(), F.lit("OMS")), F.when(F.col("vems").isNotNull(), F.lit("VEMS"))
        ))).alias("source_system"),
    )
    staged = contrib.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.avg("dq_score").cast("double").alias("mean_dq_score")
    )
    return raw_counts.join(staged, "source_system", "left").select(
        "source_system", "raw_rows", "raw_keys", F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
        (F.col("raw_keys") - F.coalesce("staged_rows", F.lit(0))).alias("missing_keys"), "mean_dq_score",
    )


def reconcile_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against staged veteran counts per source."""
    return volume_reconciliation(Extracts(spark, folder).veteran_extracts)


# ---------------------------------------------------------------- evaluators

EVALUATOR_FIELDS = (
    "source_record_id", "first_name", "last_name", "specialty", "credentials", "evaluator_license_number",
    "license_expiration_date", "va_certified_flag", "active_flag",
)


def evaluator_pairs(raw: DataFrame) -> DataFrame:
    keyed = raw.withColumn("evaluator_npi", blank_to_null("evaluator_npi")).where(F.col("evaluator_npi").isNotNull())
    return keyed.groupBy("evaluator_npi").agg(
        F.max(_source_struct(EVALUATOR_FIELDS, "OMS")).alias("oms"),
        F.max(_source_struct(EVALUATOR_FIELDS, "VEMS")).alias("vems"),
    )


def golden_evaluators(pairs: DataFrame, mappings: DataFrame, as_of=AS_OF, extra: tuple[str, ...] = ()) -> DataFrame:
    """Golden evaluator: VEMS primary for names, specialty, credentials and flags; licence from OMS."""
    def vems_first(f):
        return F.coalesce(F.col(f"vems.{f}"), F.col(f"oms.{f}"))

    spec_source = F.when(F.col("vems.specialty").isNotNull(), "VEMS").otherwise("OMS")
    g = pairs.select(
        *extra,
        "evaluator_npi",
        vems_first("first_name").alias("first_name"),
        vems_first("last_name").alias("last_name"),
        vems_first("specialty").alias("__specialty"),
        spec_source.alias("__spec_source"),
        vems_first("credentials").alias("credentials"),
        F.coalesce(F.col("oms.evaluator_license_number"), F.col("vems.evaluator_license_number")).alias("license_number"),
        vems_first("license_expiration_date").alias("license_expiration_date"),
        vems_first("va_certified_flag").alias("va_certified_flag"),
        vems_first("active_flag").alias("active_flag"),
        F.when(F.col("vems").isNotNull(), "VEMS").otherwise("OMS").alias("primary_source"),
    )
    g = map_codes(g, mappings, "SPECIALTY", "__specialty", "specialty_code", source_col="__spec_source")
    g = g.withColumn(
        "license_expired",
        F.when(F.col("license_expiration_date").isNotNull(), F.col("license_expiration_date") < as_date(as_of)),
    )
    return g.withColumn("dq_score", score(EVALUATOR_RULES)).drop("__specialty", "__spec_source")


STAGED_EVALUATOR_COLUMNS = (
    "evaluator_npi", "first_name", "last_name", "specialty_code", "credentials", "license_number",
    "license_expiration_date", "license_expired", "va_certified_flag", "active_flag", "primary_source", "dq_score",
)


def staged_evaluators(raw: DataFrame, mappings: DataFrame, as_of=AS_OF) -> DataFrame:
    return golden_evaluators(evaluator_pairs(raw), mappings, as_of)


def stage_evaluators(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """One golden evaluator per NPI with standard specialty, licence flags and quality score."""
    ex = Extracts(spark, folder)
    return staged_evaluators(ex.evaluator_extracts, ex.code_mappings, as_of).select(*STAGED_EVALUATOR_COLUMNS)


# ---------------------------------------------------------------- facilities

FACILITY_FIELDS = (
    "facility_code", "facility_name", "facility_type", "address_line1", "city", "state", "zip_code", "phone",
    "email", "time_zone", "operating_hours", "active_flag", "extraction_timestamp",
)


def latest_facility_records(raw: DataFrame) -> DataFrame:
    """Newest row per (source_system, source_record_id), with the upper-trimmed name."""
    latest = latest_per_key(raw, ["source_system", "source_record_id"], [F.col("extraction_timestamp")], FACILITY_FIELDS)
    return latest.withColumn("__name", upper_trim("facility_name"))


def match_facilities(records: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Pair OMS and VEMS facility records: by code first, then by name among the rest;
    each record joins at most one match. Returns (oms, vems, match_method, confidence).

    Each pass ranks a source's records sharing a key by record id; the k-th OMS record of
    a key and the k-th VEMS record of that key fill one slot, so a pass is one window and
    one aggregate, with no join and no pairing beyond one record per source in a slot.
    A NULL key pairs with nothing.
    """
    g = list(group)
    cols = [c for c in records.columns if c != "source_system" and c not in g]
    rec = records.select(*g, "source_system", F.struct(*cols).alias("r"))

    def slots(df: DataFrame, key: str) -> DataFrame:
        from pyspark.sql import Window

        w = Window.partitionBy(*g, F.col(f"r.{key}"), "source_system").orderBy(F.col("r.source_record_id"))
        ranked = df.withColumn("__k", F.row_number().over(w)).withColumns({
            "__key": F.col(f"r.{key}"),
            # A record without a key sits alone in its slot.
            "__solo": F.when(F.col(f"r.{key}").isNull(),
                             F.concat_ws("|", F.col("source_system"), F.col("r.source_record_id"))),
        })
        return ranked.groupBy(*g, "__key", "__k", "__solo").agg(
            F.max(F.when(F.col("source_system") == "OMS", F.col("r"))).alias("oms"),
            F.max(F.when(F.col("source_system") == "VEMS", F.col("r"))).alias("vems"),
        ).drop("__key", "__k", "__solo")

    both = F.col("oms").isNotNull() & F.col("vems").isNotNull()
    by_code = slots(rec, "facility_code")
    rest = by_code.where(~both).select(
        *g, F.when(F.col("oms").isNotNull(), "OMS").otherwise("VEMS").alias("source_system"),
        F.coalesce("oms", "vems").alias("r"))
    by_name = slots(rest, "__name")
    method = F.when(both, "NAME_MATCH").when(F.col("oms").isNotNull(), "OMS_ONLY").otherwise("VEMS_ONLY")
    out = by_code.where(both).withColumn("match_method", F.lit("CODE_MATCH")).unionByName(
        by_name.withColumn("match_method", method))
    conf = F.when(F.col("match_method") == "CODE_MATCH", 100).when(F.col("match_method") == "NAME_MATCH", 95).otherwise(90)
    return out.withColumn("match_confidence", conf.cast("int"))


def golden_facilities(pairs: DataFrame) -> DataFrame:
    """Golden facility: OMS primary for identity and address, VEMS for operations."""
    def oms_first(f):
        return F.coalesce(F.col(f"oms.{f}"), F.col(f"vems.{f}"))

    def vems_first(f):
        return F.coalesce(F.col(f"vems.{f}"), F.col(f"oms.{f}"))

    def differs(a, b):
        return a.isNotNull() & b.isNotNull() & (a != b)

    master = F.coalesce(F.col("oms.facility_code"), F.col("vems.facility_code"),
                        F.concat(F.lit("VEMS-"), F.col("vems.source_record_id")))
    keep = [c for c in pairs.columns if c not in ("oms", "vems", "match_method", "match_confidence")]
    g = pairs.select(
        *keep,
        master.alias("master_facility_id"),
        oms_first("facility_code").alias("facility_code"),
        oms_first("facility_name").alias("facility_name"),
        oms_first("facility_type").alias("facility_type"),
        oms_first("address_line1").alias("address_line1"),
        oms_first("city").alias("city"),
        oms_first("state").alias("state"),
        oms_first("zip_code").alias("zip_code"),
        oms_first("phone").alias("phone"),
        oms_first("email").alias("email"),
        vems_first("time_zone").alias("time_zone"),
        vems_first("operating_hours").alias("operating_hours"),
        oms_first("active_flag").alias("active_flag"),
        "match_method",
        "match_confidence",
        (differs(F.col("oms.state"), F.col("vems.state")) | differs(F.col("oms.__name"), F.col("vems.__name"))).alias(
            "has_conflict"
        ),
        F.greatest(F.col("oms.extraction_timestamp"), F.col("vems.extraction_timestamp")).alias("last_extract"),
    )
    return g.withColumn("dq_score", score(FACILITY_RULES))


STAGED_FACILITY_COLUMNS = (
    "master_facility_id", "facility_code", "facility_name", "facility_type", "city", "state", "time_zone",
    "active_flag", "match_method", "match_confidence", "has_conflict", "dq_score",
)


def staged_facilities(raw: DataFrame) -> DataFrame:
    return golden_facilities(match_facilities(latest_facility_records(raw)))


def stage_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities matched across sources by code or name, one golden row each."""
    return staged_facilities(Extracts(spark, folder).facility_extracts).select(*STAGED_FACILITY_COLUMNS)


# ---------------------------------------------------------------- evaluations, appointments, QA

def staged_evaluations(raw: DataFrame) -> DataFrame:
    """One cleansed row per (evaluation, condition) from its newest extract (OMS wins ties)."""
    order = [F.col("extraction_timestamp"), source_rank("OMS"), F.col("source_record_id")]
    latest = latest_per_key(raw, ["evaluation_id", "medical_condition_code"], order)
    return latest.select(
        "evaluation_id", "medical_condition_code", "exam_request_id", "evaluator_npi", "facility_code",
        "evaluation_type", "evaluation_date", "evaluation_duration_minutes",
        F.coalesce("telehealth_flag", F.lit(False)).alias("telehealth_flag"),
        F.coalesce("sufficient_exam_flag", F.lit(True)).alias("sufficient_exam_flag"),
        "report_completeness_score", "evaluation_cost_amount",
        upper_trim("qa_outcome").alias("qa_outcome"),
        F.col("report_delivered_to_va_date").isNotNull().alias("is_delivered"),
        F.col("recommended_rating_percentage").isNotNull().alias("has_rating"),
        record_hash("evaluation_id", "medical_condition_code", "evaluation_date", "evaluator_npi",
                    "evaluation_cost_amount").alias("record_hash"),
        "recommended_rating_percentage", "veteran_ssn", "report_delivered_to_va_date", "source_system",
    )


STAGED_EVALUATION_COLUMNS = (
    "evaluation_id", "medical_condition_code", "exam_request_id", "evaluator_npi", "facility_code",
    "evaluation_type", "evaluation_date", "evaluation_duration_minutes", "telehealth_flag",
    "sufficient_exam_flag", "report_completeness_score", "evaluation_cost_amount", "qa_outcome",
    "is_delivered", "has_rating", "record_hash",
)


def stage_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    """One cleansed row per evaluation and condition with defaults, flags and hash."""
    return staged_evaluations(Extracts(spark, folder).evaluation_extracts).select(*STAGED_EVALUATION_COLUMNS)


def appointment_events(raw: DataFrame, mappings: DataFrame) -> DataFrame:
    """Distinct (appointment, standard status) events from their newest row, numbered per
    appointment by event date, then first extraction time, then status."""
    mapped = map_codes(raw, mappings, "APPOINTMENT_STATUS", "appointment_status", "event_status")
    order = [F.col("extraction_timestamp"), F.col("source_record_id")]
    fields = ["exam_request_id", "appointment_date", "scheduled_date", "cancelled_date", "no_show_flag",
              "previous_appointment_id", "facility_code", "cancelled_by", "source_system"]
    ev = mapped.groupBy("appointment_id", "event_status").agg(
        F.max(F.struct(*order, *[F.col(f) for f in fields])).alias("__r"),
        F.min("extraction_timestamp").alias("first_extracted"),
    ).select("appointment_id", "event_status", "first_extracted", *[F.col(f"__r.{f}").alias(f) for f in fields])
    s = F.col("event_status")
    ev = ev.withColumn(
        "event_date",
        F.when(s == "CANCELLED", F.col("cancelled_date"))
        .when(s.isin("COMPLETED", "NO_SHOW"), F.col("appointment_date"))
        .otherwise(F.col("scheduled_date")),
    )
    from pyspark.sql import Window

    w = Window.partitionBy("appointment_id").orderBy(
        F.col("event_date").asc_nulls_last(), "first_extracted", F.col("event_status").asc_nulls_last()
    )
    return ev.withColumns({
        "event_sequence": F.row_number().over(w).cast("int"),
        "is_no_show": F.coalesce(s == "NO_SHOW", F.lit(False)) | F.coalesce(F.col("no_show_flag"), F.lit(False)),
    })


APPOINTMENT_EVENT_COLUMNS = (
    "appointment_id", "event_status", "exam_request_id", "event_date", "event_sequence", "is_no_show",
    "previous_appointment_id", "facility_code", "cancelled_by",
)


def stage_appointment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered appointment status events with standard status, sequence and no-show flag."""
    ex = Extracts(spark, folder)
    return appointment_events(ex.appointment_extracts, ex.code_mappings).select(*APPOINTMENT_EVENT_COLUMNS)


def qa_events(raw: DataFrame) -> DataFrame:
    """Clean QA events: clarity, severity, first pass and review hours since the submission
    of the same evaluation and cycle."""
    from pyspark.sql import Window

    ev = latest_per_key(raw, ["qa_event_id"], [F.col("extraction_timestamp"), F.col("source_record_id")])
    dc = F.col("deficiency_count")
    ev = ev.withColumns({
        "clarity_score": ((F.col("completeness_score") + F.col("accuracy_score")) / 2.0).cast("double"),
        "severity": F.when(dc.isNull() | (dc == 0), None).when(dc <= 2, "MINOR").when(dc <= 5, "MODERATE").otherwise("MAJOR"),
        "is_first_pass": F.coalesce(
            (F.col("event_type") == "REVIEW_COMPLETED") & (F.col("review_outcome") == "APPROVED")
            & (F.col("qa_cycle_number") == 1), F.lit(False)),
    })
    # Latest submission at or before each event, within the evaluation and cycle.
    w = Window.partitionBy("evaluation_id", "qa_cycle_number").orderBy(
        "event_timestamp", F.when(F.col("event_type") == "SUBMITTED", 0).otherwise(1), "qa_event_id"
    ).rowsBetween(Window.unboundedPreceding, 0)
    last_submit = F.max(F.when(F.col("event_type") == "SUBMITTED", F.col("event_timestamp"))).over(w)
    ev = ev.withColumn("__submit", last_submit)
    review = F.col("event_type") == "REVIEW_COMPLETED"
    return ev.withColumn("review_hours", F.when(review, hours_between("__submit", "event_timestamp"))).drop("__submit")


QA_EVENT_COLUMNS = (
    "qa_event_id", "evaluation_id", "event_type", "qa_cycle_number", "event_timestamp", "review_outcome",
    "clarity_score", "severity", "is_first_pass", "review_hours",
)


def stage_qa_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean QA review events with clarity, severity, first pass and review hours."""
    return qa_events(Extracts(spark, folder).qa_event_extracts).select(*QA_EVENT_COLUMNS)
