"""Streaming and change-data jobs over the extract tables.

Each job delivers its input table as files (one group per month of extraction,
the layout a landing zone would have), reads it with ``readStream`` in
micro-batches of a few files, and writes per micro-batch only the rows that
micro-batch produces (see ``examflow.streaming.state``). The result after the whole
stream equals the batch answer for any split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.cleanse import clean_ssn, upper_trim
from examflow.functions.dates import as_date, as_ts
from examflow.operators.changes import apply_changes, derive_changes, global_sequence, resolve_state
from examflow.operators.joins import active_code_map, flag_known
from examflow.operators.latest import latest_per_key, source_rank
from examflow.plans.staging import VETERAN_FIELDS
from examflow.plans.warehouse import veteran_dimension
from examflow.sources.files import declared_schema, write_by_period
from examflow.sources.tables import Extracts, read_table
from examflow.streaming.state import AppendLog, KeyedHistory, KeyedLog, run_available, run_folder

FILES_PER_TRIGGER = 8


def _stream_source(spark: SparkSession, df: DataFrame, root: str, schema, deliver: bool = True) -> DataFrame:
    """Deliver ``df`` as monthly files under ``root/source`` (unless the files are already
    delivered there) and open that folder as a file stream."""
    if deliver:
        write_by_period(df, f"{root}/source")
    return (spark.readStream.schema(schema.add("_period", "string")).option("maxFilesPerTrigger", FILES_PER_TRIGGER)
            .parquet(f"{root}/source").drop("_period"))


def _extract_stream(spark: SparkSession, folder: str, entity: str, root: str, deliver: bool = True) -> DataFrame:
    return _stream_source(spark, read_table(spark, folder, entity), root, declared_schema(entity), deliver)


# ---------------------------------------------------------------- newest row per request (lookback)

LATEST_SCHEMA = ("exam_request_id string, extraction_timestamp timestamp_ntz, __rank int, source_record_id string, "
                 "source_system string, request_status string, facility_code string")


def stream_latest_requests(spark: SparkSession, folder: str, as_of="2026-01-14 23:59:59", lookback_days: int = 7,
                           root: str | None = None, deliver: bool = True) -> DataFrame:
    """Newest row per exam request within a 7-day lookback, refreshed from a stream.

    Rows older than the lookback can never be the newest row of a key inside it, so
    they are dropped before any state is kept. Ties on time go to OMS; a late row
    with an older timestamp never replaces a newer one."""
    root = root or run_folder(spark, "latest_requests")
    start = as_ts(as_of) - F.expr(f"INTERVAL {lookback_days} DAYS")
    stream = _extract_stream(spark, folder, "exam_request_extracts", root, deliver).where(F.col("extraction_timestamp") >= start)
    target = AppendLog(spark, f"{root}/target", LATEST_SCHEMA)
    cols = ["source_record_id", "source_system", "request_status", "facility_code"]
    names = [c.split()[0] for c in LATEST_SCHEMA.split(", ")]

    def newest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, ["exam_request_id"], ["extraction_timestamp", "__rank", "source_record_id"],
                              ["extraction_timestamp", "__rank", *cols]).select(*names)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Only the micro-batch's newest row per request is kept; the newest over all
        # micro-batches is resolved when the table is read.
        rows = batch.select("exam_request_id", "extraction_timestamp", source_rank("OMS").alias("__rank"), *cols)
        target.write(newest(rows), batch_id)

    run_available(stream, process, f"{root}/checkpoint")
    out = newest(target.read())
    return out.where((F.col("extraction_timestamp") >= start) & (F.col("extraction_timestamp") <= as_ts(as_of))).select(
        "exam_request_id", "source_system", upper_trim("request_status").alias("request_status"), "facility_code",
        "extraction_timestamp")


# ---------------------------------------------------------------- snapshot diff

def request_snapshot(requests: DataFrame, cutoff) -> DataFrame:
    """Per request, the newest row extracted on or before the cut-off date."""
    rows = requests.where(F.to_date("extraction_timestamp") <= as_date(cutoff))
    latest = latest_per_key(rows, ["exam_request_id"], [F.col("extraction_timestamp"), source_rank("OMS"),
                                                        F.col("source_record_id")],
                            ["request_status", "assigned_evaluator_npi", "request_closed_date"])
    return latest.withColumn("request_status", upper_trim("request_status"))


def derive_request_changes(spark: SparkSession, folder: str, old_cutoff="2025-06-30", new_cutoff="2025-12-31") -> DataFrame:
    """Change feed between two snapshots of exam requests: inserts, deletes and update pairs."""
    req = Extracts(spark, folder).exam_request_extracts
    cols = ["request_status", "assigned_evaluator_npi", "request_closed_date"]
    return derive_changes(request_snapshot(req, old_cutoff), request_snapshot(req, new_cutoff), ["exam_request_id"], cols)


# ---------------------------------------------------------------- applying a change stream

def request_change_feed(requests: DataFrame) -> DataFrame:
    """Every extract row as a change in (extraction time, record id) order: an INSERT of the
    request's status, or a DELETE when the status is CANCELLED."""
    status = upper_trim("request_status")
    feed = requests.select("exam_request_id", "extraction_timestamp", "source_record_id", status.alias("request_status"))
    feed = global_sequence(feed, ["extraction_timestamp", "source_record_id"], "seq")
    return feed.select("exam_request_id", "request_status", "seq", "extraction_timestamp",
                       F.when(F.col("request_status") == "CANCELLED", "DELETE").otherwise("INSERT").alias("action"),
                       F.lit(False).alias("is_update"))


APPLIED_SCHEMA = "exam_request_id string, seq bigint, request_status string, deleted boolean"


def stream_apply_request_changes(spark: SparkSession, folder: str, root: str | None = None, deliver: bool = True) -> DataFrame:
    """Apply the request change stream to a target: upsert inserts and updates, remove on deletes."""
    root = root or run_folder(spark, "apply_changes")
    feed = request_change_feed(Extracts(spark, folder).exam_request_extracts)
    stream = _stream_source(spark, feed, root, feed.schema, deliver)
    target = AppendLog(spark, f"{root}/target", APPLIED_SCHEMA)
    empty = spark.createDataFrame([], APPLIED_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch's winning change per request (tombstones included) is appended;
        # applying the appended rows again picks the winner over all micro-batches.
        target.write(apply_changes(empty, batch, ["exam_request_id"], "seq", ["request_status"]), batch_id)

    run_available(stream, process, f"{root}/checkpoint")
    current = resolve_state(target.read(), ["exam_request_id"], ["request_status"])
    return current.where(~F.col("deleted")).select("exam_request_id", "request_status", "seq")


# ---------------------------------------------------------------- appending facts exactly once

FACT_FIELDS = ("exam_request_id", "evaluation_date", "evaluation_cost_amount", "facility_known", "evaluator_known")
FACT_SCHEMA = ("evaluation_id string, medical_condition_code string, extraction_timestamp timestamp_ntz, "
               "source_record_id string, exam_request_id string, evaluation_date date, "
               "evaluation_cost_amount decimal(10,2), facility_known boolean, evaluator_known boolean")


def stream_append_evaluation_facts(spark: SparkSession, folder: str, root: str | None = None, deliver: bool = True) -> DataFrame:
    """Evaluation facts from a stream with facility and evaluator lookups (stream-static
    joins), one row per (evaluation, condition) from its first row, exactly once."""
    root = root or run_folder(spark, "evaluation_facts")
    ex = Extracts(spark, folder)
    stream = _extract_stream(spark, folder, "evaluation_extracts", root, deliver)
    stream = flag_known(stream, ex.facility_extracts.select("facility_code"), F.col("facility_code"), "facility_known")
    stream = flag_known(stream, ex.evaluator_extracts.select(F.trim("evaluator_npi")), F.trim(F.col("evaluator_npi")),
                        "evaluator_known")
    target = AppendLog(spark, f"{root}/target", FACT_SCHEMA)
    keys = ["evaluation_id", "medical_condition_code"]

    def first(rows: DataFrame) -> DataFrame:
        r = rows.groupBy(*keys).agg(F.min(F.struct("extraction_timestamp", "source_record_id", *FACT_FIELDS)).alias("r"))
        return r.select(*keys, "r.*")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch appends its first row per fact key; a key seen again in a later
        # micro-batch keeps its earliest row when read.
        target.write(first(batch.select(*keys, "extraction_timestamp", "source_record_id", *FACT_FIELDS)), batch_id)

    run_available(stream, process, f"{root}/checkpoint")
    return first(target.read()).select(*keys, "exam_request_id", "evaluation_date", "evaluation_cost_amount", "facility_known",
                                "evaluator_known")


# ---------------------------------------------------------------- keyed history streams

HISTORY_SCHEMA = ("exam_request_id string, extraction_timestamp timestamp_ntz, source_record_id string, "
                  "source_system string, request_status string, assigned_evaluator_npi string, facility_code string, "
                  "request_received_date date")


def _history_rows(batch: DataFrame) -> DataFrame:
    return batch.select("exam_request_id", "extraction_timestamp", "source_record_id", "source_system",
                        upper_trim("request_status").alias("request_status"), "assigned_evaluator_npi", "facility_code",
                        "request_received_date")


def _without_repeats(history: DataFrame) -> DataFrame:
    """Exact repeats (same request, time and record) count once."""
    return latest_per_key(history, ["exam_request_id", "extraction_timestamp", "source_record_id"], ["source_system"])


def _request_history(history: KeyedHistory, rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a micro-batch's rows and return the whole history of its requests."""
    history.add(rows, batch_id)
    return _without_repeats(history.of(rows, batch_id))


WATCHED = ("request_status", "assigned_evaluator_npi", "facility_code")
AUDIT_SCHEMA = "exam_request_id string, column_name string, changed_at timestamp_ntz, old_value string, new_value string"


def audit_rows(history: DataFrame) -> DataFrame:
    """One row per watched column whose value differs null-safely from the request's previous row."""
    w = Window.partitionBy("exam_request_id").orderBy("extraction_timestamp", "source_record_id")
    lagged = history.withColumns({f"__prev_{c}": F.lag(c).over(w) for c in WATCHED}).withColumn(
        "__has_prev", F.row_number().over(w) > 1)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__prev_{c}").alias("old_value"), F.col(c).alias("new_value"))
               for c in WATCHED]
    e = lagged.where("__has_prev").select("exam_request_id", "extraction_timestamp", F.explode(F.array(*entries)).alias("e"))
    return e.where(~F.col("e.old_value").eqNullSafe(F.col("e.new_value"))).select(
        "exam_request_id", F.col("e.column_name").alias("column_name"), F.col("extraction_timestamp").alias("changed_at"),
        F.col("e.old_value").cast("string").alias("old_value"), F.col("e.new_value").cast("string").alias("new_value"))


def stream_request_change_audit(spark: SparkSession, folder: str, root: str | None = None, deliver: bool = True) -> DataFrame:
    """Audit of every change of the watched request columns, from the extract stream.

    Each micro-batch recomputes the audit of the requests it touches only, from their
    history, so rows arriving late still land in order."""
    root = root or run_folder(spark, "change_audit")
    stream = _extract_stream(spark, folder, "exam_request_extracts", root, deliver)
    history = KeyedHistory(spark, f"{root}/history", HISTORY_SCHEMA, "exam_request_id")
    audit = KeyedLog(spark, f"{root}/audit", AUDIT_SCHEMA, ["exam_request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = _history_rows(batch).persist()
        audit.write(audit_rows(_request_history(history, rows, batch_id)), rows, batch_id)
        rows.unpersist()

    run_available(stream, process, f"{root}/checkpoint")
    return audit.current()


CLASS_SCHEMA = ("source_system string, source_record_id string, extraction_timestamp timestamp_ntz, "
                "exam_request_id string, arrival_class string, days_late int, request_status string")


def classify_arrivals(history: DataFrame, late_days: int = 7) -> DataFrame:
    """NEW for a request's first row; LATE_ARRIVING when a status change comes more than
    ``late_days`` after receipt; UPDATE for other status changes; else CURRENT."""
    w = Window.partitionBy("exam_request_id").orderBy("extraction_timestamp", "source_record_id")
    prev = F.lag("request_status").over(w)
    first = F.row_number().over(w) == 1
    changes = ~prev.eqNullSafe(F.col("request_status"))
    days_late = F.datediff(F.to_date("extraction_timestamp"), F.col("request_received_date"))
    cls = (F.when(first, "NEW").when(changes & (days_late > late_days), "LATE_ARRIVING").when(changes, "UPDATE")
           .otherwise("CURRENT"))
    return history.select("source_system", "source_record_id", "extraction_timestamp", "exam_request_id",
                          cls.alias("arrival_class"), days_late.cast("int").alias("days_late"), "request_status")


def stream_late_request_facts(spark: SparkSession, folder: str, root: str | None = None, deliver: bool = True) -> DataFrame:
    """Classify arriving request rows (new, update, late-arriving, current), upsert the
    request fact with the newest status and keep the arrival log."""
    root = root or run_folder(spark, "late_facts")
    stream = _extract_stream(spark, folder, "exam_request_extracts", root, deliver)
    history = KeyedHistory(spark, f"{root}/history", HISTORY_SCHEMA, "exam_request_id")
    log = KeyedLog(spark, f"{root}/arrivals", CLASS_SCHEMA, ["exam_request_id"])
    fact = KeyedLog(spark, f"{root}/fact", "exam_request_id string, extraction_timestamp timestamp_ntz, "
                                           "source_record_id string, request_status string", ["exam_request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = _history_rows(batch).persist()  # read by each of the steps below
        log.write(classify_arrivals(_request_history(history, rows, batch_id)), rows, batch_id)
        # The log now holds every row of the touched requests, so the newest ones come from there
        # and not from a second pass over the history.
        newest = latest_per_key(log.written(batch_id), ["exam_request_id"], ["extraction_timestamp", "source_record_id"],
                                ["extraction_timestamp", "source_record_id", "request_status"])
        fact.write(newest, rows, batch_id)
        rows.unpersist()

    run_available(stream, process, f"{root}/checkpoint")
    return log.current().drop("request_status")


def late_rows(requests: DataFrame, late_days: int = 7) -> DataFrame:
    """Distinct request rows whose extraction date is more than ``late_days`` after the newest
    milestone date they carry, with days late."""
    from examflow.plans.requests import MILESTONES

    newest = F.greatest(*[F.col(m) for m in MILESTONES])
    d = requests.dropDuplicates().select("source_system", F.to_date("extraction_timestamp").alias("arrival_date"),
                                         F.datediff(F.to_date("extraction_timestamp"), newest).alias("days_late"))
    return d.where(F.col("days_late") > late_days)


def late_arrival_summary(spark: SparkSession, folder: str, alert_rows: int = 50) -> DataFrame:
    """Late-arriving request rows per arrival day and source, flagging days with many."""
    late = late_rows(Extracts(spark, folder).exam_request_extracts)
    return late.groupBy("arrival_date", "source_system").agg(
        F.count(F.lit(1)).alias("late_rows"), F.avg("days_late").cast("double").alias("mean_days_late"),
        F.max("days_late").cast("int").alias("max_days_late"),
    ).withColumn("alert", F.col("late_rows") > alert_rows)


# ---------------------------------------------------------------- per-batch metrics (stateful aggregation)

METRICS_SCHEMA = "batch_id string, rows bigint, invalid_rows bigint, completed bigint, cancelled bigint, flagged boolean"


def stream_batch_metrics(spark: SparkSession, folder: str, root: str | None = None, deliver: bool = True) -> DataFrame:
    """Per source batch of streamed appointment rows: invalid rows, completed and cancelled
    counts and a flag. Spark's streaming aggregation keeps the per-batch counts in its
    state store; each micro-batch's updated rows replace theirs in the target."""
    root = root or run_folder(spark, "batch_metrics")
    ex = Extracts(spark, folder)
    stream = _extract_stream(spark, folder, "appointment_extracts", root, deliver)
    m = active_code_map(ex.code_mappings, "APPOINTMENT_STATUS").select(
        F.col("source_system").alias("__ms"), F.col("source_code").alias("__mc"), F.col("standard_code").alias("status"))
    s = stream.join(m, (F.col("source_system") == F.col("__ms")) & (F.col("appointment_status") == F.col("__mc")), "left")
    invalid = F.col("appointment_id").isNull() | F.col("exam_request_id").isNull() | F.col("status").isNull()
    agg = s.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(invalid, 1)).alias("invalid_rows"),
        F.count(F.when(F.col("status") == "COMPLETED", 1)).alias("completed"),
        F.count(F.when(F.col("status") == "CANCELLED", 1)).alias("cancelled"))
    target = KeyedLog(spark, f"{root}/target", METRICS_SCHEMA, ["batch_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        upd = batch.withColumn("flagged", (F.col("invalid_rows") > 0) | (F.col("cancelled") > 100))
        upd = upd.select(*[c.split()[0] for c in METRICS_SCHEMA.split(", ")])
        target.write(upd, upd, batch_id)

    run_available(agg, process, f"{root}/checkpoint", output_mode="update")
    return target.current()


# ---------------------------------------------------------------- streaming golden veteran dimension

def stream_golden_veterans_scd2(spark: SparkSession, folder: str, root: str | None = None, deliver: bool = True) -> DataFrame:
    """Golden veteran records from both sources' streams, versioned in a type-2 dimension.

    A micro-batch recomputes the versions of the SSNs it touches only, with every distinct
    extraction time as a step, so a change from one source never blanks the other source's
    fields and late rows land in order. Exact repeats give equal states and open no version.
    ``<root>/latest`` keeps each source's latest row per SSN, the newest being the one that counts."""
    root = root or run_folder(spark, "golden_veterans")
    schema = declared_schema("veteran_extracts")
    stream = _extract_stream(spark, folder, "veteran_extracts", root, deliver)
    kinds = {f.name: f.dataType.simpleString() for f in schema}
    kept = ", ".join(f"{c} {kinds[c]}" for c in ("veteran_ssn", "source_system", "extraction_timestamp", *VETERAN_FIELDS))
    history = KeyedHistory(spark, f"{root}/history", kept, "veteran_ssn")
    latest = AppendLog(spark, f"{root}/latest", kept)
    dim_schema = ("veteran_ssn string, version_number int, record_hash string, effective_start timestamp_ntz, "
                  "effective_end timestamp_ntz, is_current boolean")
    dim = KeyedLog(spark, f"{root}/dimension", dim_schema, ["veteran_ssn"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("veteran_ssn", clean_ssn("veteran_ssn")).where(F.col("veteran_ssn").isNotNull())
        rows = rows.select(*history.schema.names).distinct().persist()  # read by each of the steps below
        history.add(rows, batch_id)
        latest.write(latest_per_key(rows, ["veteran_ssn", "source_system"], ["extraction_timestamp"]).select(*history.schema.names), batch_id)
        fresh = veteran_dimension(history.of(rows, batch_id), by_extraction_time=True)
        dim.write(fresh.select(*[c.split()[0] for c in dim_schema.split(", ")]), rows, batch_id)
        rows.unpersist()

    run_available(stream, process, f"{root}/checkpoint")
    return dim.current()
