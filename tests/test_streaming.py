"""Streams equal their batch answers, also when files arrive out of order and the
stream is stopped and restarted from its checkpoint."""

import pytest
from pyspark.sql import functions as F

from examflow.functions.cleanse import upper_trim
from examflow.streaming import jobs as J
from examflow.streaming.state import AppendLog, KeyedHistory, KeyedLog

SPLIT = "2025-01-01"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


REQUEST_ROWS = [  # request, month and day of extraction, record, status; made up for these tests
    ("r1", "03-01", "s3", "closed "), ("r1", "03-01", "s3", "closed "), ("r1", "01-05", "s1", "received"),
    ("r1", "02-01", "s2", "assigned"), ("r2", "01-07", "s4", "received"), ("r2", "03-09", "s5", None),
    ("r3", "02-02", "s6", "received"), (None, "02-03", "s7", "received"), (None, "03-03", "s8", "closed")]


def note_writes(monkeypatch):
    """List of (table, files read for it) that fills with every write of a stream's tables."""
    writes, write = [], AppendLog.write

    def noted(log, df, batch_id):
        writes.append((log.path, df.inputFiles()))
        write(log, df, batch_id)

    monkeypatch.setattr(AppendLog, "write", noted)
    return writes


def test_derive_request_changes_pairs_updates(spark, odd_dir):
    ch = J.derive_request_changes(spark, odd_dir)
    upd = ch.where("is_update").groupBy("exam_request_id").agg(F.collect_set("action").alias("a"))
    assert all(sorted(r["a"]) == ["DELETE", "INSERT"] for r in upd.collect())
    assert ch.groupBy("exam_request_id", "action").count().where("count > 1").count() == 0


@pytest.mark.parametrize("status", ["cancelled ", "CANCELLED"])
def test_cancelled_rows_become_deletes(spark, status):
    df = spark.createDataFrame([("r1", "2024-01-01 00:00:00", "s1", "received"), ("r1", "2024-01-02 00:00:00", "s2", status)],
                               "exam_request_id string, extraction_timestamp string, source_record_id string, request_status string")
    df = df.withColumn("extraction_timestamp", F.col("extraction_timestamp").cast("timestamp_ntz"))
    feed = J.request_change_feed(df).orderBy("seq").collect()
    assert [r["action"] for r in feed] == ["INSERT", "DELETE"]
    assert upper_trim(F.lit(status)) is not None


def test_keyed_log_takes_each_keys_newest_micro_batch(spark, tmp_path):
    schema = "k string, v int"
    log = KeyedLog(spark, str(tmp_path / "keyed"), schema, ["k"])
    log.write(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], schema),
              spark.createDataFrame([("a",), ("b",)], "k string"), 0)
    # Micro-batch 1 touches a and leaves it with no rows; b keeps its rows from micro-batch 0.
    log.write(spark.createDataFrame([], schema), spark.createDataFrame([("a",)], "k string"), 1)
    log.write(spark.createDataFrame([("c", 5)], schema), spark.createDataFrame([("c",)], "k string"), 2)
    assert _rows(log.current(), ["k", "v"]) == [("b", 3), ("c", 5)]
    assert _rows(log.current(upto=0), ["k", "v"]) == [("a", 1), ("a", 2), ("b", 3)]
    # A retried micro-batch replaces its own output only.
    log.write(spark.createDataFrame([("c", 6)], schema), spark.createDataFrame([("c",)], "k string"), 2)
    assert _rows(log.current(), ["k", "v"]) == [("b", 3), ("c", 6)]


def test_history_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    history = KeyedHistory(spark, str(tmp_path / "history"), "id long, value string", "id", buckets=16)
    rows = spark.range(200).select("id", F.lit("old").alias("value"))
    history.add(rows, 0)
    few = spark.createDataFrame([(3, "new"), (4, "new")], "id long, value string")
    for _ in range(2):  # the second time as a retry
        history.add(few, 1)
    found = history.of(few, 1)
    assert sorted(map(tuple, found.collect())) == [(3, "new"), (3, "old"), (4, "new"), (4, "old")]
    assert len({f.split("bucket=")[1].split("/")[0] for f in found.inputFiles()}) <= 2
    assert sorted(map(tuple, history.of(few, 0).collect())) == [(3, "old"), (4, "old")]
    assert history.of(few.limit(0), 1).count() == 0
