"""Generic operators against brute-force answers on small built rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from examflow.operators.changes import apply_changes, derive_changes, global_sequence
from examflow.operators.chains import walk_chains
from examflow.operators.latest import latest_non_null, latest_per_key
from examflow.operators.scd import (
    scd1_upsert,
    scd2_merge,
    scd_hybrid_merge,
    validate_scd2,
    versions_from_states,
)
from examflow.operators.stats import exact_percentiles


def test_exact_percentiles_match_numpy_linear(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.choice([0, 24, 48, 72, 96, 1000]) if rng.random() > 0.1 else rng.random() * 100))
            for g in ("a", "b", "c") for _ in range(rng.randint(1, 40))]
    rows += [("d", 5.0), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in ("a", "b", "c", "d"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["measured"] == len(vals)
        assert got[g]["p50"] == pytest.approx(np.quantile(vals, 0.5))
        assert got[g]["p90"] == pytest.approx(np.quantile(vals, 0.9))
    assert "e" not in got


def test_latest_per_key_and_latest_non_null(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [("k", ts, "OMS", "x", None), ("k", ts, "OMS", "x", None),  # exact repeat
            ("k", ts + dt.timedelta(1), "VEMS", None, "late"), ("j", ts, "VEMS", "y", "z")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, src string, a string, b string")
    got = {r["k"]: r for r in latest_per_key(df, ["k"], ["ts", "src"]).collect()}
    assert got["k"]["src"] == "VEMS" and got["k"]["a"] is None
    nn = {r["k"]: r["a"] for r in df.groupBy("k").agg(latest_non_null("a", ["ts", "src"], "a")).collect()}
    assert nn == {"k": "x", "j": "y"}


def test_walk_chains_roots_depths_cycles_and_missing_parents(spark):
    links = [("a", None), ("b", "a"), ("c", "b"),        # a <- b <- c
             ("x", "y"), ("y", "z"), ("z", "x"),         # cycle x -> y -> z -> x
             ("w", "x"),                                  # leads into the cycle
             ("m", "gone")]                               # parent not in the table
    df = spark.createDataFrame(links, "id string, parent_id string")
    got = {r["id"]: (r["root"], r["depth"], r["path"], r["in_cycle"]) for r in walk_chains(df).collect()}
    assert got["a"] == ("a", 0, "a", False)
    assert got["c"] == ("a", 2, "a > b > c", False)
    assert got["x"] == ("z", 2, "z > y > x", True)
    assert got["w"] == ("z", 3, "z > y > x > w", True)
    assert got["m"] == ("gone", 1, "gone > m", False)


def test_global_sequence_is_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), f"r{rng.randint(0, 9)}") for _ in range(500)]
    df = spark.createDataFrame(rows, "t int, id string")
    got = sorted((r["seq"], r["t"], r["id"]) for r in global_sequence(df, ["t", "id"]).collect())
    assert [s for s, _, _ in got] == list(range(1, 501))
    assert [(t, i) for _, t, i in got] == sorted((t, i) for t, i in rows)


def test_apply_changes_is_independent_of_the_split(spark):
    rng = random.Random(11)
    changes = [(f"k{rng.randint(0, 20)}", n, rng.choice(["A", "B", "C"]), rng.choice(["INSERT", "INSERT", "DELETE"]),
                rng.random() < 0.2) for n in range(1, 301)]
    schema = "k string, seq bigint, status string, action string, is_update boolean"
    empty = spark.createDataFrame([], "k string, seq bigint, status string, deleted boolean")

    def run(splits):
        state = empty
        for part in splits:
            state = apply_changes(state, spark.createDataFrame(part, schema), ["k"], "seq", ["status"])
        return {r["k"]: (r["seq"], r["status"]) for r in state.where(~F.col("deleted")).collect()}

    expected = {}
    for k, n, st, act, upd in changes:
        if act == "DELETE" and upd:
            continue  # a pre-image never deletes
        if k not in expected or n > expected[k][0]:
            expected[k] = (n, st, act)
    expected = {k: (n, st) for k, (n, st, act) in expected.items() if act == "INSERT"}
    shuffled = changes[:]
    rng.shuffle(shuffled)
    assert run([changes]) == expected
    assert run([shuffled[:100], shuffled[100:170], shuffled[170:]]) == expected


def test_derive_changes_between_snapshots(spark):
    old = spark.createDataFrame([("a", "X"), ("b", "Y"), ("c", None)], "k string, v string")
    new = spark.createDataFrame([("b", "Y2"), ("c", None), ("d", "Z")], "k string, v string")
    got = sorted(tuple(r) for r in derive_changes(old, new, ["k"], ["v"]).collect())
    assert got == [("a", "DELETE", False, "X"), ("b", "DELETE", True, "Y"), ("b", "INSERT", True, "Y2"),
                   ("d", "INSERT", False, "Z")]


SCHEMA = "k string, h string, phone string"


def _fold(spark, batches, hybrid=False):
    dim = spark.createDataFrame([], SCHEMA + ", version_number int, effective_start timestamp_ntz, "
                                             "effective_end timestamp_ntz, is_current boolean")
    for ts, rows in batches:
        staged = spark.createDataFrame(rows, SCHEMA)
        if hybrid:
            dim = scd_hybrid_merge(dim, staged, ["k"], ["h"], ["phone"], ts)
        else:
            dim = scd2_merge(dim, staged, ["k"], ["h"], ts)
        dim = dim.cache()
    return dim


BATCHES = [
    (dt.datetime(2024, 1, 1), [("a", "1", "p1"), ("b", "1", "p1")]),
    (dt.datetime(2024, 1, 2), [("a", "1", "p2"), ("b", "2", "p1")]),   # a same, b changed
    (dt.datetime(2024, 1, 3), [("a", "2", "p3")]),                     # b absent
    (dt.datetime(2024, 1, 3), [("a", "2", "p3")]),                     # replay changes nothing
    (dt.datetime(2024, 1, 4), [("a", None, "p3"), ("c", "1", None)]),  # NULL counts as a change
]


def _rows(df):
    return sorted((r["k"], r["version_number"], r["h"], str(r["effective_start"]), str(r["effective_end"]),
                   r["is_current"]) for r in df.collect())


def test_scd2_fold_equals_set_based_replay_and_is_valid(spark):
    folded = _fold(spark, BATCHES)
    states = spark.createDataFrame([(k, h, p, ts, i) for i, (ts, rows) in enumerate(BATCHES) for k, h, p in rows],
                                   SCHEMA + ", ts timestamp_ntz, step int")
    replay = versions_from_states(states, ["k"], "step", "ts", ["h"])
    assert _rows(folded) == _rows(replay)
    assert validate_scd2(folded, ["k"]).count() == 0
    assert [r for r in _rows(folded) if r[0] == "a"] == [
        ("a", 1, "1", "2024-01-01 00:00:00", "2024-01-03 00:00:00", False),
        ("a", 2, "2", "2024-01-03 00:00:00", "2024-01-04 00:00:00", False),
        ("a", 3, None, "2024-01-04 00:00:00", "9999-12-31 23:59:59", True)]


def test_hybrid_merge_overwrites_current_row_only(spark):
    dim = _fold(spark, BATCHES, hybrid=True)
    a = {r["version_number"]: r["phone"] for r in dim.where("k = 'a'").collect()}
    assert a == {1: "p2", 2: "p3", 3: "p3"}


def test_validate_scd2_catches_planted_faults(spark):
    def t(d):
        return dt.datetime(2024, 1, d)

    end = dt.datetime(9999, 12, 31, 23, 59, 59)
    rows = [("ok", 1, t(1), t(2), False), ("ok", 2, t(2), end, True),
            ("two", 1, t(1), end, True), ("two", 2, t(2), end, True),
            ("gap", 1, t(1), t(2), False), ("gap", 2, t(3), end, True),
            ("lap", 1, t(1), t(5), False), ("lap", 2, t(3), end, True),
            ("none", 1, t(1), t(2), False)]
    dim = spark.createDataFrame(rows, "k string, version_number int, effective_start timestamp_ntz, "
                                      "effective_end timestamp_ntz, is_current boolean")
    got = {(r["check_name"], r["k"]) for r in validate_scd2(dim, ["k"]).collect()}
    assert ("MULTIPLE_CURRENT", "two") in got and ("OVERLAP", "two") in got
    assert ("GAP", "gap") in got and ("OVERLAP", "lap") in got and ("NO_CURRENT", "none") in got
    assert not any(k == "ok" for _, k in got)


def test_scd1_upsert_lets_null_overwrite(spark):
    dim = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, v string")
    batch = spark.createDataFrame([("a", None), ("c", "z")], "k string, v string")
    assert sorted(tuple(r) for r in scd1_upsert(dim, batch, ["k"]).collect()) == [("a", None), ("b", "y"), ("c", "z")]


def test_rows_at_batch_max_keeps_every_row_of_the_last_time(spark):
    from examflow.operators.latest import rows_at_batch_max

    rows = [("b1", "k1", "2024-01-01 10:00:00"), ("b1", "k2", "2024-01-01 11:00:00"), ("b1", "k3", "2024-01-01 11:00:00"),
            ("b2", "k1", "2024-01-02 09:00:00"), ("b2", "k1", "2024-01-02 09:00:00")]   # a copied row stays a copy
    df = spark.createDataFrame(rows, "batch_id string, k string, extraction_timestamp string")
    got = sorted((r["batch_id"], r["k"]) for r in rows_at_batch_max(df).collect())
    assert got == [("b1", "k2"), ("b1", "k3"), ("b2", "k1"), ("b2", "k1")]


def test_exact_percentiles_split_a_hot_group_and_stay_exact(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.choice([rnd.gauss(50, 30), rnd.expovariate(0.01), 0.0, -3.5, 12.25, None])) for _ in range(5000)]
    rows += [(f"g{k}", float(rnd.randint(-5, 5)) if k % 2 else rnd.random() * 1e6)
             for k in range(12) for _ in range(rnd.randint(1, 30))]
    rows += [("one", 7.0), ("only_nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    groups = {g for g, v in rows if v is not None}
    assert set(got) == groups
    for g in groups:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["measured"] == len(vals)
        for n, p in probs.items():
            assert got[g][n] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12, abs=1e-12)
    empty = exact_percentiles(df.where("v > 1e12"), [], "v", {"p50": 0.5}).collect()
    assert len(empty) == 1 and empty[0]["p50"] is None


def test_surrogate_keys_follow_the_order_and_repeat_on_rerun(spark):
    from examflow.operators.scd import assign_surrogate_keys

    df = spark.range(500).select(((F.col("id") * 7919) % 500).alias("k"), (F.col("id") % 3).alias("v")).repartition(7)
    a = {r["k"]: r["sk"] for r in assign_surrogate_keys(df, ["k"], "sk", 1000).collect()}
    b = {r["k"]: r["sk"] for r in assign_surrogate_keys(df, ["k"], "sk", 1000).collect()}
    assert a == b and sorted(a.values()) == list(range(1001, 1501))
    assert all(a[k] == 1001 + k for k in a)
