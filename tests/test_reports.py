"""Added warehouse, lineage and report jobs on small built rows and on the odd tables."""

import datetime as dt

from pyspark.sql import functions as F

from examflow.plans import lineage, warehouse
from examflow.plans.staging import match_facilities
from examflow.plans.bottleneck_reports import overview, sla_by_stage


def test_date_dimension_calendar_and_holidays(spark):
    d = {r["full_date"]: r for r in warehouse.date_dimension(spark, "2024-01-01", "2024-12-31").collect()}
    assert len(d) == 366
    assert d[dt.date(2024, 5, 27)]["holiday_name"] == "Memorial Day"        # last Monday of May
    assert d[dt.date(2024, 9, 2)]["holiday_name"] == "Labor Day"            # first Monday of September
    assert d[dt.date(2024, 11, 28)]["holiday_name"] == "Thanksgiving Day"   # fourth Thursday of November
    assert d[dt.date(2024, 11, 11)]["is_holiday"] and not d[dt.date(2024, 5, 20)]["is_holiday"]
    assert d[dt.date(2024, 1, 6)]["is_weekend"] and d[dt.date(2024, 1, 7)]["is_weekend"]
    assert not d[dt.date(2024, 1, 5)]["is_weekend"]
    assert d[dt.date(2024, 10, 1)]["fiscal_year"] == 2025 and d[dt.date(2024, 10, 1)]["fiscal_month"] == 1
    assert d[dt.date(2024, 9, 30)]["fiscal_quarter"] == 4
    assert d[dt.date(2024, 1, 15)]["date_key"] == 20240115 and d[dt.date(2024, 1, 15)]["week_of_month"] == 3


def test_facility_matching_is_one_to_one(spark):
    rows = [("OMS", "o1", "F1", "ALPHA"), ("VEMS", "v1", "F1", "ALPHA"),     # code match
            ("OMS", "o2", None, "BETA"), ("VEMS", "v2", None, "BETA"),       # name match
            ("OMS", "o3", None, "BETA"), ("VEMS", "v3", None, "BETA"),       # second pair of the same name
            ("OMS", "o4", None, "BETA"),                                      # no partner left
            ("VEMS", "v5", "F9", "GAMMA")]
    df = spark.createDataFrame(rows, "source_system string, source_record_id string, facility_code string, __name string")
    m = match_facilities(df).select(F.col("oms.source_record_id").alias("o"), F.col("vems.source_record_id").alias("v"),
                                    "match_method", "match_confidence")
    got = sorted(((r["o"], r["v"], r["match_method"], r["match_confidence"]) for r in m.collect()),
                 key=lambda t: tuple("" if x is None else str(x) for x in t))
    assert got == [(None, "v5", "VEMS_ONLY", 90), ("o1", "v1", "CODE_MATCH", 100), ("o2", "v2", "NAME_MATCH", 95),
                   ("o3", "v3", "NAME_MATCH", 95), ("o4", None, "OMS_ONLY", 90)]


def test_remediation_clamps_defaults_and_rejects(spark):
    rows = [("1", "A", "B", 150, None, "x@y.z"), ("2", None, "B", 50, "NY", "bad"), ("3", "A", "B", 40, "NY", None)]
    df = spark.createDataFrame(rows, "veteran_ssn string, first_name string, last_name string, __raw_rating int, "
                                     "state string, email string")
    got = {r["veteran_ssn"]: r for r in lineage.remediate(df).collect()}
    assert got["1"]["disability_rating"] == 100 and got["1"]["state"] == "UNKNOWN" and got["1"]["action"] == "FIXED"
    assert got["2"]["action"] == "REJECTED" and got["2"]["email"] is None
    assert got["3"]["action"] == "UNCHANGED" and got["3"]["remediation"] is None


def test_fingerprint_ignores_row_order(spark):
    a = spark.createDataFrame([("k1", 90), ("k2", 70)], "k string, s int")
    b = spark.createDataFrame([("k2", 70), ("k1", 90)], "k string, s int").repartition(3)
    c = spark.createDataFrame([("k1", 90), ("k2", 71)], "k string, s int")
    fa, fb, fc = (lineage.fingerprint(x, "k", "s", ["k", "s"]).first() for x in (a, b, c))
    assert fa["content_hash"] == fb["content_hash"] != fc["content_hash"]
    assert fa["rows"] == 2 and fa["distinct_keys"] == 2 and fa["mean_score"] == 80.0


def test_sla_and_overview_counts_add_up(spark):
    rows = [("r1", "QUEUE_WAIT", "INTERNAL", "MET", 0, 10, True, True),
            ("r2", "QUEUE_WAIT", "INTERNAL", "BREACHED", 7, 20, False, False),
            ("r3", "QA_REVIEW", "INTERNAL", "AT_RISK", None, 30, None, None)]
    f = spark.createDataFrame(rows, "exam_request_id string, primary_stage string, bottleneck_type string, sla_status string, "
                                    "sla_variance_days int, cycle_days int, sla_met boolean, qa_first_pass boolean")
    s = {r["primary_stage"]: r for r in sla_by_stage(f).collect()}
    assert s["QUEUE_WAIT"]["requests"] == 2 and s["QUEUE_WAIT"]["met_rate"] == 0.5 and s["QUEUE_WAIT"]["severe_rate"] == 0.5
    o = overview(f).first()
    assert o["requests"] == 3 and o["commonest_stage"] == "QUEUE_WAIT" and o["median_cycle_days"] == 20.0
    assert o["sla_met_rate"] == 0.5


def test_loaded_warehouse_passes_its_assertions_on_odd_rows(spark, odd_dir):
    from examflow.plans.quality import run_assertions

    res = {r["case_name"]: r for r in run_assertions(spark, odd_dir).collect()}
    assert not any(r["blocks_load"] for r in res.values())
    assert res["one fact row per request"]["passed"] and res["one current version per veteran"]["passed"]


def test_resolve_master_ids_keeps_unmatched_local_ids(spark):
    from examflow.operators.joins import resolve_master_ids

    xw = spark.createDataFrame([("M1", "o1", "v1"), ("M2", None, "v2")], "master string, oms_id string, vems_id string")
    facts = spark.createDataFrame([("OMS", "o1"), ("VEMS", "v1"), ("VEMS", "v2"), ("VEMS", "v9"), ("OMS", None)],
                                  "source_system string, vet string")
    got = sorted((r["source_system"], r["vet"], r["master_id"]) for r in resolve_master_ids(
        facts, "source_system", "vet", xw, "master", {"OMS": "oms_id", "VEMS": "vems_id"}, "master_id").collect()
        if r["vet"] is not None)
    assert got == [("OMS", "o1", "M1"), ("VEMS", "v1", "M1"), ("VEMS", "v2", "M2"), ("VEMS", "v9", "v9")]
