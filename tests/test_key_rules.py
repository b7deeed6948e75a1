from examflow.plans.quality import run_rules, seeded_rules


def test_missing_and_repeated_keys_fail(spark):
    # Made-up rows: a blank and a null key, one key twice in a batch, and again in the next batch.
    rows = [("OMS", "B1", "1", "Ann", "Lee"), ("OMS", "B1", "1", "Ann", "Lee"), ("OMS", "B2", "1", "Ann", "Lee"),
            ("VEMS", "B1", "1", None, "Lee"), ("OMS", "B1", " ", "Bo", "Ray"), ("OMS", "B1", None, "Cy", "Orr")]
    rules = {r.code: r for r in seeded_rules()}
    keys = {"raw_veterans": ("veteran_ssn", "COMP_001", "UNQ_001"), "raw_requests": ("exam_request_id", "COMP_002", "UNQ_002"),
            "raw_evaluators": ("evaluator_npi", "COMP_003", "UNQ_003")}
    tables = {t: spark.createDataFrame(rows, f"source_system string, batch_id string, {k[0]} string, first_name string, last_name string")
              for t, k in keys.items()}
    chosen = [rules[c] for _, *codes in keys.values() for c in codes] + [rules["COMP_004"]]
    got = {r.rule_code: (r.checked, r.failed, r.status) for r in run_rules(tables, chosen).collect()}
    missing, repeated = (6, 2, "FAIL"), (6, 1, "FAIL")
    assert got == {"COMP_001": missing, "COMP_002": missing, "COMP_003": missing, "COMP_004": (6, 3, "FAIL"),
                   "UNQ_001": repeated, "UNQ_002": repeated, "UNQ_003": repeated}
