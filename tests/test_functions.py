"""Scalar column builders on small hand-made rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from examflow.functions import cleanse as C
from examflow.functions import dates as D
from examflow.functions.scoring import VETERAN_RULES, issues, score
from examflow.plans.staging import priority_group


def one(spark, expr, *rows, schema="v string"):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_cleansing(spark):
    assert one(spark, C.clean_ssn("v"), ("123-45-6789",), (" 123 45 6789",), ("--",), (None,)) == [
        "123456789", "123456789", None, None]
    assert one(spark, C.digits_only("v"), ("(555) 123-4567 ext.890",), ("abc",)) == ["5551234567890", None]
    assert one(spark, C.clean_zip("v"), ("12345-6789 USA",), ("ABC 90210",)) == ["12345-6789", "90210"]
    assert one(spark, C.upper_trim("v"), ("  New York ",), ("   ",)) == ["NEW YORK", None]
    assert one(spark, C.lower_trim("v"), ("  John.Doe@VA.GOV ",)) == ["john.doe@va.gov"]
    assert one(spark, C.default_country("v"), (None,), (" us ",), ("",)) == ["USA", "US", ""]


def test_condition_list_counts_non_blank_items(spark):
    assert one(spark, C.count_list_items("v"), ("PTSD, TBI,MST,",), ("",), (None,), (" , ,A",)) == [3, 0, 0, 1]


def test_record_hash_takes_null_as_empty(spark):
    got = one(spark, C.record_hash(F.col("a"), F.col("b")), ("x", None), ("x", ""), schema="a string, b string")
    assert got[0] == got[1]
    import hashlib

    assert got[0] == hashlib.md5(b"x|").hexdigest()


def test_rating_bands_leave_gaps_null(spark):
    got = one(spark, C.rating_band("v"), (0,), (10,), (35,), (60,), (90,), (100,), (None,), schema="v int")
    assert got == ["0%", "10-30%", None, "40-60%", "70-90%", "100%", None]


def test_business_days_weekend_formula(spark):
    rows = [(dt.date(2024, 1, 1), dt.date(2024, 1, 5)),   # Monday to Friday of one week
            (dt.date(2024, 1, 5), dt.date(2024, 1, 8)),   # Friday to next Monday
            (dt.date(2024, 1, 7), dt.date(2024, 1, 13)),  # Sunday to Saturday
            (dt.date(2024, 1, 1), dt.date(2024, 1, 1))]
    got = one(spark, D.business_days("a", "b"), *rows, schema="a date, b date")
    assert got == [4, 1, 4, 0]


def test_fiscal_periods_start_in_october(spark):
    rows = [(dt.date(2024, 9, 30),), (dt.date(2024, 10, 1),), (dt.date(2025, 1, 15),), (dt.date(2025, 7, 1),)]
    assert one(spark, D.fiscal_year("v"), *rows, schema="v date") == [2024, 2025, 2025, 2025]
    assert one(spark, D.fiscal_quarter("v"), *rows, schema="v date") == [4, 1, 2, 4]
    assert D.fiscal_year_start("2025-12-31") == dt.date(2025, 10, 1)
    assert D.fiscal_year_start("2025-09-30") == dt.date(2024, 10, 1)


def test_priority_group_first_rule_wins_and_nulls_fail(spark):
    rows = [(60, True, False), (30, True, True), (40, True, False), (10, True, False), (0, False, True),
            (None, True, True), (70, None, False), (25, True, False)]
    got = one(spark, priority_group(F.col("r"), F.col("c"), F.col("k")), *rows, schema="r int, c boolean, k boolean")
    assert got == [1, 2, 2, 3, 6, 6, 8, 8]


def test_veteran_score_and_issues(spark):
    schema = ("veteran_ssn string, first_name string, last_name string, date_of_birth date, email string, "
              "phone string, disability_rating int, state string")
    full = ("1", "A", "B", dt.date(1980, 1, 1), "a@b.c", "5", 50, "NY")
    gaps = ("1", None, "B", None, None, "5", 150, "NY")
    df = spark.createDataFrame([full, gaps], schema)
    rows = df.select(score(VETERAN_RULES).alias("s"), issues(VETERAN_RULES).alias("i")).collect()
    assert rows[0]["s"] == 100 and rows[0]["i"] is None
    assert rows[1]["s"] == 100 - 15 - 15 - 10 - 10
    assert rows[1]["i"] == "Missing first name; Missing DOB; Missing email; Invalid disability rating"


def test_identity_and_tenure(spark):
    import datetime as dt

    from examflow.functions.identity import age_at, business_key, display_name, full_address, years_of_service

    rows = [("V1", "123", " smith ", "ann", "marie", "1 Main St", "", "NY", dt.date(1980, 12, 31), dt.date(2000, 1, 1), None),
            (None, "456", "Doe", "John", None, None, "Austin", None, None, dt.date(2010, 1, 1), dt.date(2015, 1, 1)),
            ("  ", None, "Roe", "Al", "  ", None, None, None, dt.date(2000, 1, 1), None, None)]
    df = spark.createDataFrame(rows, "va string, ssn string, last string, first string, middle string, addr string, "
                                     "city string, state string, dob date, s date, e date")
    got = df.select(business_key("va", "ssn").alias("id"), display_name("last", "first", "middle").alias("name"),
                    full_address("addr", "city", "state").alias("addr"), age_at("dob", "2025-01-01").alias("age"),
                    years_of_service("s", "e", "2025-01-01").alias("yos")).collect()
    assert [r["id"] for r in got] == ["V1", "SSN-456", None]
    assert [r["name"] for r in got] == ["SMITH, ANN M.", "DOE, JOHN", "ROE, AL"]
    assert [r["addr"] for r in got] == ["1 Main St, NY", "Austin", ""]
    assert [r["age"] for r in got] == [45, None, 25]          # year boundaries, not whole years lived
    assert [None if r["yos"] is None else float(r["yos"]) for r in got] == [25.0, 5.0, None]


def test_band_lookup_and_group_terms(spark):
    import pytest

    from examflow.operators.joins import enrich, lookup_band
    from examflow.sources.reference import priority_groups, rating_categories

    df = spark.createDataFrame([(0, 1), (35, 8), (100, 5), (None, None)], "r int, g int")
    out = enrich(lookup_band(df, "r", rating_categories(spark), "2025-01-01"), "g", priority_groups(spark), "priority_group",
                 ("copay_required", "pharmacy_copay_tier"))
    got = sorted(((r["r"], r["category_label"], r["copay_required"], r["pharmacy_copay_tier"]) for r in out.collect()),
                 key=lambda t: -1 if t[0] is None else t[0])
    assert got == [(None, None, None, None), (0, "0%", False, "EXEMPT"), (35, None, True, "TIER_4"), (100, "100%", True, "TIER_1")]
    bad = spark.createDataFrame([(0, 50, "A", True, None, None), (40, 100, "B", True, None, None)],
                                "min_rating int, max_rating int, category_label string, active_flag boolean, "
                                "effective_date date, end_date date")
    with pytest.raises(ValueError):
        lookup_band(df, "r", bad, "2025-01-01", attrs=("category_label",))
