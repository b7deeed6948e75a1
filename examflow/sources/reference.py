"""Reference tables the warehouse carries alongside the extracts.

Both are short, fixed lists maintained by hand, so they are built from literals;
a deployment that keeps them as tables passes its own frames to the lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Disability rating categories: (min_rating, max_rating, category_code, category_label,
# benefit_tier). Ratings between bands (such as 35) fall in no category.
RATING_CATEGORIES = [
    (0, 0, "0PCT", "0%", "NONE"),
    (10, 30, "10-30PCT", "10-30%", "LOW"),
    (40, 60, "40-60PCT", "40-60%", "MODERATE"),
    (70, 90, "70-90PCT", "70-90%", "HIGH"),
    (100, 100, "100PCT", "100%", "FULL"),
]

# Enrolment priority groups: (priority_group, group_name, copay_required,
# income_limits_apply, pharmacy_copay_tier, inpatient_copay_tier).
PRIORITY_GROUPS = [
    (1, "Priority Group 1", False, False, "EXEMPT", "EXEMPT"),
    (2, "Priority Group 2", False, False, "EXEMPT", "EXEMPT"),
    (3, "Priority Group 3", False, False, "EXEMPT", "EXEMPT"),
    (4, "Priority Group 4", False, False, "EXEMPT", "EXEMPT"),
    (5, "Priority Group 5", True, True, "TIER_1", "TIER_1"),
    (6, "Priority Group 6", True, True, "TIER_2", "TIER_2"),
    (7, "Priority Group 7", True, True, "TIER_3", "TIER_3"),
    (8, "Priority Group 8", True, True, "TIER_4", "TIER_4"),
]

RATING_CATEGORY_SCHEMA = ("min_rating int, max_rating int, category_code string, category_label string, "
                          "benefit_tier string, active_flag boolean, effective_date date, end_date date")
PRIORITY_GROUP_SCHEMA = ("priority_group int, group_name string, copay_required boolean, income_limits_apply boolean, "
                         "pharmacy_copay_tier string, inpatient_copay_tier string, active_flag boolean")


def rating_categories(spark: SparkSession) -> DataFrame:
    """Active, open-ended rating categories."""
    return spark.createDataFrame([(*r, True, None, None) for r in RATING_CATEGORIES], RATING_CATEGORY_SCHEMA)


def priority_groups(spark: SparkSession) -> DataFrame:
    """Active priority groups with their copay terms."""
    return spark.createDataFrame([(*r, True) for r in PRIORITY_GROUPS], PRIORITY_GROUP_SCHEMA)
