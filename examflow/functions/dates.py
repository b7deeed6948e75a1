"""Date expressions: day and hour differences, fiscal periods, business days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import col_

OPEN_END = "9999-12-31 23:59:59"


def open_end() -> Column:
    """The effective end of a current dimension version."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def as_ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp_ntz")


def days_between(start, end) -> Column:
    """Whole days from start to end (dates)."""
    return F.datediff(col_(end), col_(start)).cast("int")


def hours_between(start, end) -> Column:
    """Hours with fractions between two timestamps."""
    return (F.unix_micros(col_(end).cast("timestamp")) - F.unix_micros(col_(start).cast("timestamp"))) / F.lit(3.6e9)


def fiscal_year(d) -> Column:
    """Fiscal year starting in October: October 2024 is in fiscal 2025."""
    c = col_(d)
    return (F.year(c) + F.when(F.month(c) >= 10, 1).otherwise(0)).cast("int")


def fiscal_quarter(d) -> Column:
    c = col_(d)
    return (F.floor(((F.month(c) + 2) % 12) / 3) + 1).cast("int")


def fiscal_month(d) -> Column:
    c = col_(d)
    return (((F.month(c) + 2) % 12) + 1).cast("int")


def fiscal_year_start(as_of) -> dt.date:
    """First day of the October-start fiscal year containing a date."""
    d = dt.date.fromisoformat(str(as_of)[:10])
    return dt.date(d.year if d.month >= 10 else d.year - 1, 10, 1)


def business_days(start, end) -> Column:
    """Days between, less 2 per week boundary crossed (weeks start Sunday),
    less 1 when the start is a Sunday and 1 when the end is a Saturday.
    Holidays are ignored: Monday to Friday of one week gives 4."""
    s, e = col_(start), col_(end)
    weeks = F.datediff(F.date_sub(e, F.dayofweek(e) - 1), F.date_sub(s, F.dayofweek(s) - 1)) / 7
    return (
        F.datediff(e, s)
        - 2 * weeks
        - F.when(F.dayofweek(s) == 1, 1).otherwise(0)
        - F.when(F.dayofweek(e) == 7, 1).otherwise(0)
    ).cast("int")


def date_spine(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per day from start to end inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(as_date(start), as_date(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def month_start(d) -> Column:
    return F.trunc(col_(d), "month")
