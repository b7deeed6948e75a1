"""Cleansing expressions for names, contacts, codes and ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trimmed value, NULL when empty."""
    t = F.trim(col_(c))
    return F.when(F.length(t) > 0, t)


def upper_trim(c: str | Column) -> Column:
    """Trim and fold to upper case; blank becomes NULL."""
    return F.upper(blank_to_null(c))


def lower_trim(c: str | Column) -> Column:
    """Trim and fold to lower case (emails); blank becomes NULL."""
    return F.lower(blank_to_null(c))


def clean_ssn(c: str | Column) -> Column:
    """SSN with dashes and spaces removed; NULL when nothing is left."""
    s = F.regexp_replace(col_(c), r"[-\s]", "")
    return F.when(F.length(s) > 0, s)


def digits_only(c: str | Column) -> Column:
    """Keep digits only (phone numbers); NULL when none are left."""
    s = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.when(F.length(s) > 0, s)


def clean_zip(c: str | Column) -> Column:
    """Keep digits and hyphens (5-digit and ZIP+4 codes); NULL when none are left."""
    s = F.regexp_replace(col_(c), r"[^0-9-]", "")
    return F.when(F.length(s) > 0, s)


def default_country(c: str | Column, default: str = "USA") -> Column:
    """Upper-trimmed country; only NULL becomes the default, a blank value stays blank."""
    return F.coalesce(F.upper(F.trim(col_(c))), F.lit(default))


def in_range(c: str | Column, lo, hi) -> Column:
    """The value when it lies in [lo, hi], else NULL."""
    v = col_(c)
    return F.when(v.between(lo, hi), v)


def first_non_blank(*cols: str | Column) -> Column:
    """First trimmed non-blank value of the arguments."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def record_hash(*cols: str | Column) -> Column:
    """MD5 hex of the pipe-joined values, NULL taken as empty so fields cannot shift."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def count_list_items(c: str | Column, sep: str = ",") -> Column:
    """Number of non-blank trimmed items of a separated list; 0 for NULL."""
    items = F.transform(F.split(F.coalesce(col_(c), F.lit("")), sep), lambda x: F.trim(x))
    return F.size(F.filter(items, lambda x: F.length(x) > 0)).cast("int")


def mask_ssn(ssn: str | Column, role: str) -> Column:
    """SSN shown in full (FULL), as last four digits (PARTIAL) or hidden (NONE)."""
    s = col_(ssn)
    if role == "FULL":
        return s
    if role == "PARTIAL":
        return F.concat(F.lit("XXX-XX-"), F.substring(s, -4, 4))
    return F.lit(None).cast("string")


def first_match(cases: list[tuple[Column, object]], default=None) -> Column:
    """CASE WHEN chain: the value of the first condition that holds."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        d = default if isinstance(default, Column) else F.lit(default)
        expr = expr.otherwise(d)
    return expr


def band_at_least(c: str | Column, bands: list[tuple[float, str]], default: str | None = None) -> Column:
    """Label of the first band whose lower bound the value reaches (bands high to low)."""
    v = col_(c)
    return first_match([(v >= lo, label) for lo, label in bands], default)


def rating_band(c: str | Column) -> Column:
    """Disability rating bands; values in the gaps (such as 35) give NULL."""
    v = col_(c)
    return first_match([
        (v == 0, "0%"),
        (v.between(10, 30), "10-30%"),
        (v.between(40, 60), "40-60%"),
        (v.between(70, 90), "70-90%"),
        (v == 100, "100%"),
    ])
