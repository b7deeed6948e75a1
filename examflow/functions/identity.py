"""Identity and tenure expressions for person records: business key, display name,
postal address, age and years of service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from examflow.functions.cleanse import blank_to_null, col_, upper_trim
from examflow.functions.dates import as_date


def business_key(va_id: str | Column, ssn: str | Column) -> Column:
    """The VA identifier when present, else ``SSN-<ssn>``; NULL when neither is known."""
    return F.coalesce(blank_to_null(va_id), F.concat(F.lit("SSN-"), blank_to_null(ssn)))


def display_name(last: str | Column, first: str | Column, middle: str | Column) -> Column:
    """``LAST, FIRST M.``: upper-case, with the middle initial only when a middle name is given."""
    initial = F.when(upper_trim(middle).isNotNull(), F.concat(F.lit(" "), F.substring(upper_trim(middle), 1, 1), F.lit(".")))
    return F.concat(upper_trim(last), F.lit(", "), upper_trim(first), F.coalesce(initial, F.lit("")))


def full_address(*parts: str | Column) -> Column:
    """Non-empty parts joined by ``, ``; empty parts are skipped, not left as gaps."""
    return F.concat_ws(", ", *[blank_to_null(p) for p in parts])


def age_at(birth: str | Column, at) -> Column:
    """Calendar years between the birth date and ``at``, counted as year boundaries
    crossed (the year of ``at`` less the birth year), so a birthday later in the year
    still counts."""
    return (F.year(as_date(at)) - F.year(col_(birth))).cast("int")


def years_of_service(start: str | Column, end: str | Column, as_of) -> Column:
    """Days of service over 365.25, to two places; an open service period runs to ``as_of``."""
    days = F.datediff(F.coalesce(col_(end), as_date(as_of)), col_(start))
    return F.round(days / F.lit(365.25), 2).cast("decimal(5,2)")
