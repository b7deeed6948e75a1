"""Rule-based row scoring: weighted points and a list of failed rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A row rule: condition that should hold, its weight and the issue text when it fails."""

    name: str
    condition: Column | str
    weight: int
    issue: str

    def column(self) -> Column:
        c = self.condition
        return F.expr(c) if isinstance(c, str) else c


def score(rules: list[Rule]) -> Column:
    """Sum of the weights of rules that hold; a NULL test earns 0."""
    total = F.lit(0)
    for r in rules:
        total = total + F.when(r.column(), F.lit(r.weight)).otherwise(F.lit(0))
    return total.cast("int")


def issues(rules: list[Rule], sep: str = "; ") -> Column:
    """Failed rules' issue texts joined by ``sep``; NULL when every rule holds."""
    failed = [F.when(~F.coalesce(r.column(), F.lit(False)), F.lit(r.issue)) for r in rules]
    joined = F.concat_ws(sep, *failed)
    return F.when(F.length(joined) > 0, joined)


def not_null(c: str) -> str:
    """Condition text: the column is present."""
    return f"{c} IS NOT NULL"


# Weights of the golden veteran record (sum 100).
VETERAN_RULES = [
    Rule("ssn", not_null("veteran_ssn"), 20, "Missing SSN"),
    Rule("first_name", not_null("first_name"), 15, "Missing first name"),
    Rule("last_name", not_null("last_name"), 15, "Missing last name"),
    Rule("date_of_birth", not_null("date_of_birth"), 15, "Missing DOB"),
    Rule("email", not_null("email"), 10, "Missing email"),
    Rule("phone", not_null("phone"), 10, "Missing phone"),
    Rule("disability_rating", "disability_rating BETWEEN 0 AND 100", 10, "Invalid disability rating"),
    Rule("state", not_null("state"), 5, "Missing state"),
]

# Weights of the golden evaluator record.
EVALUATOR_RULES = [
    Rule("npi", not_null("evaluator_npi"), 20, "Missing NPI"),
    Rule("first_name", not_null("first_name"), 15, "Missing first name"),
    Rule("last_name", not_null("last_name"), 15, "Missing last name"),
    Rule("specialty", not_null("specialty_code"), 15, "Unmapped specialty"),
    Rule("va_certified", "va_certified_flag", 15, "Not VA certified"),
    Rule("credentials", not_null("credentials"), 10, "Missing credentials"),
    Rule("license_expiration", not_null("license_expiration_date"), 10, "Missing licence expiry"),
]

# Weights of the golden facility record.
FACILITY_RULES = [
    Rule("name", not_null("facility_name"), 20, "Missing name"),
    Rule("type", not_null("facility_type"), 15, "Missing type"),
    Rule("city", not_null("city"), 15, "Missing city"),
    Rule("state", not_null("state"), 15, "Missing state"),
    Rule("phone", not_null("phone"), 10, "Missing phone"),
    Rule("email", not_null("email"), 10, "Missing email"),
    Rule("time_zone", not_null("time_zone"), 10, "Missing time zone"),
    Rule("active", "active_flag", 5, "Inactive"),
]
