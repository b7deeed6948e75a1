"""Reference SQL (DuckDB dialect) that states what some jobs return, for testing them.

Each ``.sql`` file beside the plan modules is one query over the extract tables
registered as views under their own names; ``{request_state}`` and
``{staged_evaluation_rows}`` stand for shared CTEs and ``{as_of}`` for the job's reference date.
"""

from __future__ import annotations

from pathlib import Path

PLANS = Path(__file__).parent / "plans"

# Reference date each query's default uses.
AS_OF = {
    "data_freshness": "2026-01-15",
    "claim_processing": "2025-12-31",
    "drill_across_claims": "2025-12-31",
}
DEFAULT_AS_OF = "2026-01-15"
FRAGMENTS = ("request_state", "staged_evaluation_rows")


def query(name: str, as_of: str | None = None) -> str:
    text = (PLANS / f"{name}.sql").read_text()
    for fragment in FRAGMENTS:
        text = text.replace(f"{{{fragment}}}", (PLANS / f"{fragment}.sql").read_text())
    return text.replace("{as_of}", as_of or AS_OF.get(name, DEFAULT_AS_OF))


def all_queries() -> dict[str, str]:
    return {p.stem: query(p.stem) for p in sorted(PLANS.glob("*.sql")) if p.stem not in FRAGMENTS}
