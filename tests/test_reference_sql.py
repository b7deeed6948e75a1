"""Jobs against independently written DuckDB SQL over the same tables."""

import importlib

import pytest

from examflow import reference_sql
from tests.compare import assert_same, duckdb_over

MODULES = ["examflow.plans.requests", "examflow.plans.bottleneck", "examflow.plans.staging", "examflow.plans.marts",
           "examflow.plans.warehouse", "examflow.plans.quality", "examflow.plans.runs", "examflow.plans.lifecycle",
           "examflow.streaming.jobs", "examflow.plans.appointments", "examflow.plans.loads", "examflow.plans.payments",
           "examflow.plans.facility_months", "examflow.plans.drill_across", "examflow.plans.request_checks"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", ["bottleneck_frequency", "stage_exam_requests", "qa_cycle_metrics"])
def test_matches_reference_sql_on_small_scale(spark, small_dir, name):
    con = duckdb_over(small_dir)
    assert_same(job(name)(spark, small_dir), con, reference_sql.query(name))
