"""Each job that has a reference SQL constant next to its code must return the same rows as DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.oracle import assert_matches_sql

PLAN_MODULES = ["maintenance", "telemetry", "work_orders", "orders", "energy", "governance", "lake",
                "quality_checks", "scorecard", "corpus", "history", "promotion", "availability"]


def _cases():
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"lakeworks.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                job = attr[: -len("_SQL")].lower()
                if hasattr(mod, f"run_{job}"):
                    yield pytest.param(name, job, id=job)


@pytest.mark.parametrize("module,job", list(_cases()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, module, job, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    mod = importlib.import_module(f"lakeworks.plans.{module}")
    df = getattr(mod, f"run_{job}")(spark, root)
    assert_matches_sql(df, root, getattr(mod, f"{job.upper()}_SQL"), tol=1e-6)
