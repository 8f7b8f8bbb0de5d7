"""Physical plans of the table jobs: no Python in the row path and no Cartesian products."""

from __future__ import annotations

import inspect

import pytest

from staywise.plans import jobs

SKIP = {"write_cohorts"}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and not name.endswith("_to") and name not in SKIP
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_joins_on_keys(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, (name, found)
