"""Every job with reference SQL returns what the SQL computes in DuckDB (sf0.01 and the odd tables)."""

from __future__ import annotations

import pytest

from staywise.plans import insights, jobs
from staywise.plans.reference_sql import reference_sql

from tests.conftest import assert_same_rows

SQL = reference_sql()


def job(name: str):
    return getattr(insights, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(name, spark, duck, sf001):
    actual = job(name)(spark, sf001).toPandas()
    expected = duck.execute(SQL[name]).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_tables(name, spark, duck_odd, odd_dir):
    actual = job(name)(spark, odd_dir).toPandas()
    expected = duck_odd.execute(SQL[name]).df()
    assert_same_rows(actual, expected)
