"""Shared fixtures: a local Spark session, the test tables and DuckDB views over them.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import numbers
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from staywise.session import local_session

TABLES = (
    "register_log",
    "launch_log",
    "create_log",
    "activity_log",
    "raw_lines",
    "model_scores",
    "feature_gains",
    "fold_results",
    "embeddings",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staywise-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_views(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scales")
    return folder


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    con = duck_views(odd_dir)
    yield con
    con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("0", "")
    if isinstance(v, (bool, np.bool_)):
        return ("4", int(v))
    if isinstance(v, numbers.Integral):
        return ("1", int(v))
    if isinstance(v, numbers.Real):
        if math.isnan(v):
            return ("0", "")
        return ("1", round(float(v), 6))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("2", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("3", v.value)
    return ("5", str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "1":
        if isinstance(a[1], int) and isinstance(b[1], int):
            return a[1] == b[1]
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
    if a[0] == "2":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Same columns in the same order and the same multiset of rows (floats to 1e-6)."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    rows_a = sorted(tuple(_norm(v) for v in row) for row in actual.itertuples(index=False, name=None))
    rows_e = sorted(tuple(_norm(v) for v in row) for row in expected.itertuples(index=False, name=None))
    for ra, re_ in zip(rows_a, rows_e):
        assert all(_close(x, y) for x, y in zip(ra, re_)), (ra, re_)
