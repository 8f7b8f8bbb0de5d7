"""Feature presets: sizes, one row per cohort user, no leak from rows at or after the anchor."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staywise.operators.snapshots import rolling_cohorts
from staywise.plans import features as FT
from staywise.sources.tables import Logs, read_logs

SIZES = {"features_v1": 71, "features_v2": 116, "features_v3": 170}


@pytest.fixture(scope="module")
def small_logs(spark):
    return read_logs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.mark.parametrize("name", sorted(SIZES))
def test_sizes_and_keys(spark, small_logs, name):
    table = getattr(FT, name)(small_logs)
    assert len(table.columns) - 3 == SIZES[name]
    assert len(set(table.columns)) == len(table.columns)
    keys = sorted((r["anchor"], r["user_id"], r["label"]) for r in table.select("anchor", "user_id", "label").collect())
    cohort = sorted(tuple(r) for r in rolling_cohorts(small_logs).collect())
    assert keys == cohort
    nulls = table.select([F.count_if(F.col(c).isNull()).alias(c) for c in table.columns if c != "label"]).first()
    assert all(v == 0 for v in nulls.asDict().values())


def _rows(df):
    """Sorted rows; doubles rounded to 9 significant digits, since sums of doubles depend on their order."""
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def _later_copies(logs: Logs, anchor: int) -> Logs:
    """The logs plus copies of every row moved to days anchor .. anchor + 6."""

    def shifted(df, col="day"):
        moved = df.withColumn(col, F.lit(anchor) + F.pmod(F.col(col), F.lit(7)))
        return df.unionByName(moved)

    return Logs(
        register=logs.register,
        launch=shifted(logs.launch),
        create=shifted(logs.create),
        activity=shifted(logs.activity),
    )


@pytest.mark.parametrize("name", sorted(SIZES))
def test_rows_at_or_after_the_anchor_never_change_features(spark, small_logs, name):
    build = getattr(FT, name)
    before = build(small_logs, anchors=(17,)).drop("label")
    after = build(_later_copies(small_logs, 17), anchors=(17,)).drop("label")
    assert _rows(before) == _rows(after)


def test_all_anchors_in_one_plan_equal_single_anchor_runs(spark, small_logs):
    together = FT.features_v3(small_logs)
    for anchor in (17, 24, 31):
        alone = FT.features_v3(small_logs, anchors=(anchor,))
        assert _rows(together.where(F.col("anchor") == anchor)) == _rows(alone)
