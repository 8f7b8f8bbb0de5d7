"""Hand-worked feature values on a tiny made-up log: sentinels, ties, repeats and window edges.

Anchor T = 17 observes days 1..16. The users (all made up for the test):

* 1: registered day 2 (type 11, device 5); launches on days 3, 3, 10, 15, 16; actions
  on days 10 (three rows) and 15 (three rows); creates a video on day 16.
* 2: never registered; one launch on day 16; no actions, no creations.
* 3: registered day 5; launches on days 14 and 20 (after T); acts on day 20 only.
"""

from __future__ import annotations

import datetime as dt

import pytest

from staywise.plans import features as FT
from staywise.sources.tables import ACTIVITY_SCHEMA, CREATE_SCHEMA, LAUNCH_SCHEMA, REGISTER_SCHEMA, Logs

TS = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def v1(spark):
    register = spark.createDataFrame([(1, 2, 11, 5), (3, 5, 0, 7)], REGISTER_SCHEMA)
    launch = spark.createDataFrame([(1, d, TS) for d in (3, 3, 10, 15, 16)] + [(2, 16, TS), (3, 14, TS), (3, 20, TS)], LAUNCH_SCHEMA)
    create = spark.createDataFrame([(1, 16)], CREATE_SCHEMA)
    acts = [(1, 10, 0, 100 + i, 9, 0, TS) for i in range(3)] + [(1, 15, 1, 200 + i, 9, 1, TS) for i in range(3)]
    acts += [(3, 20, 0, 300, 9, 0, TS)]
    activity = spark.createDataFrame(acts, ACTIVITY_SCHEMA)
    table = FT.features_v1(Logs(register, launch, create, activity), anchors=(17,))
    return {r["user_id"]: r.asDict() for r in table.collect()}


def test_cohort_and_labels(v1):
    assert sorted(v1) == [1, 2, 3]
    assert v1[3]["label"] == 1 and v1[1]["label"] == 0 and v1[2]["label"] == 0


def test_registration_fields(v1):
    assert (v1[1]["register_day"], v1[1]["register_type"], v1[1]["device_type"], v1[1]["register_length"]) == (2, 9, 5, 15)
    assert (v1[2]["register_day"], v1[2]["register_type"], v1[2]["device_type"], v1[2]["register_length"]) == (-1, -1, -1, -1)


def test_recency_and_counts(v1):
    u = v1[1]
    assert (u["last_launch_day"], u["launch_diff_target_day"]) == (16, 1)
    assert (u["launch_in_1"], u["launch_in_3"], u["launch_in_7"], u["launch_in_14"]) == (1, 2, 3, 5)
    assert (u["act_in_1"], u["act_in_3"], u["act_in_7"]) == (0, 3, 6)
    assert v1[2]["last_act_day"] == -1 and v1[2]["act_in_14"] == 0
    assert v1[3]["last_act_day"] == -1  # its only action is after the anchor


def test_launch_gaps_count_same_day_repeats_as_minus_one(v1):
    u = v1[1]
    # Launch rows 3, 3, 10, 15, 16 give gaps -1, 6, 4, 0.
    assert (u["launch_diff_max"], u["launch_diff_min"]) == (6, -1)
    assert u["launch_diff_avg"] == pytest.approx(9 / 5)
    assert u["launch_diff_var"] == pytest.approx(((-1 - 2.25) ** 2 + (6 - 2.25) ** 2 + (4 - 2.25) ** 2 + (0 - 2.25) ** 2) / 3)
    assert u["total_launch_count"] == 5
    assert (u["continuous_launch_times"], u["continuous_launch_ratio"]) == (1, pytest.approx(1 / 4))
    assert (v1[2]["continuous_launch_times"], v1[2]["continuous_launch_ratio"]) == (-1, 0)
    assert v1[2]["launch_diff_max"] == -1 and v1[2]["total_launch_count"] == 1


def test_creation_sentinels(v1):
    assert v1[1]["total_create_count"] == 1 and v1[1]["last_create_day"] == 16
    assert v1[2]["total_create_count"] == -1 and v1[2]["create_diff_max"] == -1


def test_daily_action_statistics_and_peak_day_tie(v1):
    u = v1[1]
    assert (u["day_act_max"], u["day_act_min"], u["day_act_avg"], u["day_act_median"], u["act_day_count"]) == (3, 3, 3.0, 3.0, 2)
    assert u["day_act_var"] == 0.0
    # Both active days have 3 actions; the earlier day wins the tie.
    assert u["day_act_max_distance"] == 10
    assert (u["last_second_diff"], u["last_second_diff_max"]) == (0, 0)


def test_tenure_rates(v1):
    # 5 launches over a tenure of min(17 - 2, 16) = 15 days; 6 actions likewise.
    assert v1[1]["avg_launch_after_reg"] == pytest.approx(5 / 15)
    assert v1[1]["avg_act_after_reg"] == pytest.approx(6 / 15)
    assert v1[2]["avg_launch_after_reg"] == -1
