"""Curves, drift and signal of features against plain Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staywise.plans import insights
from staywise.plans.features import features_v1
from staywise.sources.tables import read_logs


def rising_fit(labels: np.ndarray) -> np.ndarray:
    """The least-squares rising curve at each place: the greatest over starts of the least over ends of the mean between."""
    sums = np.concatenate([[0], np.cumsum(labels[:, 0])]), np.concatenate([[0], np.cumsum(labels[:, 1])])
    mean = lambda a, b: (sums[0][b] - sums[0][a]) / (sums[1][b] - sums[1][a])
    n = len(labels)
    return np.array([max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)])


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_calibrated_scores_lie_on_the_least_squares_rising_curve(spark, odd_dir):
    scores = spark.read.parquet(f"{odd_dir}/model_scores.parquet").toPandas()
    scores = scores[np.isfinite(scores["score"].astype(float))]
    launches = spark.read.parquet(f"{odd_dir}/launch_log.parquet").filter("day between 24 and 30").toPandas()
    expected = []
    for run, part in scores.groupby("run_id"):
        tuning = part[part["anchor"] == 24]
        if len(tuning):
            back = tuning["user_id"].isin(launches["user_id"]).groupby(tuning["score"]).agg(["sum", "count"])
            rows = part[part["anchor"] == 31]
            curve = np.interp(rows["score"], back.index, rising_fit(back.to_numpy()))
            expected += zip(rows["run_id"], rows["user_id"], rows["score"], curve)
    found = sorted(map(tuple, insights.calibrated_scores(spark, odd_dir).collect()))
    assert len(found) == len(expected) > 100
    assert [r[:3] for r in found] == [r[:3] for r in sorted(expected)]
    assert np.allclose([r[3] for r in found], [r[3] for r in sorted(expected)])


def test_drift_and_signal_of_features_match_plain_counts(spark, tables):
    table = features_v1(read_logs(spark, tables)).toPandas().drop(columns="user_id")
    names = [c for c in table.columns if c not in ("anchor", "label")]
    assert len(names) == 71
    drift = {r["feature"]: r for r in insights.feature_drift(spark, tables).collect()}
    signal = {(r["anchor"], r["feature"]): r["auc"] for r in insights.feature_signal(spark, tables).collect()}
    assert set(drift) == set(names) and set(signal) == {(a, n) for a in (17, 24) for n in names}
    for name in names:
        values = table[name].astype(float).round(6)
        train, score = (np.sort(values[table["anchor"].isin(a)].to_numpy()) for a in ([17, 24], [31]))
        every = np.unique(values)
        far = np.abs(np.searchsorted(train, every, "right") / len(train) - np.searchsorted(score, every, "right") / len(score)).max()
        assert np.allclose([drift[name][c] for c in ("train_mean", "score_mean", "distance")], [train.mean(), score.mean(), far])
        for anchor in (17, 24):
            of = table["anchor"] == anchor
            ones, zeros = (pd.Series(values[of & (table["label"] == v)]).to_numpy()[:, None] for v in (1, 0))
            assert np.isclose(signal[(anchor, name)], (ones > zeros.T).mean() + (ones == zeros.T).mean() / 2)
