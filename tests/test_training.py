"""Training jobs keep their laws: one row per key, metrics and scores in range, files written."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from staywise.operators.snapshots import rolling_cohorts
from staywise.plans import features as FT
from staywise.plans import training
from staywise.sources.tables import read_logs

# Few rounds keep the tests short; the jobs' defaults are 2,000 rounds and patience 150.
SHORT = replace(training.STOPPING, rounds=12, patience=4)


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    return rolling_cohorts(read_logs(spark, sf001)).cache()


def read(spark, *path):
    return spark.read.option("header", "true").csv(os.path.join(*map(str, path)))


def users(cohort, anchor):
    return sorted(r["user_id"] for r in cohort.where(F.col("anchor") == anchor).collect())


def test_repeated_cv_has_a_row_per_seed_and_fold(spark, sf001, tmp_path):
    fit = replace(SHORT, rows=0.9, features=0.9)
    rows = training.repeated_cv_by_seed_to(spark, sf001, str(tmp_path), seeds=(2018, 2019), fit=fit).collect()
    assert sorted((r["seed"], r["fold"]) for r in rows) == [(s, f) for s in (2018, 2019) for f in range(10)]
    for r in rows:
        assert 0.0 <= r["auc"] <= 1.0 and 0.0 <= r["f1"] <= 1.0
        assert 1 <= r["best_round"] <= 12
    assert read(spark, tmp_path, "summary").count() == 3


def test_cross_validation_reports_every_fold_and_all_importances(spark, sf001, tmp_path):
    rows = training.cross_validate_boosted_to(spark, sf001, str(tmp_path), SHORT).collect()
    assert [r["fold"] for r in rows] == list(range(10))
    assert all(0.5 < r["auc"] <= 1 and 0 <= r["f1"] <= 1 for r in rows)
    assert read(spark, tmp_path, "importances").count() == len(FT.MAIN_FEATURES)


def test_scoring_jobs_score_each_cohort_user_once_and_repeatably(spark, sf001, cohort, tmp_path):
    bags = [training.seed_bagging_scores_to(spark, sf001, str(tmp_path / name), seeds=(1, 2)).collect() for name in ("a", "b")]
    assert sorted(bags[0]) == sorted(bags[1])
    blend = training.two_model_ensemble_to(spark, sf001, str(tmp_path / "two")).collect()
    for rows in (bags[0], blend):
        assert sorted(r["user_id"] for r in rows) == users(cohort, 31)
        assert all(0 <= r["score"] <= 1 for r in rows)
    selected = {int(r[0]) for r in spark.read.text(str(tmp_path / "a" / "selected")).collect()}
    assert selected == {r["user_id"] for r in bags[0] if r["score"] >= 0.396}
    assert read(spark, tmp_path, "two", "scores").count() == len(blend)


def test_prediction_run_selects_users_by_its_scores_and_leaves_its_files(spark, sf001, cohort, tmp_path):
    selected = {r["user_id"] for r in training.run_prediction(spark, sf001, str(tmp_path), folds=2).collect()}
    scored = read(spark, tmp_path, "scores").collect()
    assert selected == {int(r["user_id"]) for r in scored if float(r["score"]) >= 0.396} and 0 < len(selected) < len(scored)
    assert len(scored) == len(users(cohort, 31))
    assert read(spark, tmp_path, "validation").count() == 2


def test_out_of_fold_scores_cover_each_labelled_row_once(spark, sf001, cohort):
    rows = training.out_of_fold_scores(spark, sf001, k=3).collect()
    assert sorted((r["anchor"], r["user_id"], r["label"]) for r in rows) == sorted(map(tuple, cohort.where("anchor < 31").select("anchor", "user_id", "label").collect()))
    assert all(0 <= r["predict1"] <= 1 and 0 <= r["predict2"] <= 1 for r in rows)


def test_holdouts_count_every_row_and_list_the_wrong_ones(spark, sf001, cohort, tmp_path):
    row = training.temporal_holdout_eval_to(spark, sf001, str(tmp_path / "time"), SHORT).first()
    assert row["rows"] == len(users(cohort, 24)) and row["auc"] > 0.8
    assert 0 < read(spark, tmp_path, "time", "misclassified").count() < row["rows"]
    sweep = training.population_holdout_eval_to(spark, sf001, str(tmp_path / "people")).collect()
    assert len(sweep) == 101 and sum(r["best"] for r in sweep) == 1
    assert read(spark, tmp_path, "people", "importances").count() > 100
