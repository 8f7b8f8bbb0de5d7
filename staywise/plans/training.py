"""Training and validation jobs: from the four logs to scores, reports and user lists.

The labelled snapshots (anchors 17 and 24) train, the anchor-31 cohort is
scored. Feature tables are checkpointed into the session's checkpoint folder
before fitting, so every model fit and every fold reads a short lineage, and a
lost executor recomputes from the checkpoint instead of from the raw logs.

Each job returns its result as a DataFrame and also writes the files a run
leaves behind (score files, id lists, reports) under a fresh folder of the
session's checkpoint directory; the ``*_to`` variants take that folder as an
argument.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import ANCHORS, SEED, THRESHOLD, TOP_FRACTION
from staywise.models.folds import random_holdout, stratified_folds
from staywise.models.grouped_boosting import Fit, Grown, grow_together, score_rows
from staywise.operators import metrics, scores
from staywise.operators.reports import importance_report, metric_summary
from staywise.operators.snapshots import rolling_cohorts
from staywise.plans import features as FT
from staywise.session import ensure_checkpoint_dir, work_path
from staywise.sources import sinks
from staywise.sources.tables import read_logs

TRAIN_ANCHORS = ANCHORS[:2]
SCORE_ANCHOR = ANCHORS[-1]
BAG_SEEDS = tuple(range(2018, 2028))
KEYS = ["anchor", "user_id"]

NO_FOLD = -1

# The main booster, and the second one of the two-model ensemble: shallower, slower, sampled.
MAIN = Fit(NO_FOLD, rounds=100, patience=None)
ALTERNATIVE = replace(MAIN, depth=3, step=0.05, rows=0.8)
# Bagging members sample 0.9 of the rows and of the features.
BAGGED = replace(MAIN, rows=0.9, features=0.9)
STOPPING = Fit(0)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a table in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def feature_table(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """The labelled feature table of one set for all three snapshots, checkpointed."""
    build = {1: FT.features_v1, 2: FT.features_v2, 3: FT.features_v3}[version]
    return checkpointed(build(read_logs(spark, tables_dir)))


def _train(table: DataFrame) -> DataFrame:
    return table.where(F.col("anchor").isin(list(TRAIN_ANCHORS)) & F.col("label").isNotNull())


def _scoring(table: DataFrame) -> DataFrame:
    return table.where(F.col("anchor") == SCORE_ANCHOR)


def _importances(spark: SparkSession, grown: Grown, run_id: str) -> DataFrame:
    """Gains of every fit's features as (run_id, fold, feature, gain) rows for ``importance_report``."""
    gains = [(run_id, i, name, g.importances().get(j, 0.0)) for i, g in enumerate(grown.fits) for j, name in enumerate(grown.features)]
    return spark.createDataFrame(gains, "run_id STRING, fold INT, feature STRING, gain DOUBLE")


def _held_out(rows: DataFrame, is_held: Column) -> DataFrame:
    """``rows`` with fold 0 for those held out and 1 for the others."""
    return rows.withColumn("fold", F.when(is_held, 0).otherwise(1))


# Scores and selections ---------------------------------------------------------------------


def boosted_scores_of(table: DataFrame, features: Sequence[str] = FT.MAIN_FEATURES, fits: Sequence[Fit] = (MAIN,)) -> DataFrame:
    """(user_id, fit, score) of the anchor-31 cohort from boosters grown on anchors 17 and 24."""
    grown = grow_together(_train(table).withColumn("fold", F.lit(0)), features, fits)
    return score_rows(_scoring(table), grown, ["user_id"])


def boosted_scores_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    scored = checkpointed(boosted_scores_of(feature_table(spark, tables_dir, 1)).drop("fit"))
    sinks.write_scores(scored, os.path.join(out_dir, "scores"))
    return scored


def boosted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(active) for every anchor-31 cohort user, from boosted trees trained on anchors 17 and 24."""
    return boosted_scores_to(spark, tables_dir, work_path(spark, "boosted_scores"))


def run_prediction(spark: SparkSession, tables_dir: str, out_dir: str, folds: int = 10) -> DataFrame:
    """The whole selection run, with its files; returns the selected users.

    Writes the labelled feature table partitioned by anchor, the scores with a
    header, the selected ids one per line, and a cross-validation report of AUC
    and F1 at 0.396 per fold, for the same number of rounds as the scores come
    from, with the importances summed over the folds.
    """
    table = feature_table(spark, tables_dir, 1)
    sinks.write_table(table, os.path.join(out_dir, "features"), partition_by=["anchor"])
    scored = checkpointed(boosted_scores_of(table).drop("fit"))
    sinks.write_scores(scored, os.path.join(out_dir, "scores"))
    selected = scored.where(F.col("score") >= F.lit(THRESHOLD)).select("user_id")
    sinks.write_id_list(selected, os.path.join(out_dir, "selected"))
    report, importances = cross_validation_report(spark, table, MAIN, folds)
    sinks.write_csv(report, os.path.join(out_dir, "validation"))
    sinks.write_csv(importances, os.path.join(out_dir, "importances"))
    return selected


def predict_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchor-31 users whose predicted probability of returning is at least 0.396."""
    return run_prediction(spark, tables_dir, work_path(spark, "predict_active_users"))


def two_model_ensemble_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    table = feature_table(spark, tables_dir, 1)
    scored = boosted_scores_of(table, FT.TWO_MODEL_FEATURES, [MAIN, ALTERNATIVE])
    run = F.when(F.col("fit") == 0, "first").otherwise("second").alias("run_id")
    stacked = scored.select(run, F.lit(SCORE_ANCHOR).alias("anchor"), "user_id", "score")
    blended = checkpointed(scores.logit_blend(stacked, "first", ("second",)).select("user_id", "score"))
    sinks.write_scores(blended, os.path.join(out_dir, "scores"))
    return blended


def two_model_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two differently configured boosters on the 42-feature set, blended in logit space."""
    return two_model_ensemble_to(spark, tables_dir, work_path(spark, "two_model_ensemble"))


def seed_bagging_scores_to(spark: SparkSession, tables_dir: str, out_dir: str, seeds: Sequence[int] = BAG_SEEDS) -> DataFrame:
    scored = boosted_scores_of(feature_table(spark, tables_dir, 1), fits=[replace(BAGGED, seed=seed) for seed in seeds])
    averaged = checkpointed(scored.groupBy("user_id").agg(F.avg("score").alias("score")))
    sinks.write_scores(averaged, os.path.join(out_dir, "scores"))
    sinks.write_id_list(averaged.where(F.col("score") >= F.lit(THRESHOLD)), os.path.join(out_dir, "selected"))
    return averaged


def seed_bagging_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean P(active) of ten boosters (seeds 2018..2027) sampling 0.9 of rows and features."""
    return seed_bagging_scores_to(spark, tables_dir, work_path(spark, "seed_bagging_scores"))


# Folds and holdouts -------------------------------------------------------------------------


def labelled_folds(table: DataFrame, k: int = 10, seed: int = SEED) -> DataFrame:
    return stratified_folds(_train(table), k=k, seed=seed)


def stratified_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled snapshot rows of anchors 17 and 24 dealt into ten label-stratified folds."""
    cohorts = rolling_cohorts(read_logs(spark, tables_dir)).where(F.col("anchor").isin(list(TRAIN_ANCHORS)))
    return stratified_folds(cohorts).select("anchor", "user_id", "label", "fold")


def random_holdout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anchor-17 labelled cohort with a random fifth held out."""
    cohorts = rolling_cohorts(read_logs(spark, tables_dir)).where(F.col("anchor") == TRAIN_ANCHORS[0])
    return random_holdout(cohorts).select("anchor", "user_id", "label", "holdout")


# Validation -----------------------------------------------------------------------------------


def early_stopping_fit_to(spark: SparkSession, tables_dir: str, out_dir: str, fit: Fit = STOPPING) -> DataFrame:
    rows = _held_out(_train(feature_table(spark, tables_dir, 1)), F.col("anchor") == TRAIN_ANCHORS[1])
    grown = grow_together(rows, FT.MAIN_FEATURES, [fit])
    sinks.write_scores(score_rows(rows, grown, ["user_id"], held_out=True).drop("fit"), os.path.join(out_dir, "validation_scores"))
    model = grown.fits[0]
    best = model.aucs[model.best_round - 1] if model.trees else None
    return spark.createDataFrame([(model.best_round, best, len(model.trees))], "best_round INT, best_auc DOUBLE, rounds INT")


def early_stopping_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grow boosted trees on anchor 17 while validation AUC on anchor 24 improves."""
    return early_stopping_fit_to(spark, tables_dir, work_path(spark, "early_stopping_fit"))


def fold_metrics(spark: SparkSession, data: DataFrame, fits: Sequence[Fit]) -> tuple[DataFrame, Grown]:
    """Per fit its seed and fold, with AUC, F1 at 0.396 and best round on the rows of ``data`` held out from it, and the models."""
    grown = grow_together(data, FT.MAIN_FEATURES, fits)
    scored = score_rows(data, grown, ["label"], held_out=True)
    counts = {r["fit"]: r for r in metrics.confusion(scored, ["fit"], F.col("score") >= THRESHOLD).collect()}
    rows = []
    for i, g in enumerate(grown.fits):
        tp, wrong = (counts[i]["tp"], counts[i]["fp"] + counts[i]["fn"]) if i in counts else (0, 0)
        auc = g.aucs[g.best_round - 1] if g.trees else None
        rows.append((g.fit.seed, g.fit.fold, auc, 2 * tp / (2 * tp + wrong) if tp else 0.0, g.best_round))
    return spark.createDataFrame(rows, "seed INT, fold INT, auc DOUBLE, f1 DOUBLE, best_round INT"), grown


def cross_validation_report(spark: SparkSession, table: DataFrame, fit: Fit = STOPPING, folds: int = 10) -> tuple[DataFrame, DataFrame]:
    """Per-fold (fold, auc, f1, best_round) and importances summed over folds as percentages."""
    data = checkpointed(labelled_folds(table, folds))
    report, grown = fold_metrics(spark, data, [replace(fit, fold=fold) for fold in range(folds)])
    return report.drop("seed"), importance_report(_importances(spark, grown, "cv"))


def cross_validate_boosted_to(spark: SparkSession, tables_dir: str, out_dir: str, fit: Fit = STOPPING) -> DataFrame:
    report, importances = cross_validation_report(spark, feature_table(spark, tables_dir, 1), fit)
    sinks.write_csv(importances, os.path.join(out_dir, "importances"))
    summary = metric_summary(report.withColumn("run_id", F.lit("cv")).withColumn("seed", F.lit(SEED)))
    sinks.write_csv(summary, os.path.join(out_dir, "summary"))
    return report


def cross_validate_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold stratified validation with early stopping: AUC, F1 at 0.396 and best round per fold."""
    return cross_validate_boosted_to(spark, tables_dir, work_path(spark, "cross_validate_boosted"))


def repeated_cv_by_seed_to(
    spark: SparkSession, tables_dir: str, out_dir: str, seeds: Sequence[int] = BAG_SEEDS, fit: Fit = replace(STOPPING, rows=0.9, features=0.9)
) -> DataFrame:
    data = checkpointed(labelled_folds(feature_table(spark, tables_dir, 1), 10))
    results, _ = fold_metrics(spark, data, [replace(fit, seed=seed, fold=fold) for seed in seeds for fold in range(10)])
    sinks.write_csv(metric_summary(results.withColumn("run_id", F.lit("bagging"))), os.path.join(out_dir, "summary"))
    return results


def repeated_cv_by_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold validation repeated for model seeds 2018..2027 on the same folds."""
    return repeated_cv_by_seed_to(spark, tables_dir, work_path(spark, "repeated_cv_by_seed"))


def out_of_fold_scores(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every labelled row scored by two boosters grown on the folds that exclude it."""
    data = checkpointed(labelled_folds(feature_table(spark, tables_dir, 1), k))
    grown = grow_together(data, FT.MAIN_FEATURES, [replace(fit, fold=fold) for fit in (MAIN, ALTERNATIVE) for fold in range(k)])
    scored = score_rows(data, grown, [*KEYS, "label"], held_out=True).groupBy(*KEYS, "label")
    return checkpointed(
        scored.agg(F.max(F.when(F.col("fit") < k, F.col("score"))).alias("predict1"), F.max(F.when(F.col("fit") >= k, F.col("score"))).alias("predict2"))
    )


def temporal_holdout_eval_to(spark: SparkSession, tables_dir: str, out_dir: str, fit: Fit = STOPPING) -> DataFrame:
    table = feature_table(spark, tables_dir, 2)
    feats = [c for c in table.columns if c not in ("anchor", "user_id", "label") and c not in FT.V2_DROPPED]
    rows = _held_out(_train(table), F.col("anchor") == TRAIN_ANCHORS[1])
    grown = grow_together(rows, feats, [fit])
    scored = score_rows(rows, grown, KEYS, held_out=True).withColumn("run_id", F.lit("holdout"))
    predicted = scores.top_fraction(scored, TOP_FRACTION, ["run_id", "anchor"])
    joined = checkpointed(predicted.drop("fit").join(rows.drop("fold"), KEYS))
    wrong = joined.where(F.col("predicted") != F.col("label")).drop("run_id")
    sinks.write_csv(wrong, os.path.join(out_dir, "misclassified"))
    sinks.write_csv(importance_report(_importances(spark, grown, "holdout")), os.path.join(out_dir, "importances"))
    counts = metrics.confusion(joined, [], F.col("predicted") == 1)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    best = grown.fits[0]
    return counts.select(
        F.lit(best.aucs[best.best_round - 1] if best.trees else None).cast("double").alias("auc"),
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        metrics.f1_expr(tp, fp, fn).alias("f1"),
        (tp + fp + fn + F.col("tn")).cast("long").alias("rows"),
    )


def temporal_holdout_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on anchor 17 with v2 features, validate on anchor 24 labelling the top 57.7137%."""
    return temporal_holdout_eval_to(spark, tables_dir, work_path(spark, "temporal_holdout_eval"))


def population_holdout_eval_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    table = feature_table(spark, tables_dir, 3)
    feats = [c for c in table.columns if c not in ("anchor", "user_id", "label") and c not in FT.V3_DROPPED]
    # Two user populations: B (odd ids) trains, A (even ids) validates.
    labelled = _held_out(_train(table), F.col("user_id") % 2 == 0)
    grown = grow_together(labelled, feats, [replace(MAIN, fold=0)])
    scored = checkpointed(score_rows(labelled, grown, [*KEYS, "label"], held_out=True).drop("fit"))
    sweep = checkpointed(metrics.top_k_sweep(scored.withColumn("run_id", F.lit("A")), ["run_id"], id_cols=("user_id", "anchor")))
    # The chosen cut-off is one number; every row at or above it is labelled active.
    cutoff = sweep.where(F.col("best") == 1).select("cutoff").first()["cutoff"]
    marked = scored.withColumn("predicted", (F.col("score") >= F.lit(cutoff)).cast("int"))
    wrong = marked.where(F.col("predicted") != F.col("label"))
    sinks.write_csv(wrong.join(labelled.drop("fold"), KEYS + ["label"]), os.path.join(out_dir, "misclassified"))
    sinks.write_csv(importance_report(_importances(spark, grown, "population")), os.path.join(out_dir, "importances"))
    return sweep.select("k", "f1", "best")


def population_holdout_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on odd user ids (population B), validate on even ids (A) pooled over anchors 17 and 24, sweep top-K sizes."""
    return population_holdout_eval_to(spark, tables_dir, work_path(spark, "population_holdout_eval"))
