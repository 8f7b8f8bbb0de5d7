"""Jobs that judge models, features and the audience rather than build features or scores.

They compare model runs with each other and with the plain activity rule, choose
cut-offs, calibrate scores, follow new users and daily audience, and find features
that drift and users to score again. Like all jobs they take a session and the
folder holding the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.config import ANCHORS, LAST_DAY, THRESHOLD, WINDOW
from staywise.functions.columns import anchors_covering, day_range_filter
from staywise.operators import snapshots
from staywise.operators.metrics import f1_expr, roc_auc
from staywise.operators.ranking import running_total
from staywise.operators.snapshots import cohort, launch_labels
from staywise.plans.features import features_v1
from staywise.session import work_path
from staywise.sources.tables import read_logs, read_table

TUNING_ANCHOR, SCORE_ANCHOR = ANCHORS[1:]
DAY_ONE = datetime(2026, 3, 2)  # when day 1 starts, in collection time
KEYS = ["anchor", "user_id"]


def _present(score: str = "score") -> Column:
    return F.col(score).isNotNull() & ~F.isnan(score)


# Model runs -------------------------------------------------------------------------------


def scored_cohort_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score with whether its user is in the cohort of its anchor, and the label if so."""
    cohorts = snapshots.rolling_cohorts(read_logs(spark, tables_dir)).withColumn("in_cohort", F.lit(True))
    joined = read_table(spark, tables_dir, "model_scores").join(cohorts, KEYS, "left")
    return joined.select("run_id", *KEYS, "score", F.coalesce("in_cohort", F.lit(False)).alias("in_cohort"), "label")


def baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of every run and of the activity rule (``run_id`` NULL), on the same full cohorts.

    The rule selects who acted in the last 7 days or created a video in the whole window.
    """
    anchors, logs = ANCHORS[:2], read_logs(spark, tables_dir)
    cohorts = snapshots.rolling_cohorts(logs, anchors)
    totals = cohorts.groupBy("anchor").agg(F.count("*").alias("users"), F.sum("label").alias("returned"))
    scores = read_table(spark, tables_dir, "model_scores").filter(F.col("anchor").isin(*anchors))

    def recent(log: DataFrame, days: int) -> DataFrame:
        rows = log.filter(day_range_filter("day", anchors, -days, -1))
        return rows.select(F.explode(anchors_covering("day", anchors, -days, -1)).alias("anchor"), "user_id")

    no_run = F.lit(None).cast("string").alias("run_id")
    rule = recent(logs.activity, 7).union(recent(logs.create, WINDOW)).distinct().select(no_run, *KEYS)
    chosen = scores.filter(_present() & (F.col("score") >= THRESHOLD)).select("run_id", *KEYS).distinct().union(rule).join(cohorts, KEYS)
    one = chosen.select("run_id", "anchor", F.lit(1).alias("selected"), "label")
    runs = scores.select("run_id", "anchor").distinct()
    runs = runs.union(spark.createDataFrame([(None, a) for a in anchors], "run_id STRING, anchor INT"))
    nobody = runs.select("run_id", "anchor", F.lit(0).alias("selected"), F.lit(0).alias("label"))
    counts = one.union(nobody).groupBy("run_id", "anchor").agg(F.sum("selected").alias("selected"), F.sum("label").alias("hits"))
    out = counts.join(totals, "anchor", "left").na.fill(0, ["users", "returned"])
    share = lambda of: F.try_divide(F.col("hits").cast("double"), F.col(of).cast("double"))
    f1 = F.coalesce(F.try_divide(2.0 * F.col("hits"), F.col("selected") + F.col("returned")), F.lit(0.0))
    named = [share("selected").alias("precision"), share("returned").alias("recall"), f1.alias("f1")]
    return out.select("anchor", "run_id", "users", "selected", "returned", "hits", *named)


def _labelled_scores(spark: SparkSession, tables_dir: str, kept: Column) -> tuple[DataFrame, DataFrame]:
    """The tuning snapshot's scores with labels, and those of the scoring snapshot."""
    scores = read_table(spark, tables_dir, "model_scores").filter(kept)
    launched = launch_labels(read_table(spark, tables_dir, "launch_log"), [TUNING_ANCHOR])
    tuning = scores.filter(F.col("anchor") == TUNING_ANCHOR).join(launched, KEYS, "left")
    return tuning.withColumn("label", F.coalesce("launched", F.lit(0))), scores.filter(F.col("anchor") == SCORE_ANCHOR)


def tuned_user_selection_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    tuning, scoring = _labelled_scores(spark, tables_dir, _present())
    counts = tuning.groupBy("run_id", F.col("score").alias("cutoff")).agg(F.sum("label").alias("tp"), F.sum(1 - F.col("label")).alias("fp"))
    totals = counts.groupBy("run_id").agg(F.sum("tp").alias("ones"), F.sum("fp").alias("zeros")).filter("ones > 0")
    below = running_total(counts, ["run_id"], "cutoff", ["tp", "fp"]).join(totals, "run_id")
    tp, fp = F.col("ones") - F.col("tp_before"), F.col("zeros") - F.col("fp_before")
    f1 = f1_expr(tp, fp, F.col("tp_before"))
    best = below.groupBy("run_id").agg(F.max_by("cutoff", F.struct(f1, -F.col("cutoff"))).alias("cutoff"))
    selected = scoring.join(best, "run_id").filter(F.col("score") >= F.col("cutoff")).select("run_id", "user_id", "score", "cutoff")
    selected.select("run_id", F.col("user_id").cast("string")).write.partitionBy("run_id").text(out_dir)
    return selected


def tuned_user_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the users who score at least the cut-off that was best for F1 at the latest labelled snapshot.

    The ids of each run are also written one per line.
    """
    return tuned_user_selection_to(spark, tables_dir, work_path(spark, "tuned_user_selection"))


def _pool(low: np.ndarray, high: np.ndarray, ones: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
    """Join neighbours, in rising order of score, until their share of ones rises too."""
    blocks: list[list] = []
    for block in zip(low.tolist(), high.tolist(), ones.tolist(), rows.tolist()):
        blocks.append(list(block))
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, high_, ones_, rows_ = blocks.pop()
            blocks[-1][1:] = [high_, blocks[-1][2] + ones_, blocks[-1][3] + rows_]
    return pd.DataFrame(blocks, columns=["low", "high", "ones", "rows"])


def calibrated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the scoring snapshot as return rates, by each run's least-squares rising curve at the latest labelled one.

    Neighbouring scores are joined within ranges of scores first, in many tasks. What
    is left are steps with rising shares of whole numbers of users, of which there
    are far fewer than users, so a run's steps fit in one task and in every task.
    """
    finite = _present() & (F.abs("score") < float("inf"))
    tuning, scoring = _labelled_scores(spark, tables_dir, finite)
    counts = tuning.groupBy("run_id", F.col("score").alias("low")).agg(F.sum("label").alias("ones"), F.count("*").alias("rows"))
    counts = counts.select("run_id", "low", F.col("low").alias("high"), "ones", "rows")

    def pool_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run, part in batch.groupby("run_id", sort=False):
                yield _pool(part["low"], part["high"], part["ones"], part["rows"]).assign(run_id=run)[list(batch.columns)]

    def pool_run(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("low")
        return _pool(steps["low"], steps["high"], steps["ones"], steps["rows"]).assign(run_id=steps["run_id"].iloc[0])[list(steps.columns)]

    ranges = counts.repartitionByRange("run_id", "low").sortWithinPartitions("run_id", "low")
    steps = ranges.mapInPandas(pool_sorted, counts.schema).groupBy("run_id").applyInPandas(pool_run, counts.schema).toPandas()
    curves = {}
    for run, part in steps.sort_values("low").groupby("run_id"):
        rates = (part["ones"] / part["rows"]).to_numpy()
        curves[run] = part[["low", "high"]].to_numpy().ravel(), np.repeat(rates, 2)
    sent = spark.sparkContext.broadcast(curves)

    def calibrate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run, part in batch.groupby("run_id"):
                if run in sent.value:
                    yield part.assign(calibrated=np.interp(part["score"], *sent.value[run]))

    rows = scoring.select("run_id", "user_id", "score")
    return rows.mapInPandas(calibrate, "run_id STRING, user_id BIGINT, score DOUBLE, calibrated DOUBLE")


# Features ---------------------------------------------------------------------------------


def _feature_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``anchor, label, feature, value`` for every feature of the whole-window set; fractions have 6 decimals."""
    table = features_v1(read_logs(spark, tables_dir))
    names = [c for c in table.columns if c not in (*KEYS, "label")]
    values = [F.round(c, 6).alias(c) if table.schema[c].dataType.simpleString() == "double" else F.col(c).cast("double").alias(c) for c in names]
    return table.select("anchor", "label", *values).unpivot(["anchor", "label"], names, "feature", "value")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature its mean in the training and scoring snapshots, and the largest distance of the two distributions."""
    scored = F.col("anchor") == SCORE_ANCHOR
    counts = _feature_values(spark, tables_dir).groupBy("feature", "value").agg(F.count_if(~scored).alias("train"), F.count_if(scored).alias("score"))
    upto = running_total(counts, ["feature"], "value", ["train", "score"])
    weighted = [F.sum(F.col("value") * F.col(c)).alias(f"{c}_sum") for c in ("train", "score")]
    totals = counts.groupBy("feature").agg(F.sum("train").alias("trains"), F.sum("score").alias("scores"), *weighted)
    share = lambda c: (F.col(f"{c}_before") + F.col(c)) / F.nullif(F.col(f"{c}s"), F.lit(0))
    far = upto.join(totals, "feature").groupBy("feature").agg(F.max(F.abs(share("train") - share("score"))).alias("distance"))
    means = [F.try_divide(f"{c}_sum", f"{c}s").alias(f"{c}_mean") for c in ("train", "score")]
    return far.join(totals, "feature").select("feature", *means, "distance")


def feature_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled snapshot and feature, how often a returning user has the greater value than a lost one."""
    values = _feature_values(spark, tables_dir).filter(F.col("anchor").isin(*ANCHORS[:2]))
    return roc_auc(values, ["anchor", "feature"], score="value").select("anchor", "feature", "auc")


# Audience ---------------------------------------------------------------------------------


def registration_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each registration day, how many of its new users launch the app on each later day."""
    first = read_table(spark, tables_dir, "register_log").groupBy("user_id").agg(F.min("register_day").alias("register_day"))
    sizes = first.groupBy("register_day").agg(F.count("*").alias("users")).filter(F.col("register_day") <= LAST_DAY)
    launches = read_table(spark, tables_dir, "launch_log").select("user_id", "day").distinct().join(first, "user_id")
    offset = (F.col("day") - F.col("register_day")).alias("day_offset")
    returned = launches.groupBy("register_day", offset).agg(F.count("*").alias("returned"))
    days = sizes.withColumn("day_offset", F.explode(F.sequence(F.lit(0), LAST_DAY - F.col("register_day"))))
    out = days.join(returned, ["register_day", "day_offset"], "left").na.fill(0, ["returned"])
    return out.select("register_day", "day_offset", "users", "returned", (F.col("returned") / F.col("users")).alias("rate"))


def daily_user_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active users, split into new, kept and returned ones, users lost, and users of the last 7 days."""
    days = read_table(spark, tables_dir, "launch_log").filter(F.col("day").between(1, LAST_DAY)).select("user_id", "day").distinct()
    order = Window.partitionBy("user_id").orderBy("day")
    since, until = F.col("day") - F.lag("day").over(order), F.lead("day").over(order) - F.col("day")
    seen = days.select("day", since.alias("since"), until.alias("until"))
    state = F.when(F.col("since").isNull(), "new_users").when(F.col("since") <= 7, "kept").otherwise("returned")
    lost = seen.filter(F.coalesce(F.col("until") > 7, F.lit(True)) & (F.col("day") + 7 <= LAST_DAY))
    events = seen.select("day", state.alias("state")).union(lost.select(F.col("day") + 7, F.lit("lost")))
    every = spark.range(1, LAST_DAY + 1).select(F.col("id").cast("int").alias("day"))
    counts = events.groupBy("day").agg(*(F.count_if(F.col("state") == s).alias(s) for s in ("new_users", "kept", "returned", "lost")))
    counts = every.join(counts, "day", "left").na.fill(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    weekly = F.sum(F.col("new_users") + F.col("returned") - F.col("lost")).over(so_far)
    active = F.col("new_users") + F.col("kept") + F.col("returned")
    return counts.select("day", active.alias("active"), "new_users", "kept", "returned", "lost", weekly.alias("weekly"))


def users_to_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with launches or actions in a snapshot's window that arrived only after it was scored.

    ``newly_seen`` marks those who would not be in the cohort without them.
    """
    logs = read_logs(spark, tables_dir)
    starts = F.create_map(*[x for a in ANCHORS for x in (F.lit(a), F.lit(DAY_ONE + timedelta(days=a - 1)).cast("timestamp_ntz"))])

    def arrivals(log: DataFrame, name: str) -> DataFrame:
        rows = log.filter(day_range_filter("day", ANCHORS, -WINDOW, -1))
        rows = rows.select(F.explode(anchors_covering("day", ANCHORS, -WINDOW, -1)).alias("anchor"), "user_id", "recv_ts")
        late = F.col("recv_ts") >= starts[F.col("anchor")]
        return rows.groupBy(*KEYS).agg(F.count_if(late).alias("late"), F.count_if(~late).alias("known")).withColumn("log", F.lit(name))

    both = arrivals(read_table(spark, tables_dir, "launch_log"), "launch").union(arrivals(read_table(spark, tables_dir, "activity_log"), "act"))
    others = cohort(logs, include=("register", "create")).select(*KEYS, F.lit(0), F.lit(1), F.lit("other"))
    late = lambda log: F.sum(F.when(F.col("log") == log, F.col("late")).otherwise(0))
    found = both.union(others).groupBy(*KEYS).agg(late("launch").alias("late_launches"), late("act").alias("late_actions"), (F.sum("known") == 0).alias("newly_seen"))
    return found.filter("late_launches + late_actions > 0")
