"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads whole tables from ``tables_dir`` (``<name>.parquet`` files)
and returns a DataFrame; nothing is collected. Jobs that also persist output
(cohort partitions, score files, id lists, loaded logs) write under the
session's checkpoint folder, or under the ``out_dir`` their library function
takes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import ALT_RUN, ANCHORS, BASE_RUN, FOREST_RUN, TOP_K
from staywise.operators import distinct_stats, log_tables, metrics, scores, snapshots, user_stats
from staywise.plans import features
from staywise.sources.raw_lines import parse_raw_lines
from staywise.session import ensure_checkpoint_dir, work_path
from staywise.sources.raw_lines import load_parsed_lines
from staywise.sources.sinks import write_csv, write_id_list, write_scores, write_table
from staywise.sources.tables import read_logs, read_table

LABELLED = ANCHORS[:2]


# Snapshots and per-user features -------------------------------------------------


def rolling_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled cohorts (anchor, user_id, label) of the snapshots at days 17, 24 and 31.

    The cohort table is written partitioned by anchor under the session's
    checkpoint folder and read back from there.
    """
    written = write_cohorts(spark, tables_dir, work_path(spark, "rolling_cohorts"))
    return written.select(F.col("anchor").cast("int"), "user_id", "label")


def cohort_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort size and share of users who return, per snapshot anchor."""
    return snapshots.cohort_label_rates(snapshots.rolling_cohorts(read_logs(spark, tables_dir)))


def write_cohorts(spark: SparkSession, tables_dir: str, out_dir: str, anchors=ANCHORS) -> DataFrame:
    """Write the labelled cohorts of ``anchors`` partitioned by anchor and return the written table.

    Only the partitions of the given anchors are replaced, so rerunning one
    snapshot never appends duplicates or touches the others.
    """
    cohorts = snapshots.rolling_cohorts(read_logs(spark, tables_dir), anchors)
    write_table(cohorts, out_dir, partition_by=["anchor"])
    return spark.read.parquet(out_dir)


def features_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled cohort of each snapshot plus 71 whole-window and trend features."""
    return features.features_v1(read_logs(spark, tables_dir))


def features_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled cohort of each snapshot plus 116 multi-lookback features."""
    return features.features_v2(read_logs(spark, tables_dir))


def features_v3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled cohort of each snapshot plus 170 day-sequence, weighted and diversity features."""
    return features.features_v3(read_logs(spark, tables_dir))


def registration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration fields and tenure of every cohort user, -1 where missing."""
    return snapshots.registration_profile(read_logs(spark, tables_dir))


def recency_by_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.recency_by_log(read_logs(spark, tables_dir))


def trailing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.trailing_counts(read_logs(spark, tables_dir))


def trailing_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_stats.trailing_distinct_counts(read_logs(spark, tables_dir))


def approx_trailing_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_stats.approx_trailing_distinct(read_logs(spark, tables_dir))


def daily_volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.daily_volume_stats(read_logs(spark, tables_dir))


def launch_age_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.launch_age_stats(read_logs(spark, tables_dir))


def tenure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.tenure_rates(read_logs(spark, tables_dir))


def peak_activity_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.peak_activity_day(read_logs(spark, tables_dir))


def day_sequence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.day_sequence_counts(read_logs(spark, tables_dir))


def weighted_trailing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.weighted_trailing_counts(read_logs(spark, tables_dir))


def engaged_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.engaged_action_counts(read_logs(spark, tables_dir))


def engaged_volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.engaged_volume_stats(read_logs(spark, tables_dir))


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.page_counts(read_logs(spark, tables_dir))


def page_volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.page_volume_stats(read_logs(spark, tables_dir))


def repeat_view_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_stats.repeat_view_stats(read_logs(spark, tables_dir))


def page4_visited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.page4_visited(read_logs(spark, tables_dir))


def first_event_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_stats.first_event_delay(read_logs(spark, tables_dir))


def author_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_stats.author_flags(read_logs(spark, tables_dir))


def gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.gap_stats(read_logs(spark, tables_dir))


def trailing_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.trailing_gap_stats(read_logs(spark, tables_dir))


def consecutive_launch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.consecutive_launch_stats(read_logs(spark, tables_dir))


def in_streak_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.in_streak_flag(read_logs(spark, tables_dir))


def last_launch_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.last_launch_gap(read_logs(spark, tables_dir))


def volume_change_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.volume_change_stats(read_logs(spark, tables_dir))


def volume_trend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.volume_trend_stats(read_logs(spark, tables_dir))


def streak_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.streak_stats(read_logs(spark, tables_dir))


def variance_per_active_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats.variance_per_active_day(read_logs(spark, tables_dir))


# Whole-log jobs ----------------------------------------------------------------------


def daily_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.daily_activity_counts(read_table(spark, tables_dir, "activity_log"))


def active_user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.active_user_days(read_table(spark, tables_dir, "activity_log"))


def activity_with_daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.activity_with_daily_count(read_table(spark, tables_dir, "activity_log"))


def latest_activity_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.latest_activity_row(read_table(spark, tables_dir, "activity_log"))


def daily_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.daily_registrations(read_table(spark, tables_dir, "register_log"))


def time_split_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.time_split(read_table(spark, tables_dir, "activity_log"))


def timeline_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action log written sorted by user and day (part files in global order), read back."""
    path = work_path(spark, "timeline_export")
    log_tables.write_timeline(read_table(spark, tables_dir, "activity_log"), path)
    return spark.read.parquet(path)


def rule_baseline_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.rule_baseline_selection(
        read_table(spark, tables_dir, "activity_log"), read_table(spark, tables_dir, "create_log")
    )


def collapse_rare_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.collapse_rare_codes(read_table(spark, tables_dir, "register_log"))


def top_device_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.top_code_flags(read_table(spark, tables_dir, "register_log"))


def device_log_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_tables.code_log_frequency(read_table(spark, tables_dir, "register_log"))


def ingest_raw_logs_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Parse the raw lines, load valid rows into the four typed tables and bad lines into quarantine.

    The parsed lines are checkpointed once, so the five appends read them
    instead of parsing every line again; a rerun skips line ids already loaded.
    """
    parsed = parse_raw_lines(read_table(spark, tables_dir, "raw_lines"))
    ensure_checkpoint_dir(spark)
    parsed = parsed.checkpoint(eager=True)
    load_parsed_lines(spark, parsed, out_dir)
    return parsed


def ingest_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every raw line, valid or not with its reason; loaded under the checkpoint folder."""
    return ingest_raw_logs_to(spark, tables_dir, work_path(spark, "ingest_raw_logs"))


# Scores of past runs ---------------------------------------------------------------


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.label_scored_users(_scores(spark, tables_dir), read_table(spark, tables_dir, "launch_log"), LABELLED)


def threshold_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.threshold_select(_scores(spark, tables_dir))


def weighted_blend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.weighted_blend(_scores(spark, tables_dir))


def logit_blend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.logit_blend(_scores(spark, tables_dir))


def mean_blend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.mean_blend(_scores(spark, tables_dir))


def top_k_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _scores(spark, tables_dir).where((F.col("run_id") == BASE_RUN) & (F.col("anchor") == ANCHORS[-1]))
    return scores.top_k(s.select("user_id", "score"), TOP_K)


def top_fraction_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.top_fraction(_scores(spark, tables_dir))


def soft_vote_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.soft_vote(_scores(spark, tables_dir))


def blend_and_select_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    s = _scores(spark, tables_dir).where(F.col("anchor") == ANCHORS[-1])
    blended = scores.logit_blend(s, BASE_RUN, (ALT_RUN, FOREST_RUN)).select("user_id", "score")
    write_scores(blended, os.path.join(out_dir, "blended"))
    best = scores.top_k(spark.read.option("header", "true").schema("user_id BIGINT, score DOUBLE").csv(os.path.join(out_dir, "blended")), TOP_K)
    write_id_list(best, os.path.join(out_dir, "selected"))
    return best


def blend_and_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logit blend of the three runs at anchor 31, the 25,000 best users with rank; both written."""
    return blend_and_select_to(spark, tables_dir, work_path(spark, "blend_and_select"))


def f1_at_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.f1_at_threshold(_labelled(spark, tables_dir), ["run_id", "anchor"])


def roc_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(_labelled(spark, tables_dir), ["run_id", "anchor"])


def vote_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    voted = scores.soft_vote(_scores(spark, tables_dir).where(F.col("anchor").isin(list(LABELLED))))
    marks = snapshots.launch_labels(read_table(spark, tables_dir, "launch_log"), LABELLED)
    joined = voted.join(marks, ["anchor", "user_id"], "left").withColumn("label", F.coalesce("launched", F.lit(0)))
    return joined.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")
    )


def top_k_f1_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_k_sweep(_labelled(spark, tables_dir), ["run_id", "anchor"])


def blend_weight_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = _labelled(spark, tables_dir).where(F.col("run_id").isin(BASE_RUN, ALT_RUN))
    pairs = labelled.groupBy("anchor", "user_id").agg(
        F.max(F.when(F.col("run_id") == BASE_RUN, F.col("score"))).alias("p1"),
        F.max(F.when(F.col("run_id") == ALT_RUN, F.col("score"))).alias("p2"),
        F.max("label").alias("label"),
    )
    pairs = pairs.where(F.col("p1").isNotNull() & F.col("p2").isNotNull())
    return metrics.blend_weight_search(pairs)


def threshold_f1_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.threshold_sweep(_labelled(spark, tables_dir), ["run_id", "anchor"])


def misclassified_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored users whose label at 0.396 is wrong, exported as a headed table."""
    labelled = _labelled(spark, tables_dir)
    predicted = labelled.withColumn("predicted", (F.col("score") >= F.lit(0.396)).cast("int"))
    wrong = predicted.where(F.col("predicted") != F.col("label")).select(
        "run_id", "anchor", "user_id", "score", "label", "predicted"
    )
    path = work_path(spark, "misclassified_users")
    write_csv(wrong, path)
    return spark.read.option("header", "true").schema(wrong.schema).csv(path)


# Reports and arrays ----------------------------------------------------------------


def importance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staywise.operators.reports import importance_report as report

    out = report(read_table(spark, tables_dir, "feature_gains"))
    write_csv(out, work_path(spark, "importance_report"))
    return out


def metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from staywise.operators.reports import metric_summary as summary

    return summary(read_table(spark, tables_dir, "fold_results"))


def sequence_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of 32 values, stride 1, of every embedding (33 per vector)."""
    from staywise.operators.arrays import sequence_windows as windows

    return windows(read_table(spark, tables_dir, "embeddings"), "embedding", window=32, stride=1)


def grid_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """4x4 patches, stride 1, of every embedding read as an 8x8 grid (25 per vector)."""
    from staywise.operators.arrays import grid_patches as patches

    return patches(read_table(spark, tables_dir, "embeddings"), "embedding", side=8, window=4, stride=1)
