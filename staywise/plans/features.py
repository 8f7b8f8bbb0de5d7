"""Feature tables: the labelled cohort plus one of three per-user feature sets.

* ``features_v1``: 71 whole-window and trend features.
* ``features_v2``: 116 multi-lookback features.
* ``features_v3``: 170 day-sequence, weighted and diversity features.

Each set is built block by block (registration, launch, creation, action).
A block is one aggregate over the shared per-(anchor, user) daily frame whose
expressions each pick their own log; the frame is shuffled once and the
exchange is reused by every block, so the joins that assemble the table are
co-partitioned and the logs are scanned once. Keeping
each aggregate under Spark's whole-stage code generation field limit keeps the
blocks in generated code. Missing values take the set's sentinels, column by
column, after the joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.config import ANCHORS, LOOKBACKS_STATS, LOOKBACKS_V1, LOOKBACKS_V2, TENURE_CAP, WINDOW
from staywise.functions.columns import cap_category, safe_div
from staywise.operators import user_stats as U
from staywise.operators.distinct_stats import DISTINCT_COLUMNS, last_seen_values
from staywise.operators.snapshots import attach_labels, ordered_snapshot_days, registration_by_anchor
from staywise.sources.tables import Logs

KEYS = ["anchor", "user_id"]


@dataclass
class Block:
    """Aggregates over one log's daily rows, with per-column fill values."""

    log: str
    aggs: list[tuple[str, Column]] = field(default_factory=list)
    post: dict[str, Column] = field(default_factory=dict)
    fills: dict[str, float] = field(default_factory=dict)
    columns: list[str] = field(default_factory=list)

    def add(self, name: str, expr: Column, fill: float) -> None:
        self.aggs.append((name, expr))
        self.fills[name] = fill
        self.columns.append(name)

    def derive(self, name: str, expr: Column, fill: float) -> None:
        self.post[name] = expr
        self.fills[name] = fill
        self.columns.append(name)


def _registration(logs: Logs, anchors: Sequence[int]) -> tuple[DataFrame, list[str], dict[str, float]]:
    reg = registration_by_anchor(logs.register, anchors).select(
        *KEYS,
        "register_day",
        cap_category("register_type", 9).alias("register_type"),
        "device_type",
        (F.col("anchor") - F.col("register_day")).alias("register_length"),
    )
    cols = ["register_day", "register_type", "device_type", "register_length"]
    return reg, cols, {c: -1 for c in cols}


def _tenure() -> Column:
    """Registration tenure capped at 16, NULL for an unregistered user."""
    length = F.col("register_length")
    return F.when(length.isNotNull(), F.least(length, F.lit(TENURE_CAP)))


def _assemble(
    logs: Logs, anchors: Sequence[int], window: int, blocks: list[Block], extra: list[tuple[DataFrame, list[str], dict]] = ()
) -> DataFrame:
    days = ordered_snapshot_days(logs, anchors, window)
    # Each block reads only its own log (the filter reaches the scan). The cohort
    # is every key of any block or of a registration in the window: full outer
    # joins on (anchor, user_id) collect it while assembling, so no separate
    # pass over the logs builds it and each log is scanned once.
    aggregated = [days.where(F.col("log") == b.log).groupBy(*KEYS).agg(*[e.alias(n) for n, e in b.aggs]) for b in blocks]
    table = days.where(F.col("log") == "register").select(*KEYS).distinct()
    for agg in aggregated:
        table = table.join(agg, KEYS, "full")
    table = attach_labels(table, logs.launch, anchors)
    reg, reg_cols, fills = _registration(logs, anchors)
    table = table.join(reg, KEYS, "left")
    order = list(reg_cols)
    posts: dict[str, Column] = {}
    for block in blocks:
        posts.update(block.post)
        fills.update(block.fills)
        order += block.columns
    for frame, cols, fill in extra:
        table = table.join(frame, KEYS, "left")
        fills.update(fill)
        order += cols
    if posts:
        table = table.withColumns(posts)
    filled = [F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c) for c in order]
    return table.select(*KEYS, "label", *filled)


def _rate(count: str) -> Column:
    return safe_div(F.col(count), _tenure())


# v1 -----------------------------------------------------------------------------------


def _v1_blocks() -> list[Block]:
    launch = Block("launch")
    rec = U.recency_aggs("launch", "launch")
    launch.add("last_launch_day", rec[0], -1)
    launch.add("launch_diff_target_day", rec[1], -1)
    for lb in LOOKBACKS_V1:
        launch.add(f"launch_in_{lb}", U.count_in("launch", lb), 0)
    age = U.launch_age_aggs()
    for name, expr in zip(("launch_day_median", "launch_day_avg", "launch_day_var"), age):
        launch.add(name, expr, -1)
    gaps = U.gap_summary(U.row_gap_aggs("launch"))
    for stat in ("max", "min", "avg", "var"):
        launch.add(f"launch_diff_{stat}", gaps[stat], -1)
    launch.add("total_launch_count", F.nullif(gaps["rows"], F.lit(0)), -1)
    launch.add("_launch_window_rows", U.count_in("launch", WINDOW), 0)
    launch.derive("avg_launch_after_reg", _rate("_launch_window_rows"), -1)
    zero, ratio = U.consecutive_aggs()
    launch.add("_zero_gaps", zero, 0)
    launch.derive("continuous_launch_times", F.when(F.col("_zero_gaps") > 0, F.col("_zero_gaps")), -1)
    launch.add("continuous_launch_ratio", ratio, 0)
    launch.columns = [c for c in launch.columns if not c.startswith("_")]

    create = Block("create")
    rec = U.recency_aggs("create", "create")
    create.add("last_create_day", rec[0], -1)
    create.add("create_diff_target_day", rec[1], -1)
    for lb in LOOKBACKS_V1:
        create.add(f"create_in_{lb}", U.count_in("create", lb), 0)
    gaps = U.gap_summary(U.row_gap_aggs("create"))
    for stat in ("max", "min", "avg", "var"):
        create.add(f"create_diff_{stat}", gaps[stat], -1)
    create.add("total_create_count", F.nullif(gaps["rows"], F.lit(0)), -1)

    act = Block("act")
    rec = U.recency_aggs("act", "act")
    act.add("last_act_day", rec[0], -1)
    act.add("act_diff_target_day", rec[1], -1)
    for lb in LOOKBACKS_V1:
        act.add(f"act_in_{lb}", U.count_in("act", lb), 0)
    gaps = U.gap_summary(U.row_gap_aggs("act", per_row=False))
    for stat in ("max", "min", "avg", "var"):
        act.add(f"act_diff_{stat}", gaps[stat], -1)
    act.add("_act_window_rows", U.count_in("act", WINDOW), 0)
    act.derive("avg_act_after_reg", _rate("_act_window_rows"), -1)
    stats = U.daily_value_stats(F.col("n"), U.is_log("act"), "s_")
    for name, expr in zip(
        ("day_act_max", "day_act_min", "day_act_avg", "day_act_median", "day_act_var", "act_day_count"), stats
    ):
        act.add(name, expr, -1)
    act.add("day_act_max_distance", U.peak_day(F.col("n"), U.is_log("act")), -1)
    change = U.volume_change_aggs()
    for name, expr in zip(
        ("last_second_diff_max", "last_second_diff_min", "last_second_diff_var", "last_second_diff", "last_second_diff_avg"),
        change,
    ):
        act.add(name, expr, -1)
    trend = U.volume_trend_aggs()
    names = (
        "last_second_trend",
        "second_trend_count",
        "second_trend_ratio",
        "last_avg_trend",
        "avg_trend_count",
        "avg_trend_ratio",
        "last_avg_diff",
    )
    for name, expr in zip(names, trend):
        act.add(name, expr, -1)
    act.columns = [c for c in act.columns if not c.startswith("_")]
    return [launch, create, act]


def features_v1(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """The labelled cohort plus 71 whole-window and trend features."""
    return _assemble(logs, anchors, window, _v1_blocks())


# Feature lists kept for the models -------------------------------------------------------

REGISTRATION_FEATURES = ["register_day", "register_type", "device_type", "register_length"]
MAIN_FEATURES = (
    REGISTRATION_FEATURES
    + ["last_launch_day", "last_create_day", "last_act_day"]
    + [f"{log}_in_{lb}" for log in ("launch", "create", "act") for lb in LOOKBACKS_V1]
    + ["launch_diff_max", "launch_diff_min", "launch_diff_avg", "launch_diff_var"]
    + ["total_launch_count", "total_create_count"]
    + ["day_act_max", "day_act_min", "day_act_avg", "day_act_var"]
)
TWO_MODEL_FEATURES = MAIN_FEATURES + ["act_diff_max", "act_diff_min", "act_diff_avg", "act_diff_var"]


# v2 -----------------------------------------------------------------------------------


def _v2_blocks() -> list[Block]:
    launch = Block("launch")
    rec = U.recency_aggs("launch", "launch")
    launch.add("last_launch_day", rec[0], -1)
    launch.add("last_launch_distance", rec[1], -1)
    for lb in LOOKBACKS_V2:
        launch.add(f"launch_in_{lb}", U.count_in("launch", lb), 0)
    for lb in LOOKBACKS_STATS:
        gaps = U.gap_summary(U.row_gap_aggs("launch", lookback=lb))
        for stat in ("max", "min", "avg", "var"):
            launch.add(f"launch_diff_{stat}_in_{lb}", gaps[stat], -1)
        launch.add(f"total_launch_count_in_{lb}", F.nullif(gaps["rows"], F.lit(0)), -1)
    launch.add("is_in_con", U.in_streak_agg(), 0)
    launch.add("launch_diff_last", U.last_gap_agg(), -1)

    create = Block("create")
    rec = U.recency_aggs("create", "create")
    create.add("last_create_day", rec[0], -1)
    create.add("last_create_distance", rec[1], -1)
    for lb in LOOKBACKS_V2:
        create.add(f"create_in_{lb}", U.count_in("create", lb), 0)

    act = Block("act")
    rec = U.recency_aggs("act", "act")
    act.add("last_act_day", rec[0], -1)
    act.add("last_act_distance", rec[1], -1)
    for lb in LOOKBACKS_V2:
        act.add(f"act_in_{lb}", U.count_in("act", lb), 0)
    for lb in LOOKBACKS_STATS:
        stats = U.daily_value_stats(F.col("n"), U.is_log("act") & U.within(lb), f"s{lb}_")
        for name, expr in zip(("max", "min", "avg", "median", "var"), stats):
            act.add(f"day_act_{name}_in_{lb}", expr, -1)
        act.add(f"act_day_count_in_{lb}", F.nullif(stats[5], F.lit(0)), -1)
    return [launch, create, act]


def features_v2(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """The labelled cohort plus 116 multi-lookback features."""
    return _assemble(logs, anchors, window, _v2_blocks())


V2_DROPPED = ["last_launch_day", "last_launch_distance", "last_create_day", "last_create_distance", "last_act_day", "last_act_distance", "launch_diff_last"]


# v3 -----------------------------------------------------------------------------------


def _sequence(block: Block, log: str, window: int) -> None:
    """Slot s holds the count on day T-17+s; empty slots are filled after the registration join."""
    for s in range(1, window + 1):
        day = F.col("anchor") - (window + 1) + s
        name = f"{log}_on_day{s}"
        block.add(f"_{name}", F.sum(U.on(U.is_log(log) & (F.col("day") == day), F.col("n"))), 0)
        empty = F.when(F.col("register_day") < day, F.lit(0)).otherwise(F.lit(-1))
        block.derive(name, F.coalesce(F.col(f"_{name}"), empty), -1)


def _v3_blocks(window: int) -> list[Block]:
    launch = Block("launch")
    _sequence(launch, "launch", window)
    for lb in LOOKBACKS_STATS:
        launch.add(f"wlaunch_in_{lb}", U.weighted_count_in("launch", lb, window), 0)
    for lb in LOOKBACKS_STATS:
        gaps = U.gap_summary(U.row_gap_aggs("launch", lookback=lb))
        for stat in ("max", "min", "mean", "var"):
            launch.add(f"launch_diff_{stat}_in_{lb}", gaps[stat], -1)
    launch.add("_launch_window_rows", U.count_in("launch", window), 0)
    launch.derive("avg_launch_after_reg", _rate("_launch_window_rows"), -1)
    launch.add("last_launch_distance", U.recency_aggs("launch", "launch")[1], -1)
    launch.columns = [c for c in launch.columns if not c.startswith("_")]

    create = Block("create")
    _sequence(create, "create", window)
    for lb in LOOKBACKS_STATS:
        create.add(f"wcreate_in_{lb}", U.weighted_count_in("create", lb, window), 0)
    create.add("last_create_distance", U.recency_aggs("create", "create")[1], 0)
    create.columns = [c for c in create.columns if not c.startswith("_")]

    act = Block("act")
    for lb in LOOKBACKS_V2:
        act.add(f"act_in_{lb}", U.count_in("act", lb), 0)
    for lb in LOOKBACKS_STATS:
        stats = U.daily_value_stats(F.col("n"), U.is_log("act") & U.within(lb), f"s{lb}_")
        for name, expr in zip(("max", "min", "mean", "median", "var"), stats):
            act.add(f"day_act_{name}_in_{lb}", expr, -1)
        act.add(f"act_day_count{lb}", F.nullif(stats[5], F.lit(0)), -1)
    act.add("_act_window_rows", U.count_in("act", window), 0)
    act.derive("avg_act_after_reg", _rate("_act_window_rows"), -1)
    act.add("last_act_distance", U.recency_aggs("act", "act")[1], -1)
    act.columns = [c for c in act.columns if not c.startswith("_")]
    return [launch, create, act]


DISTINCT_FEATURE_NAMES = {"action_types": "type", "pages": "page", "authors": "author", "videos": "video"}


def _distinct_block(logs: Logs, anchors: Sequence[int], window: int) -> tuple[DataFrame, list[str], dict]:
    last = last_seen_values(logs.activity, anchors, window)
    aggs, cols = [], []
    for _, name in DISTINCT_COLUMNS:
        short = DISTINCT_FEATURE_NAMES[name]
        for lb in LOOKBACKS_V2:
            col = f"{short}_in_{lb}"
            aggs.append(F.count_if((F.col("name") == name) & (F.col("last_day") >= F.col("anchor") - lb)).alias(col))
            cols.append(col)
    return last.groupBy(*KEYS).agg(*aggs), cols, {c: 0 for c in cols}


def features_v3(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """The labelled cohort plus 170 day-sequence, weighted and diversity features."""
    distinct = _distinct_block(logs, anchors, window)
    return _assemble(logs, anchors, window, _v3_blocks(window), [distinct])


V3_DROPPED = ["last_launch_distance", "last_create_distance", "last_act_distance", "avg_launch_after_reg", "avg_act_after_reg"]
