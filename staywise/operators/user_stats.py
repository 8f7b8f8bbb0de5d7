"""Per-snapshot, per-user statistics over the daily grain.

Every builder here returns aggregate expressions over the frame made by
``snapshots.snapshot_days`` (or ``ordered_snapshot_days`` when it needs the
sequence columns), grouped by (anchor, user_id). Several builders can be passed
to one ``agg`` call, which is how the feature sets compute dozens of columns in
a single pass, and each query below is one such call.

Statistics over repeated rows are built from per-day partial sums: a day with
``n`` rows stands for ``n`` identical values, so sums, sums of squares and
weighted percentiles over days equal those over the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.config import ANCHORS, LOOKBACKS_STATS, LOOKBACKS_V2, TENURE_CAP, WINDOW
from staywise.functions.columns import safe_div, sample_variance
from staywise.operators.snapshots import ordered_snapshot_days, snapshot_days, with_tenure
from staywise.sources.tables import Logs

KEYS = ["anchor", "user_id"]


def _anchor() -> Column:
    return F.col("anchor")


def _day() -> Column:
    return F.col("day")


def _n() -> Column:
    return F.col("n")


def is_log(log: str) -> Column:
    return F.col("log") == log


def on(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def within(lookback: int) -> Column:
    """The day lies in the lookback T-N .. T-1 (the frame only holds days before T)."""
    return _day() >= _anchor() - lookback


# Recency --------------------------------------------------------------------


def recency_aggs(log: str, prefix: str) -> list[Column]:
    last = F.max(on(is_log(log), _day()))
    return [last.alias(f"last_{prefix}_day"), (_anchor() - last).alias(f"{prefix}_distance")]


# Counts per lookback ----------------------------------------------------------


def count_in(log: str, lookback: int) -> Column:
    return F.coalesce(F.sum(on(is_log(log) & within(lookback), _n())), F.lit(0)).cast("long")


def weighted_count_in(log: str, lookback: int, window: int = WINDOW) -> Column:
    weight = _day() - _anchor() + (window + 1)
    return F.coalesce(F.sum(on(is_log(log) & within(lookback), _n() * weight)), F.lit(0)).cast("long")


def engaged_in(lookback: int) -> Column:
    return F.coalesce(F.sum(on(is_log("act") & within(lookback), F.col("engaged"))), F.lit(0)).cast("long")


def page_rows_in(page: int, lookback: int) -> Column:
    return F.coalesce(F.sum(on(is_log("act") & within(lookback), F.col(f"page{page}"))), F.lit(0)).cast("long")


# Distribution of a daily value over the days where it is positive -----------


def daily_value_stats(value: Column, cond: Column, prefix: str) -> list[Column]:
    """max, min, mean, median, sample variance and number of days of a daily value.

    Only days where ``cond`` holds and the value is positive take part; a day
    without rows is not a zero.
    """
    v = on(cond & (value > 0), value)
    return [
        F.max(v).cast("long").alias(f"{prefix}max"),
        F.min(v).cast("long").alias(f"{prefix}min"),
        F.avg(v).alias(f"{prefix}mean"),
        F.median(v).alias(f"{prefix}median"),
        F.var_samp(v).alias(f"{prefix}var"),
        F.count(v).alias(f"{prefix}days"),
    ]


def peak_day(value: Column, cond: Column) -> Column:
    """The day with the largest positive value, the earliest on ties."""
    return F.max_by(on(cond & (value > 0), _day()), on(cond & (value > 0), F.struct(value, -_day())))


# Launch ages ------------------------------------------------------------------


def launch_age_aggs() -> list[Column]:
    """Median, mean and sample variance of T - day over launch rows, repeats counted."""
    launch = is_log("launch")
    age = _anchor() - _day()
    rows = F.sum(on(launch, _n()))
    total = F.sum(on(launch, _n() * age))
    total_sq = F.sum(on(launch, _n() * age * age))
    return [
        F.percentile(on(launch, age), F.lit(0.5), on(launch, _n())).alias("age_median"),
        safe_div(total, rows).alias("age_mean"),
        sample_variance(rows, total, total_sq).alias("age_var"),
    ]


# Gaps between successive rows (needs ordered_snapshot_days) --------------------


def row_gap_aggs(log: str, lookback: int | None = None, per_row: bool = True) -> dict[str, Column]:
    """Gap statistics over a log's rows ordered by day.

    gap = day - previous day - 1. With ``per_row`` every row counts, so k rows
    on one day add k-1 gaps of -1; otherwise one row per distinct day is used.
    With a ``lookback`` a gap counts only if both of its rows lie inside it.
    Returns rows, gaps, sum, sum of squares, max and min as expressions.
    """
    lg = is_log(log)
    inside = lg if lookback is None else lg & within(lookback)
    between_ok = lg if lookback is None else lg & (F.col("prev_day") >= _anchor() - lookback)
    gap = F.col("gap")
    between = on(between_ok & gap.isNotNull(), gap)
    if per_row:
        rows = F.coalesce(F.sum(on(inside, _n())), F.lit(0))
        repeats = F.coalesce(F.sum(on(inside, _n() - 1)), F.lit(0))
        has_repeat = F.max(on(inside & (_n() > 1), F.lit(-1)))
    else:
        rows = F.count(on(inside, F.lit(1)))
        repeats = F.lit(0)
        has_repeat = F.lit(None).cast("int")
    gaps = F.count(between) + repeats
    total = F.coalesce(F.sum(between), F.lit(0)) - repeats
    total_sq = F.coalesce(F.sum(between * between), F.lit(0)) + repeats
    return {
        "rows": rows.cast("long"),
        "gaps": gaps.cast("long"),
        "sum": total,
        "sum_sq": total_sq,
        "max": F.greatest(F.max(between), has_repeat).cast("int"),
        "min": F.least(F.min(between), has_repeat).cast("int"),
    }


def gap_summary(parts: dict[str, Column]) -> dict[str, Column]:
    """max, min, avg (= sum / rows), mean (= sum / gaps), var and rows from ``row_gap_aggs``."""
    rows, gaps = parts["rows"], parts["gaps"]
    return {
        "max": parts["max"],
        "min": parts["min"],
        "avg": F.when(rows > 0, safe_div(parts["sum"], rows)),
        "mean": F.when(gaps > 0, safe_div(parts["sum"], gaps)),
        "var": sample_variance(gaps, parts["sum"], parts["sum_sq"]),
        "rows": rows,
    }


def consecutive_aggs(log: str = "launch") -> list[Column]:
    """Zero gaps between successive rows, and their share of all gaps."""
    lg = is_log(log)
    zero = F.count(on(lg & (F.col("gap") == 0), F.lit(1)))
    rows = F.coalesce(F.sum(on(lg, _n())), F.lit(0))
    return [zero.alias("zero_gaps"), F.when(rows >= 2, safe_div(zero, rows - 1)).alias("ratio")]


def in_streak_agg(log: str = "launch") -> Column:
    lg = is_log(log)
    yesterday = F.max(on(lg & (_day() == _anchor() - 1), F.lit(1)))
    day_before = F.max(on(lg & (_day() == _anchor() - 2), F.lit(1)))
    return F.when(yesterday.isNotNull() & day_before.isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("in_streak")


def last_gap_agg(log: str = "launch") -> Column:
    """Gap between the last two rows: -1 if they share the last day, NULL below two rows."""
    lg = is_log(log)
    n_last = F.max_by(on(lg, _n()), on(lg, _day()))
    gap_last = F.max_by(on(lg, F.col("gap")), on(lg, _day()))
    return F.when(n_last > 1, F.lit(-1)).otherwise(gap_last).cast("int").alias("last_gap")


# Day-to-day change of daily volume (needs ordered_snapshot_days) -------------


def volume_change_aggs(log: str = "act") -> list[Column]:
    lg = is_log(log)
    delta = on(lg, F.col("delta"))
    days = F.count(on(lg, F.lit(1)))
    return [
        F.max(delta).cast("long").alias("max"),
        F.min(delta).cast("long").alias("min"),
        F.var_samp(delta).alias("var"),
        F.max_by(delta, on(lg, _day())).cast("long").alias("last"),
        F.when(days > 0, safe_div(F.coalesce(F.sum(delta), F.lit(0)), days)).alias("avg"),
    ]


def volume_trend_aggs(log: str = "act") -> list[Column]:
    lg = is_log(log)
    up = on(lg, F.when(F.col("delta") > 0, 1).otherwise(0))
    above = on(lg, F.when(_n() > F.col("mean_n"), 1).otherwise(0))
    days = F.count(on(lg, F.lit(1)))
    last_day = on(lg, _day())
    return [
        F.max_by(up, last_day).cast("int").alias("last_up"),
        F.sum(up).cast("long").alias("up_count"),
        safe_div(F.sum(up), days).alias("up_ratio"),
        F.max_by(above, last_day).cast("int").alias("last_above"),
        F.sum(above).cast("long").alias("above_count"),
        safe_div(F.sum(above), days).alias("above_ratio"),
        (F.max_by(on(lg, _n()), last_day) - F.avg(on(lg, _n()))).alias("last_diff"),
    ]


def streak_aggs(log: str = "launch", min_len: int = 2) -> list[Column]:
    """Lengths of maximal runs of consecutive days of at least ``min_len`` days; 0 if none."""
    length = on(is_log(log) & F.col("run_start") & (F.col("run_len") >= min_len), F.col("run_len"))
    zero = F.lit(0)
    return [
        F.count(length).alias("runs"),
        F.coalesce(F.max(length), zero).cast("long").alias("max"),
        F.coalesce(F.min(length), zero).cast("long").alias("min"),
        F.coalesce(F.sum(length), zero).cast("long").alias("sum"),
        F.coalesce(F.avg(length), zero.cast("double")).alias("mean"),
        F.coalesce(F.stddev_pop(length), zero.cast("double")).alias("std"),
    ]


def variance_per_day_aggs(log: str = "act") -> list[Column]:
    lg = is_log(log)
    days = F.count(on(lg, F.lit(1)))
    return [
        safe_div(F.var_samp(on(lg, _n())), days).alias("n_var"),
        safe_div(F.var_samp(on(lg, F.col("delta"))), days).alias("delta_var"),
    ]


# Query builders ----------------------------------------------------------------


def _stack(df: DataFrame, keys: list[str], entries: list[tuple[dict[str, Column], dict[str, Column]]]) -> DataFrame:
    """Turn wide columns into rows: each entry gives labels and values of one output row."""
    structs = [F.struct(*[v.alias(k) for k, v in {**labels, **values}.items()]) for labels, values in entries]
    return df.select(*keys, F.inline(F.array(*structs)))


def recency_by_log(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Last launch, creation and action day in the window, and its distance to T."""
    days = snapshot_days(logs, anchors, window)
    aggs = recency_aggs("launch", "launch") + recency_aggs("create", "create") + recency_aggs("act", "act")
    return days.groupBy(*KEYS).agg(*aggs)


def trailing_counts(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, lookbacks: Sequence[int] = LOOKBACKS_V2
) -> DataFrame:
    """Rows per user, log and trailing lookback; 0 without rows."""
    days = snapshot_days(logs, anchors, window)
    names = {("launch", "launch"), ("create", "create"), ("act", "act")}
    aggs = [count_in(log, lb).alias(f"{log}_{lb}") for log, _ in sorted(names) for lb in lookbacks]
    wide = days.groupBy(*KEYS).agg(*aggs)
    entries = [
        ({"log": F.lit(log), "lookback": F.lit(lb)}, {"rows": F.col(f"{log}_{lb}")})
        for log in ("launch", "create", "act")
        for lb in lookbacks
    ]
    return _stack(wide, KEYS, entries)


def weighted_trailing_counts(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, lookbacks: Sequence[int] = LOOKBACKS_STATS
) -> DataFrame:
    """Launch and creation counts per lookback, each row weighted by day - T + 17."""
    days = snapshot_days(logs, anchors, window)
    aggs = []
    for lb in lookbacks:
        aggs += [weighted_count_in("launch", lb, window).alias(f"l{lb}"), weighted_count_in("create", lb, window).alias(f"c{lb}")]
    wide = days.groupBy(*KEYS).agg(*aggs)
    entries = [({"lookback": F.lit(lb)}, {"wlaunch": F.col(f"l{lb}"), "wcreate": F.col(f"c{lb}")}) for lb in lookbacks]
    return _stack(wide, KEYS, entries)


def engaged_action_counts(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, lookbacks: Sequence[int] = LOOKBACKS_V2
) -> DataFrame:
    """Engaged actions (action_type >= 1) per lookback and their share of all actions."""
    days = snapshot_days(logs, anchors, window)
    aggs = []
    for lb in lookbacks:
        aggs += [engaged_in(lb).alias(f"e{lb}"), count_in("act", lb).alias(f"a{lb}")]
    wide = days.groupBy(*KEYS).agg(*aggs)
    entries = [
        ({"lookback": F.lit(lb)}, {"engaged": F.col(f"e{lb}"), "share": safe_div(F.col(f"e{lb}"), F.col(f"a{lb}"))})
        for lb in lookbacks
    ]
    return _stack(wide, KEYS, entries)


def page_counts(
    logs: Logs,
    anchors: Sequence[int] = ANCHORS,
    window: int = WINDOW,
    lookbacks: Sequence[int] = LOOKBACKS_V2,
    pages: Sequence[int] = (0, 1, 2, 3, 4),
) -> DataFrame:
    """Actions per page and lookback, and the page's share of all the user's actions there."""
    days = snapshot_days(logs, anchors, window)
    aggs = [count_in("act", lb).alias(f"a{lb}") for lb in lookbacks]
    aggs += [page_rows_in(p, lb).alias(f"p{p}_{lb}") for p in pages for lb in lookbacks]
    wide = days.groupBy(*KEYS).agg(*aggs)
    entries = [
        (
            {"page": F.lit(p), "lookback": F.lit(lb)},
            {"rows": F.col(f"p{p}_{lb}"), "share": safe_div(F.col(f"p{p}_{lb}"), F.col(f"a{lb}"))},
        )
        for p in pages
        for lb in lookbacks
    ]
    return _stack(wide, KEYS, entries)


def daily_volume_stats(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, lookbacks: Sequence[int] = LOOKBACKS_STATS
) -> DataFrame:
    """Statistics of daily action counts over active days in each lookback."""
    days = snapshot_days(logs, anchors, window)
    aggs = []
    for lb in lookbacks:
        aggs += daily_value_stats(_n(), is_log("act") & within(lb), f"s{lb}_")
    wide = days.groupBy(*KEYS).agg(*aggs)
    stats = ("max", "min", "mean", "median", "var")
    entries = [
        (
            {"lookback": F.lit(lb)},
            {**{s: F.col(f"s{lb}_{s}") for s in stats}, "active_days": F.col(f"s{lb}_days")},
        )
        for lb in lookbacks
    ]
    return _stack(wide, KEYS, entries)


def launch_age_stats(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Median, mean and variance of how many days before T the user's launches were."""
    return snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*launch_age_aggs())


def tenure_rates(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, cap: int = TENURE_CAP
) -> DataFrame:
    """Launches and actions in the window per day of tenure, tenure capped at 16."""
    counts = snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(
        count_in("launch", window).alias("launches"), count_in("act", window).alias("actions")
    )
    joined = with_tenure(counts, logs.register, anchors, cap)
    return joined.select(
        *KEYS,
        safe_div(F.col("launches"), F.col("tenure")).alias("launch_rate"),
        safe_div(F.col("actions"), F.col("tenure")).alias("act_rate"),
    )


def peak_activity_day(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """The day with the most actions (earliest on ties), its count and distance to T."""
    act = is_log("act")
    wide = snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(
        peak_day(_n(), act).alias("peak_day"), F.max(on(act, _n())).cast("long").alias("peak_n")
    )
    return wide.select(*KEYS, "peak_day", "peak_n", (_anchor() - F.col("peak_day")).alias("peak_distance"))


def page4_visited(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, page: int = 4) -> DataFrame:
    """1 if the user acted on page 4 in the window, else 0."""
    hit = F.max(on(is_log("act") & (F.col(f"page{page}") > 0), F.lit(1)))
    return snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(F.coalesce(hit, F.lit(0)).alias("visited"))


def engaged_volume_stats(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, cap: int = TENURE_CAP
) -> DataFrame:
    """Daily statistics, tenure rate and peak day of engaged actions, and engaged vs overall daily mean."""
    act = is_log("act")
    e = F.col("engaged")
    aggs = daily_value_stats(e, act, "")
    aggs += [
        F.sum(on(act, e)).alias("engaged_rows"),
        peak_day(e, act).alias("peak_day"),
        F.avg(on(act, _n())).alias("all_mean"),
    ]
    wide = snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*aggs)
    joined = with_tenure(wide, logs.register, anchors, cap)
    has = F.col("days") > 0
    return joined.select(
        *KEYS,
        "max",
        "min",
        "mean",
        "median",
        "var",
        "days",
        F.when(has, safe_div(F.col("engaged_rows"), F.col("tenure"))).alias("rate"),
        "peak_day",
        F.when(has, safe_div(F.col("mean"), F.col("all_mean"))).alias("mean_ratio"),
    )


def page_volume_stats(
    logs: Logs,
    anchors: Sequence[int] = ANCHORS,
    window: int = WINDOW,
    cap: int = TENURE_CAP,
    pages: Sequence[int] = (0, 1, 2, 3),
) -> DataFrame:
    """Per page: daily statistics, tenure rate and share of the user's actions in the window."""
    act = is_log("act")
    aggs = [F.sum(on(act, _n())).alias("all_rows")]
    for p in pages:
        m = F.col(f"page{p}")
        aggs += daily_value_stats(m, act, f"p{p}_")
        aggs.append(F.coalesce(F.sum(on(act, m)), F.lit(0)).alias(f"p{p}_rows"))
    wide = snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*aggs)
    joined = with_tenure(wide, logs.register, anchors, cap)
    stats = ("max", "min", "mean", "median", "var", "days")
    entries = [
        (
            {"page": F.lit(p)},
            {
                **{s: F.col(f"p{p}_{s}") for s in stats},
                "rate": safe_div(F.col(f"p{p}_rows"), F.col("tenure")),
                "share": safe_div(F.col(f"p{p}_rows"), F.col("all_rows")),
            },
        )
        for p in pages
    ]
    return _stack(joined, KEYS, entries)


def day_sequence_counts(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, log_names: Sequence[str] = ("launch", "create")
) -> DataFrame:
    """Per log and slot s (day T-17+s), the day's row count; empty days by registration.

    An empty slot is 0 when the user registered before that day, else -1
    (also -1 without a registration).
    """
    aggs = [
        F.sum(on(is_log(log) & (_day() == _anchor() - (window + 1) + s), _n())).alias(f"{log}_{s}")
        for log in log_names
        for s in range(1, window + 1)
    ]
    wide = snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*aggs)
    joined = with_tenure(wide, logs.register, anchors)

    def fill(log: str, s: int) -> Column:
        day = _anchor() - (window + 1) + s
        empty = F.when(F.col("register_day") < day, F.lit(0)).otherwise(F.lit(-1))
        return F.coalesce(F.col(f"{log}_{s}"), empty).cast("long")

    entries = [
        ({"log": F.lit(log), "slot": F.lit(s)}, {"value": fill(log, s)})
        for log in log_names
        for s in range(1, window + 1)
    ]
    return _stack(joined, KEYS, entries)


def gap_stats(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Gap statistics per log: every launch and creation row, distinct days of actions."""
    days = ordered_snapshot_days(logs, anchors, window)
    aggs = []
    for log, per_row in (("launch", True), ("create", True), ("act", False)):
        summary = gap_summary(row_gap_aggs(log, per_row=per_row))
        aggs += [summary[k].alias(f"{log}_{k}") for k in ("max", "min", "avg", "var", "rows")]
    wide = days.groupBy(*KEYS).agg(*aggs)
    entries = [
        ({"log": F.lit(log)}, {k: F.col(f"{log}_{k}") for k in ("max", "min", "avg", "var", "rows")})
        for log in ("launch", "create", "act")
    ]
    return _stack(wide, KEYS, entries)


def trailing_gap_stats(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, lookbacks: Sequence[int] = LOOKBACKS_STATS
) -> DataFrame:
    """Launch gap statistics per lookback, counting only gaps with both rows inside it."""
    days = ordered_snapshot_days(logs, anchors, window)
    names = ("max", "min", "avg", "mean", "var", "rows")
    aggs = []
    for lb in lookbacks:
        summary = gap_summary(row_gap_aggs("launch", lookback=lb))
        aggs += [summary[k].alias(f"g{lb}_{k}") for k in names]
    wide = days.groupBy(*KEYS).agg(*aggs)
    entries = [({"lookback": F.lit(lb)}, {k: F.col(f"g{lb}_{k}") for k in names}) for lb in lookbacks]
    return _stack(wide, KEYS, entries)


def consecutive_launch_stats(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Launch gaps of zero (consecutive days) and their share of all launch gaps."""
    return ordered_snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*consecutive_aggs())


def in_streak_flag(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """1 if the user launched on both T-1 and T-2."""
    return snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(in_streak_agg())


def last_launch_gap(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """The gap between the user's last two launches in the window."""
    return ordered_snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(last_gap_agg())


def volume_change_stats(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Statistics of day-to-day changes of daily action counts over active days."""
    return ordered_snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*volume_change_aggs())


def volume_trend_stats(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Rising and above-average flags of daily action volume, summarised."""
    return ordered_snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*volume_trend_aggs())


def streak_stats(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Runs of two or more consecutive launch days: count, max, min, sum, mean, std."""
    return ordered_snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*streak_aggs())


def variance_per_active_day(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Sample variance of daily action counts and of their changes, over active days."""
    return ordered_snapshot_days(logs, anchors, window).groupBy(*KEYS).agg(*variance_per_day_aggs())
