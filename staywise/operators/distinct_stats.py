"""Per-snapshot statistics that need a finer grain than user and day.

Distinct counts, repeat views and author membership look at values (videos,
authors, pages, action types) inside the activity log. Each is computed with a
pre-aggregation to (user, value) grain before the per-snapshot grouping, so a
hot user or a hot video is folded map-side and never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.config import ANCHORS, LOOKBACKS_V2, WINDOW
from staywise.functions.columns import anchors_covering, day_range_filter, safe_div, sample_variance
from staywise.operators.snapshots import cohort, explode_to_anchors
from staywise.operators.user_stats import KEYS, _stack
from staywise.sources.tables import Logs

# Logs other than the activity log, for cohorts completed by an activity aggregate.
OTHER_LOGS = ("register", "launch", "create")
# Activity columns whose distinct values are counted, with their output names.
DISTINCT_COLUMNS = (("action_type", "action_types"), ("page", "pages"), ("author_id", "authors"), ("video_id", "videos"))


def _window_rows(activity: DataFrame, anchors: Sequence[int], window: int) -> DataFrame:
    return activity.where(day_range_filter("day", anchors, -window, -1)).where(
        F.col("user_id").isNotNull() & F.col("day").isNotNull()
    )


def last_seen_values(
    activity: DataFrame,
    anchors: Sequence[int] = ANCHORS,
    window: int = WINDOW,
    columns: Sequence[tuple[str, str]] = DISTINCT_COLUMNS,
) -> DataFrame:
    """(anchor, user_id, name, last_day): the last day in T's window each value was seen.

    A value counts in lookback N exactly when its last day in the window is at
    least T-N, so one ``max(day)`` per (user, column, value) and anchor replaces
    a distinct count per lookback. Values are unpivoted into one column first;
    a single aggregation then folds repeats map-side and yields the last day
    for every anchor at once.
    """
    rows = _window_rows(activity, anchors, window)
    stacked = rows.select(
        "user_id",
        "day",
        F.inline(
            F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).cast("long").alias("value")) for c, name in columns])
        ),
    ).where(F.col("value").isNotNull())
    day = F.col("day")
    per_value = stacked.groupBy("user_id", "name", "value").agg(
        *[F.max(F.when((day >= t - window) & (day <= t - 1), day)).alias(f"d{t}") for t in anchors]
    )
    by_anchor = per_value.select(
        "user_id",
        "name",
        F.inline(F.array(*[F.struct(F.lit(t).alias("anchor"), F.col(f"d{t}").alias("last_day")) for t in anchors])),
    )
    return by_anchor.where(F.col("last_day").isNotNull())


def trailing_distinct_counts(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, lookbacks: Sequence[int] = LOOKBACKS_V2
) -> DataFrame:
    """Actions and distinct action types, pages, authors and videos per lookback; 0 without rows."""
    last = last_seen_values(logs.activity, anchors, window)
    aggs = [
        F.count_if((F.col("name") == name) & (F.col("last_day") >= F.col("anchor") - lb)).alias(f"{name}_{lb}")
        for _, name in DISTINCT_COLUMNS
        for lb in lookbacks
    ]
    distinct = last.groupBy(*KEYS).agg(*aggs)
    actions = _action_counts(logs.activity, anchors, window, lookbacks)
    # Every acting user of a window has an actions row, so the other logs complete the cohort.
    keys = cohort(logs, anchors, window, include=OTHER_LOGS)
    joined = keys.join(actions, KEYS, "full").join(distinct, KEYS, "left")
    zero = F.lit(0).cast("long")
    entries = [
        (
            {"lookback": F.lit(lb)},
            {
                "actions": F.coalesce(F.col(f"actions_{lb}"), zero),
                **{name: F.coalesce(F.col(f"{name}_{lb}"), zero) for _, name in DISTINCT_COLUMNS},
            },
        )
        for lb in lookbacks
    ]
    return _stack(joined, KEYS, entries)


def _action_counts(activity: DataFrame, anchors: Sequence[int], window: int, lookbacks: Sequence[int]) -> DataFrame:
    daily = _window_rows(activity, anchors, window).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    per_anchor = explode_to_anchors(daily, anchors, window)
    return per_anchor.groupBy(*KEYS).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("day") >= F.col("anchor") - lb, F.col("n"))), F.lit(0)).alias(f"actions_{lb}")
            for lb in lookbacks
        ]
    )


def approx_trailing_distinct(
    logs: Logs,
    anchors: Sequence[int] = ANCHORS,
    window: int = WINDOW,
    lookbacks: Sequence[int] = LOOKBACKS_V2,
    lg_config_k: int = 14,
) -> DataFrame:
    """Approximate distinct authors and videos per lookback, from mergeable daily sketches.

    Each (user, day) gets one HyperLogLog sketch per column; a lookback merges
    the sketches of its days. Sketches are small and fixed in size, so this
    keeps memory flat for users with millions of distinct videos.
    """
    rows = _window_rows(logs.activity, anchors, window)
    daily = rows.groupBy("user_id", "day").agg(
        F.hll_sketch_agg("author_id", lg_config_k).alias("authors_sk"),
        F.hll_sketch_agg("video_id", lg_config_k).alias("videos_sk"),
    )
    per_anchor = explode_to_anchors(daily, anchors, window)
    aggs = []
    for lb in lookbacks:
        inside = F.col("day") >= F.col("anchor") - lb
        for name in ("authors", "videos"):
            merged = F.hll_union_agg(F.when(inside, F.col(f"{name}_sk")), True)
            aggs.append(F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias(f"{name}_{lb}"))
    sketches = per_anchor.groupBy(*KEYS).agg(*aggs)
    joined = cohort(logs, anchors, window, include=OTHER_LOGS).join(sketches, KEYS, "full")
    zero = F.lit(0).cast("long")
    entries = [
        (
            {"lookback": F.lit(lb)},
            {name: F.coalesce(F.col(f"{name}_{lb}"), zero) for name in ("authors", "videos")},
        )
        for lb in lookbacks
    ]
    return _stack(joined, KEYS, entries)


def repeat_view_stats(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, lookbacks: Sequence[int] = LOOKBACKS_V2
) -> DataFrame:
    """Rows per (day, author) and per (day, video) of a user: max, mean and variance per lookback."""
    rows = _window_rows(logs.activity, anchors, window)
    targets = rows.select(
        "user_id",
        "day",
        F.inline(
            F.array(
                F.struct(F.lit("author").alias("target"), F.col("author_id").alias("value")),
                F.struct(F.lit("video").alias("target"), F.col("video_id").alias("value")),
            )
        ),
    ).where(F.col("value").isNotNull())
    groups = targets.groupBy("user_id", "target", "day", "value").agg(F.count(F.lit(1)).alias("c"))
    # Fold each (user, target, day) to the count, sum, sum of squares and max of its
    # repeat counts, so only day-level rows are copied to the anchors; integer sums
    # are exact, so the mean and sample variance rebuilt from them are too.
    daily = groups.groupBy("user_id", "target", "day").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("c").alias("s"),
        F.sum(F.col("c") * F.col("c")).alias("ss"),
        F.max("c").alias("m"),
    )
    per_anchor = explode_to_anchors(daily, anchors, window)
    aggs = []
    for lb in lookbacks:
        for target in ("author", "video"):
            inside = (F.col("target") == target) & (F.col("day") >= F.col("anchor") - lb)
            k, total, total_sq = (F.sum(F.when(inside, F.col(c))) for c in ("k", "s", "ss"))
            aggs += [
                F.max(F.when(inside, F.col("m"))).cast("long").alias(f"{target}_{lb}_max"),
                safe_div(total, k).alias(f"{target}_{lb}_mean"),
                sample_variance(k, total, total_sq).alias(f"{target}_{lb}_var"),
            ]
    stats = per_anchor.groupBy(*KEYS).agg(*aggs)
    # video_id is always present, so every acting user has a stats row; the other logs complete the cohort.
    joined = cohort(logs, anchors, window, include=OTHER_LOGS).join(stats, KEYS, "full")
    entries = [
        (
            {"target": F.lit(target), "lookback": F.lit(lb)},
            {s: F.col(f"{target}_{lb}_{s}") for s in ("max", "mean", "var")},
        )
        for target in ("author", "video")
        for lb in lookbacks
    ]
    return _stack(joined, KEYS, entries)


def author_flags(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """1 if the user acted in the window and authored a video someone acted on there."""
    rows = _window_rows(logs.activity, anchors, window)
    actors = rows.select(F.explode(anchors_covering("day", anchors, -window, -1)).alias("anchor"), "user_id").distinct()
    authors = (
        rows.where(F.col("author_id").isNotNull())
        .select(F.explode(anchors_covering("day", anchors, -window, -1)).alias("anchor"), F.col("author_id").alias("user_id"))
        .distinct()
        .withColumn("authored", F.lit(1))
    )
    acting = actors.join(authors, KEYS, "left").select(*KEYS, "authored")
    joined = cohort(logs, anchors, window, include=OTHER_LOGS).join(acting, KEYS, "full")
    return joined.select(*KEYS, F.coalesce(F.col("authored"), F.lit(0)).alias("is_author"))


def first_event_delay(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Days from registration to the first launch, action and engaged action before T.

    The earliest event before T is the user's earliest event overall whenever
    that one lies before T, so one per-user minimum serves every anchor. One
    aggregate per user over all four logs yields those minima, the earliest
    registration, and in which anchors' windows the user has a row (the
    cohort), so each log is read once.
    """
    anchors = list(anchors)
    none = F.lit(None).cast("int")

    def part(df: DataFrame, day: str, launch=none, act=none, engaged=none, register=none) -> DataFrame:
        return df.select(
            "user_id",
            F.col(day).alias("day"),
            launch.alias("launch_day"),
            act.alias("act_day"),
            engaged.alias("engaged_day"),
            register.alias("register_day"),
        )

    rows = (
        part(logs.register, "register_day", register=F.col("register_day"))
        .unionByName(part(logs.launch, "day", launch=F.col("day")))
        .unionByName(part(logs.create, "day"))
        .unionByName(
            part(logs.activity, "day", act=F.col("day"), engaged=F.when(F.col("action_type") >= 1, F.col("day")))
        )
        .where(F.col("user_id").isNotNull())
    )
    day = F.col("day")
    seen = [F.max(F.when((day >= t - window) & (day <= t - 1), F.lit(t))).alias(f"_in{t}") for t in anchors]
    per_user = rows.groupBy("user_id").agg(
        F.min("launch_day").alias("launch_day"),
        F.min("act_day").alias("act_day"),
        F.min("engaged_day").alias("engaged_day"),
        F.min("register_day").alias("register_day"),
        *seen,
    )
    in_windows = F.filter(F.array(*[F.col(f"_in{t}") for t in anchors]), lambda t: t.isNotNull())
    joined = per_user.select(
        F.explode(in_windows).alias("anchor"), "user_id", "launch_day", "act_day", "engaged_day", "register_day"
    )
    reg_day = F.when(F.col("register_day") < F.col("anchor"), F.col("register_day"))

    def delay(col: str) -> Column:
        before = F.when(F.col(col) < F.col("anchor"), F.col(col))
        return (before - reg_day).cast("int")

    return joined.select(
        *KEYS,
        delay("launch_day").alias("launch_delay"),
        delay("act_day").alias("act_delay"),
        delay("engaged_day").alias("engaged_delay"),
    )
