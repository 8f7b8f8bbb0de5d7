"""Whole-log transformations: daily counts, latest rows, device codes, splits, exports.

These read one log and keep its grain or roll it up by user, day or code.
Where a count has to go back onto every row, it is aggregated first and joined
back on its key, so adaptive execution can split a hot key's partition; a
window over the raw rows could not be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.config import ANCHORS


def daily_activity_counts(activity: DataFrame) -> DataFrame:
    """n = activity rows per (user_id, day), exact repeats counted."""
    return (
        activity.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def active_user_days(activity: DataFrame) -> DataFrame:
    """One row per distinct (user_id, day) with at least one action."""
    return activity.where(F.col("user_id").isNotNull() & F.col("day").isNotNull()).select("user_id", "day").distinct()


def activity_with_daily_count(activity: DataFrame) -> DataFrame:
    """Every action row, repeats kept, with the user's number of actions that day."""
    counts = daily_activity_counts(activity)
    joined = activity.join(counts, ["user_id", "day"], "left")
    return joined.select(*activity.columns, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def latest_activity_row(activity: DataFrame) -> DataFrame:
    """Each user's most recent action row.

    Order: largest day, then latest recv_ts, then smallest video_id, page,
    author_id and action_type with NULLs last. Spark plans the top-1 per user
    as a group limit applied before and after the shuffle, so a heavy user's
    rows are cut down map-side.
    """
    order = Window.partitionBy("user_id").orderBy(
        F.col("day").desc(),
        F.col("recv_ts").desc_nulls_last(),
        F.col("video_id").asc_nulls_last(),
        F.col("page").asc_nulls_last(),
        F.col("author_id").asc_nulls_last(),
        F.col("action_type").asc_nulls_last(),
    )
    ranked = activity.where(F.col("user_id").isNotNull()).withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def daily_registrations(register: DataFrame) -> DataFrame:
    """Distinct registering users per register_day."""
    return (
        register.where(F.col("register_day").isNotNull())
        .groupBy("register_day")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def time_split(df: DataFrame, cut: int = 24) -> DataFrame:
    """Tag rows 'train' before day ``cut`` and 'valid' from it on."""
    return df.withColumn("split", F.when(F.col("day") < cut, F.lit("train")).otherwise(F.lit("valid")))


def timeline_order(activity: DataFrame) -> DataFrame:
    """The action log ordered by user_id, then day, for an ordered export.

    ``orderBy`` range-partitions on the sort keys, so a heavy user's rows spread
    over several consecutive partitions and still come out contiguous. Order
    within a day is free, so arrival time and video id are added as tie-breakers:
    they let the range partitioner split even one (user, day) that holds a large
    share of all rows, instead of sorting it in a single task.
    """
    return activity.orderBy("user_id", "day", "recv_ts", "video_id")


def write_timeline(activity: DataFrame, path: str) -> None:
    """Write the action log sorted by user and day; part files follow the global order."""
    timeline_order(activity).write.mode("overwrite").parquet(path)


def rule_baseline_selection(activity: DataFrame, create: DataFrame, anchor: int = ANCHORS[-1], act_days: int = 7, create_days: int = 16) -> DataFrame:
    """Users who acted in the last 7 days or created in the last 16 before the anchor."""
    acted = activity.where((F.col("day") >= anchor - act_days) & (F.col("day") <= anchor - 1)).select("user_id")
    created = create.where((F.col("day") >= anchor - create_days) & (F.col("day") <= anchor - 1)).select("user_id")
    return acted.unionByName(created).where(F.col("user_id").isNotNull()).distinct()


def _code_counts(register: DataFrame, col: str) -> DataFrame:
    return register.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))


def collapse_rare_codes(register: DataFrame, col: str = "device_type", other: int = -1) -> DataFrame:
    """Codes held by exactly one row become ``other``; other codes and NULL stay."""
    counts = _code_counts(register, col)
    joined = register.join(counts, col, "left")
    value = F.when(F.col("_rows") == 1, F.lit(other)).otherwise(F.col(col))
    return joined.select(*[value.alias(c) if c == col else F.col(c) for c in register.columns])


def top_code_flags(register: DataFrame, col: str = "device_type", k: int = 10) -> DataFrame:
    """flag_1..flag_k: whether the row's code is the i-th most frequent (ties by smaller code).

    The top-k table has at most k rows, so broadcasting it is safe at any scale.
    """
    counts = _code_counts(register, col)
    top = counts.orderBy(F.col("_rows").desc(), F.col(col).asc()).limit(k)
    ranked = top.withColumn("_top", F.row_number().over(Window.orderBy(F.col("_rows").desc(), F.col(col).asc())))
    joined = register.join(F.broadcast(ranked.select(col, "_top")), col, "left")
    flags = [F.when(F.col("_top") == i, 1).otherwise(0).alias(f"flag_{i}") for i in range(1, k + 1)]
    return joined.select("user_id", col, *flags)


def code_log_frequency(register: DataFrame, col: str = "device_type") -> DataFrame:
    """ln(1 + rows holding the row's code); NULL codes give NULL."""
    counts = _code_counts(register, col)
    joined = register.join(counts, col, "left")
    return joined.select("user_id", col, F.when(F.col(col).isNotNull(), F.log1p(F.col("_rows"))).alias("freq_log"))
