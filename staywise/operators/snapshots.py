"""Snapshots: the user-day grain, cohorts, labels and registrations per anchor.

A snapshot is an anchor day T: it observes days T-16 .. T-1 and labels the
launches of days T .. T+6. All anchors come out of one plan, with the anchor as
a column, instead of one job per snapshot.

The plan has two shuffles. First every log is rolled up to one row per
(log, user, day) with partial aggregation before the exchange, so a crawler-like
user with a tenth of all rows costs one row per day after the map side. Then the
small daily table is exploded to the anchors whose window holds the day and
grouped per (anchor, user). Every user who has a row in the window forms a group,
so the groups are the cohort itself and no join to a cohort table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.config import ANCHORS, HORIZON, LAST_DAY, REGISTER_TYPE_CAP, WINDOW
from staywise.functions.columns import anchors_covering, cap_category, day_range_filter
from staywise.sources.tables import Logs

# Pages of the app and the log names used in the ``log`` column.
PAGES = (0, 1, 2, 3, 4)
LOG_NAMES = ("register", "launch", "create", "act")

DAILY_COLUMNS = ["log", "user_id", "day", "n", "engaged"] + [f"page{p}" for p in PAGES]


def _tagged(df: DataFrame, log: str, day_col: str = "day", activity: bool = False) -> DataFrame:
    cols = [F.lit(log).alias("log"), F.col("user_id"), F.col(day_col).alias("day")]
    if activity:
        cols += [F.col("action_type"), F.col("page")]
    else:
        cols += [F.lit(None).cast("int").alias("action_type"), F.lit(None).cast("int").alias("page")]
    return df.select(*cols)


def user_days(logs: Logs, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """One row per (log, user, day) with rows: n, engaged actions and actions per page.

    ``n`` counts rows, exact repeats included. Register rows use
    ``register_day`` as their day. Optional bounds restrict the days read and
    are pushed down to the Parquet scans.
    """
    parts = [
        _tagged(logs.register, "register", day_col="register_day"),
        _tagged(logs.launch, "launch"),
        _tagged(logs.create, "create"),
        _tagged(logs.activity, "act", activity=True),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    if first_day is not None:
        rows = rows.where(F.col("day") >= first_day)
    if last_day is not None:
        rows = rows.where(F.col("day") <= last_day)
    rows = rows.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("action_type") >= 1).alias("engaged")]
    aggs += [F.count_if(F.col("page") == p).alias(f"page{p}") for p in PAGES]
    return rows.groupBy("log", "user_id", "day").agg(*aggs)


def explode_to_anchors(df: DataFrame, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Copy each row to every anchor whose observation window holds its day."""
    return df.where(day_range_filter("day", anchors, -window, -1)).select(
        F.explode(anchors_covering("day", anchors, -window, -1)).alias("anchor"), *df.columns
    )


def snapshot_days(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """Daily rows of every log copied to the anchors that observe them.

    Columns: anchor, log, user_id, day, n, engaged, page0..page4. Only days
    T-16 .. T-1 of each anchor T appear, so rows at or after T never leak in.
    """
    anchors = list(anchors)
    daily = user_days(logs, min(anchors) - window, max(anchors) - 1)
    return explode_to_anchors(daily, anchors, window)


def ordered_snapshot_days(logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW) -> DataFrame:
    """``snapshot_days`` with per-(anchor, user, log) sequence columns over days.

    Adds prev_day, gap = day - prev_day - 1, prev_n, delta = n - prev_n,
    run_start (first day of a run of consecutive days), run_len (length of the
    run holding the day) and mean_n (the user's mean n over the window).
    The frame is hash-partitioned by (anchor, user_id) once, so the window and
    the per-user aggregate after it share one exchange.
    """
    days = snapshot_days(logs, anchors, window).repartition("anchor", "user_id")
    by_day = Window.partitionBy("anchor", "user_id", "log").orderBy("day")
    whole = Window.partitionBy("anchor", "user_id", "log")
    days = days.withColumns(
        {
            "prev_day": F.lag("day").over(by_day),
            "prev_n": F.lag("n").over(by_day),
            "run_id": F.col("day") - F.row_number().over(by_day),
            "mean_n": F.avg("n").over(whole),
        }
    )
    days = days.withColumns(
        {
            "gap": F.col("day") - F.col("prev_day") - F.lit(1),
            "delta": F.col("n") - F.col("prev_n"),
            "run_start": F.col("prev_day").isNull() | (F.col("day") - F.col("prev_day") > 1),
        }
    )
    run = Window.partitionBy("anchor", "user_id", "log", "run_id")
    return days.withColumn("run_len", F.count(F.lit(1)).over(run))


def cohort(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, include: Sequence[str] = LOG_NAMES
) -> DataFrame:
    """Distinct (anchor, user_id) of users with any row in the anchor's window.

    ``include`` limits the logs looked at; the other logs are not scanned (the
    filter on the log name removes their branch of the union). A job that
    aggregates the activity log per user anyway takes the cohort of the other
    logs and full-outer-joins its aggregate, so the largest log is read once.
    """
    days = snapshot_days(logs, anchors, window)
    if tuple(include) != LOG_NAMES:
        days = days.where(F.col("log").isin(list(include)))
    return days.select("anchor", "user_id").distinct()


def launch_labels(launch: DataFrame, anchors: Sequence[int] = ANCHORS, horizon: int = HORIZON) -> DataFrame:
    """Distinct (anchor, user_id) of users with a launch in days T .. T+horizon-1."""
    rows = launch.where(day_range_filter("day", anchors, 0, horizon - 1)).where(F.col("user_id").isNotNull())
    return (
        rows.select(F.explode(anchors_covering("day", anchors, 0, horizon - 1)).alias("anchor"), "user_id")
        .distinct()
        .withColumn("launched", F.lit(1))
    )


def label_column(launched: str = "launched", horizon: int = HORIZON, last_day: int = LAST_DAY):
    """1 if launched in the horizon, else 0; NULL when the horizon runs past the data."""
    return F.when(F.col("anchor") + (horizon - 1) > last_day, F.lit(None).cast("int")).otherwise(
        F.coalesce(F.col(launched), F.lit(0))
    )


def attach_labels(
    keys: DataFrame,
    launch: DataFrame,
    anchors: Sequence[int] = ANCHORS,
    horizon: int = HORIZON,
    last_day: int = LAST_DAY,
) -> DataFrame:
    """Add ``label`` to an (anchor, user_id, ...) frame from launches after the anchor."""
    marks = launch_labels(launch, anchors, horizon)
    return (
        keys.join(marks, ["anchor", "user_id"], "left")
        .withColumn("label", label_column(horizon=horizon, last_day=last_day))
        .drop("launched")
    )


def rolling_cohorts(
    logs: Logs,
    anchors: Sequence[int] = ANCHORS,
    window: int = WINDOW,
    horizon: int = HORIZON,
    last_day: int = LAST_DAY,
) -> DataFrame:
    """Labelled cohorts of every snapshot: (anchor, user_id, label)."""
    keys = cohort(logs, anchors, window)
    return attach_labels(keys, logs.launch, anchors, horizon, last_day).select("anchor", "user_id", "label")


def first_registration(register: DataFrame) -> DataFrame:
    """Each user's earliest registration row.

    Earliest means the smallest register_day, then the smallest register_type
    and device_type with NULLs last, so repeated and later registrations never
    change the choice.
    """
    key = F.struct(
        F.col("register_day"),
        F.col("register_type").isNull(),
        F.col("register_type"),
        F.col("device_type").isNull(),
        F.col("device_type"),
    )
    row = F.struct("register_day", "register_type", "device_type")
    return (
        register.where(F.col("user_id").isNotNull() & F.col("register_day").isNotNull())
        .groupBy("user_id")
        .agg(F.min_by(row, key).alias("r"))
        .select("user_id", "r.register_day", "r.register_type", "r.device_type")
    )


def registration_by_anchor(register: DataFrame, anchors: Sequence[int] = ANCHORS) -> DataFrame:
    """(anchor, user_id, register_day, register_type, device_type) for registrations before T.

    The earliest registration is the answer for every anchor after its day, so
    one per-user row is copied to those anchors; registrations on or after T
    are ignored for that anchor.
    """
    arr = F.array(*[F.lit(int(a)) for a in anchors])
    first = first_registration(register)
    return first.select(
        F.explode(F.filter(arr, lambda t: F.col("register_day") < t)).alias("anchor"),
        "user_id",
        "register_day",
        "register_type",
        "device_type",
    )


def with_tenure(df: DataFrame, register: DataFrame, anchors: Sequence[int] = ANCHORS, cap: int | None = None) -> DataFrame:
    """Left-join registration fields and ``tenure`` = T - register_day (capped if asked)."""
    reg = registration_by_anchor(register, anchors)
    tenure = F.col("anchor") - F.col("register_day")
    if cap is not None:
        # least() skips NULLs, so an unregistered user would get the cap without the guard.
        tenure = F.when(tenure.isNotNull(), F.least(tenure, F.lit(cap)))
    return df.join(reg, ["anchor", "user_id"], "left").withColumn("tenure", tenure)


def registration_profile(
    logs: Logs, anchors: Sequence[int] = ANCHORS, window: int = WINDOW, type_cap: int = REGISTER_TYPE_CAP
) -> DataFrame:
    """Registration fields and tenure for every cohort user, -1 where missing."""
    keys = cohort(logs, anchors, window)
    joined = keys.join(registration_by_anchor(logs.register, anchors), ["anchor", "user_id"], "left")
    return joined.select(
        "anchor",
        "user_id",
        F.coalesce(F.col("register_day"), F.lit(-1)).alias("register_day"),
        F.coalesce(cap_category("register_type", type_cap), F.lit(-1)).alias("register_type"),
        F.coalesce(F.col("device_type"), F.lit(-1)).alias("device_type"),
        F.coalesce(F.col("anchor") - F.col("register_day"), F.lit(-1)).alias("register_length"),
    )


def cohort_label_rates(cohorts: DataFrame) -> DataFrame:
    """Per anchor: cohort users, users labelled, users who return, and the return rate.

    The rate is over labelled users; an anchor whose horizon passes the data
    (no labels) has NULL returning users and rate.
    """
    return cohorts.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("label").alias("labelled"),
        F.sum("label").cast("long").alias("returning"),
        F.avg(F.col("label").cast("double")).alias("return_rate"),
    )
