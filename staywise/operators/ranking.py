"""Exact global ranks and running totals without a single-partition window.

A window ordered over a whole group sends the group to one task. Instead rows
are range-partitioned in the wanted order, with ranges of nearly equal row
counts from a sample of the keys, and written once. Rows are numbered inside
their range; each range's rows before it come from a table of one row per range.

Ties are ordered by id, which is part of the ranges too, so a hot score (say a
third of all rows at exactly 0) is spread like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.session import ensure_checkpoint_dir


def _ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` stored in ranges of ``order``, numbered from 0 in ``_range``.

    Ranges come from a sample that another run would draw differently, so what
    follows must read this one result: hence the checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()


def global_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tie_cols: str | Sequence[str],
    descending: bool = True,
    rank_col: str = "rank",
    count_col: str | None = None,
) -> DataFrame:
    """Add a 1-based rank within each group, by ``order_col`` then ``tie_cols`` ascending.

    With ``count_col`` the group's row count is added too.
    """
    g = list(group_cols)
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    order = [key, *(F.col(c).asc() for c in ([tie_cols] if isinstance(tie_cols, str) else tie_cols))]
    rows = _ranges(df, [*map(F.col, g), *order])
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*g, "_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *g,
        "_range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*g)).alias("_group_rows"),
    )
    place = F.row_number().over(Window.partitionBy(*g, "_range").orderBy(*order))
    ranked = rows.withColumn("_place", place).join(offsets, [*g, "_range"])
    added = [(F.col("_offset") + F.col("_place")).cast("long").alias(rank_col)]
    return ranked.select(*df.columns, *added, *([F.col("_group_rows").alias(count_col)] if count_col else []))


def running_total(df: DataFrame, group_cols: Sequence[str], order_col: str, weight_cols: Sequence[str]) -> DataFrame:
    """For each row, the sums of ``weight_cols`` over rows of its group with a smaller key.

    Keys are expected to be distinct within a group (for example a histogram
    over distinct scores). Output columns are named ``<weight>_before``.
    """
    g = list(group_cols)
    rows = _ranges(df, [F.col(c) for c in (*g, order_col)])
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*g, "_range").agg(*[F.sum(w).alias(f"_sum_{w}") for w in weight_cols])
    offsets = sums.select(*g, "_range", *[F.coalesce(F.sum(f"_sum_{w}").over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weight_cols])
    inside = Window.partitionBy(*g, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    before = {f"_in_{w}": F.coalesce(F.sum(w).over(inside), F.lit(0)) for w in weight_cols}
    totals = [(F.col(f"_off_{w}") + F.col(f"_in_{w}")).alias(f"{w}_before") for w in weight_cols]
    return rows.withColumns(before).join(offsets, [*g, "_range"]).select(*df.columns, *totals)
