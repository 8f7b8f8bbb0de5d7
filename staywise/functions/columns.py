"""Column-expression helpers shared by the operators.

All of these build native Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [EPS, 1 - EPS] before taking log-odds.
EPS = 1e-15


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when a score is neither NULL nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def present_or_null(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or NaN (NaN sorts as the largest double)."""
    c = col_(c)
    return F.when(present(c), c)


def cap_category(c: str | Column, cap: int) -> Column:
    """Codes at or above ``cap`` become ``cap``; NULL stays NULL (``least`` would not)."""
    c = col_(c)
    return F.when(c >= cap, F.lit(cap)).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def clip_probability(c: str | Column, eps: float = EPS) -> Column:
    c = col_(c)
    return F.when(c < eps, F.lit(eps)).when(c > 1.0 - eps, F.lit(1.0 - eps)).otherwise(c)


def logit(c: str | Column) -> Column:
    c = col_(c)
    return F.log(c / (F.lit(1.0) - c))


def sigmoid(c: str | Column) -> Column:
    c = col_(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def sample_variance(count: Column, total: Column, total_sq: Column) -> Column:
    """Sample variance from a count, a sum and a sum of squares; NULL below two values.

    Counts, sums and sums of squares of integers add up exactly, which lets a
    variance over repeated values be built from per-day partial sums.
    """
    n = count.cast("double")
    s = total.cast("double")
    return F.when(count >= 2, (total_sq.cast("double") - s * s / n) / (n - F.lit(1.0)))


def anchors_covering(day: str | Column, anchors: Iterable[int], start_offset: int, end_offset: int) -> Column:
    """Array of the anchors T with ``T + start_offset <= day <= T + end_offset``.

    With offsets (-16, -1) these are the snapshots whose observation window
    holds the day; with (0, 6) the snapshots whose label horizon holds it.
    """
    day = col_(day)
    arr = F.array(*[F.lit(int(a)) for a in anchors])
    return F.filter(arr, lambda t: (day >= t + start_offset) & (day <= t + end_offset))


def day_range_filter(day: str | Column, anchors: Iterable[int], start_offset: int, end_offset: int) -> Column:
    """A plain range predicate covering every anchor's days, for Parquet pushdown."""
    anchors = list(anchors)
    day = col_(day)
    return (day >= min(anchors) + start_offset) & (day <= max(anchors) + end_offset)
