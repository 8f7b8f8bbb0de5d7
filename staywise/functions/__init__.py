"""Column-expression helpers (native Spark expressions only)."""

from staywise.functions.columns import (
    anchors_covering,
    cap_category,
    clip_probability,
    day_range_filter,
    logit,
    present,
    present_or_null,
    safe_div,
    sample_variance,
    sigmoid,
)

__all__ = [
    "anchors_covering",
    "cap_category",
    "clip_probability",
    "day_range_filter",
    "logit",
    "present",
    "present_or_null",
    "safe_div",
    "sample_variance",
    "sigmoid",
]
