"""Sketch-based distinct counts stay within 5% of the exact counts, and are 0 exactly when those are."""

from __future__ import annotations

from staywise.plans import jobs


def test_sketch_counts_close_to_exact(spark, sf001):
    exact = jobs.trailing_distinct_counts(spark, sf001).select("anchor", "user_id", "lookback", "authors", "videos")
    approx = jobs.approx_trailing_distinct(spark, sf001)
    e = {(r[0], r[1], r[2]): (r[3], r[4]) for r in exact.collect()}
    a = {(r[0], r[1], r[2]): (r[3], r[4]) for r in approx.collect()}
    assert e.keys() == a.keys()
    for key, (ea, ev) in e.items():
        aa, av = a[key]
        for exact_n, approx_n in ((ea, aa), (ev, av)):
            if exact_n == 0:
                assert approx_n == 0
            else:
                assert abs(approx_n - exact_n) <= 0.05 * exact_n, (key, exact_n, approx_n)
