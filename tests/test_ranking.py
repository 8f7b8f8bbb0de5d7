"""Global ranks and running totals, on scores that crowd together."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staywise.operators import ranking


@pytest.fixture()
def crowded():
    """A third of the scores are 0, most others lie within a thousandth, a few are far away."""
    rng = np.random.default_rng(5)
    scores = np.concatenate([np.zeros(1000), rng.random(1800) / 1000, rng.random(200)])
    return pd.DataFrame({"run": np.arange(3000) % 2, "id": rng.permutation(3000), "score": scores})


def test_ranks_are_exact_and_ranges_even(spark, crowded):
    df = spark.createDataFrame(crowded)
    got = ranking.global_rank(df, ["run"], "score", "id", count_col="rows").toPandas().sort_values("id")
    want = crowded.sort_values(["score", "id"], ascending=[False, True])
    want = want.assign(rank=want.groupby("run").cumcount() + 1).sort_values("id")
    assert (got["rank"].to_numpy() == want["rank"].to_numpy()).all()
    assert (got["rows"] == 1500).all()

    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        sizes = [r["count"] for r in ranking._ranges(df, ["score", "id"]).groupBy("_range").count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert len(sizes) > 1 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_running_totals(spark, crowded):
    distinct = crowded.drop_duplicates("score").assign(weight=1)
    got = ranking.running_total(spark.createDataFrame(distinct), [], "score", ["weight"]).toPandas().sort_values("score")
    assert got["weight_before"].tolist() == list(range(len(distinct)))


def test_empty_table(spark):
    df = spark.createDataFrame([], "id BIGINT, score DOUBLE")
    assert ranking.global_rank(df, [], "score", "id").count() == 0
