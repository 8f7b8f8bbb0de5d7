"""Laws every per-user feature keeps: counts grow with the lookback; partitioning changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from staywise.plans import features as FT
from staywise.plans import jobs
from staywise.sources.tables import Logs, read_logs


def test_trailing_counts_never_shrink_as_the_lookback_grows(spark, sf001):
    counts = jobs.trailing_counts(spark, sf001)
    w = Window.partitionBy("anchor", "user_id", "log").orderBy("lookback")
    shrinking = counts.withColumn("_prev", F.lag("rows").over(w)).where(F.col("rows") < F.col("_prev"))
    assert shrinking.count() == 0
    assert counts.where(F.col("rows") < 0).count() == 0


def _rows(df):
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_features_do_not_depend_on_partitioning_or_row_order(spark):
    logs = read_logs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    shuffled = Logs(
        register=logs.register.repartition(3),
        launch=logs.launch.repartition(5, "day").sortWithinPartitions(F.rand(1)),
        create=logs.create.repartition(2),
        activity=logs.activity.repartition(7, "video_id").sortWithinPartitions(F.rand(2)),
    )
    assert _rows(FT.features_v1(logs)) == _rows(FT.features_v1(shuffled))
    assert _rows(FT.features_v2(logs)) == _rows(FT.features_v2(shuffled))
