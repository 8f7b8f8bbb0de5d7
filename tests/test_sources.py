"""Sources and sinks round trip: raw log files, score files and id lists."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from staywise.sources.raw_lines import parse_raw_lines, read_raw_log
from staywise.sources.tables import read_table


def _parsed_rows(df):
    cols = [c for c in df.columns if c not in ("line_id", "line_no")]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_raw_log_files_parse_like_the_lines_table(spark, sf001):
    lines = read_table(spark, sf001, "raw_lines").where(F.col("kind") == "launch")
    folder = os.path.join(tempfile.mkdtemp(prefix="raw-test-"), "launch")
    lines.select("line").write.text(folder)
    from_files = parse_raw_lines(read_raw_log(spark, folder, "launch"))
    from_table = parse_raw_lines(lines)
    assert _parsed_rows(from_files) == _parsed_rows(from_table)


def test_partitioned_write_replaces_only_its_partitions(spark, sf001):
    from staywise.plans.jobs import write_cohorts

    folder = os.path.join(tempfile.mkdtemp(prefix="cohort-test-"), "cohorts")
    first = write_cohorts(spark, sf001, folder)
    counts = {r["anchor"]: r["count"] for r in first.groupBy("anchor").count().collect()}
    again = write_cohorts(spark, sf001, folder, anchors=(24,))
    after = {r["anchor"]: r["count"] for r in again.groupBy("anchor").count().collect()}
    assert after == counts


def test_timeline_files_are_sorted_by_user_then_day(spark, sf001):
    from staywise.operators.log_tables import write_timeline

    log = read_table(spark, sf001, "activity_log")
    folder = os.path.join(tempfile.mkdtemp(prefix="timeline-test-"), "timeline")
    write_timeline(log, folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    keys = []
    for part in parts:
        rows = spark.read.parquet(os.path.join(folder, part)).collect()
        keys += [(r["user_id"], r["day"]) for r in rows]
    assert len(keys) == log.count()
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0], k[1]))


def test_ingest_rerun_adds_no_line_twice(spark, sf001):
    from staywise.plans.jobs import ingest_raw_logs_to

    out = os.path.join(tempfile.mkdtemp(prefix="ingest-test-"), "logs")
    parsed = ingest_raw_logs_to(spark, sf001, out)
    tables = sorted(os.listdir(out))
    first = {t: spark.read.parquet(os.path.join(out, t)).count() for t in tables}
    assert sum(first.values()) == parsed.count()
    ingest_raw_logs_to(spark, sf001, out)
    again = {t: spark.read.parquet(os.path.join(out, t)).count() for t in tables}
    assert again == first
    assert "quarantine" in tables


def test_csv_tables_bind_by_header_and_read_float_counts(spark):
    from staywise.sources.tables import read_csv_table
    from pyspark.sql import types as T

    folder = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "table")
    os.makedirs(folder)
    # Made-up rows for the test: columns out of order, counts written as floats, one bad value.
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write("score,user_id,launch_in_7\n0.25,11,3.0\n0.5,12,x\n,13,7\n")
    schema = T.StructType(
        [T.StructField("user_id", T.LongType()), T.StructField("launch_in_7", T.IntegerType()), T.StructField("score", T.DoubleType())]
    )
    rows = sorted(tuple(r) for r in read_csv_table(spark, folder, schema).collect())
    assert rows == [(11, 3, 0.25), (12, None, 0.5), (13, 7, None)]
