"""Which raw lines parse, on lines made up for the test, and that line ids survive another split of the files."""

from __future__ import annotations

import pytest

from staywise.sources.raw_lines import parse_raw_lines, read_raw_log

LINES = [
    ("launch", "7\t3", (7, 3)),
    ("launch", "7\t3\r", (7, 3)),
    ("launch", "7\t3\r\r", None),
    ("launch", "7\r\t3", None),
    ("launch", "7\t3\u0085", None),
    ("launch", "﻿7\t3", (7, 3)),
    ("launch", "7\t12.0", (7, 12)),
    ("launch", " 7 \t 3 ", (7, 3)),
    ("launch", "７\t3", None),
    ("launch", "7\t0", None),
    ("launch", "7\t31", None),
    ("launch", "7\t3\t1", None),
    ("launch", "7", None),
    ("launch", "9223372036854775808\t3", None),
    ("launch", "\t3", None),
]


def test_lines_parse_or_are_rejected(spark):
    rows = [(i, kind, line) for i, (kind, line, _) in enumerate(LINES)]
    parsed = parse_raw_lines(spark.createDataFrame(rows, "line_id BIGINT, kind STRING, line STRING")).collect()
    got = {r["line_id"]: (r["user_id"], r["day"]) if r["valid"] else None for r in parsed}
    assert got == {i: expected for i, (_, _, expected) in enumerate(LINES)}


@pytest.mark.parametrize("split", ["64b", "1m"])
def test_line_ids_do_not_depend_on_splits(spark, tmp_path, split):
    (tmp_path / "log.txt").write_text("".join(f"{i % 40}\t{i % 5 + 1}\n" for i in range(200)))
    before = {r["line_id"] for r in read_raw_log(spark, str(tmp_path), "launch").collect()}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        again = {r["line_id"] for r in read_raw_log(spark, str(tmp_path), "launch").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(before) == 200 and again == before
