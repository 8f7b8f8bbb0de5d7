"""Parse raw tab-separated log lines into typed rows, and load them idempotently.

Lines come from the collectors as (line_id, kind, line_no, line). Parsing is a
single projection of native string expressions: strip one trailing carriage
return and a leading byte-order mark, split on tabs, trim blanks, and check
each field. Invalid lines are kept with the first failed check as ``reason``.

Loading appends valid rows to the four typed log tables and invalid lines to a
quarantine table. Every output row carries its ``line_id``, and a load skips
line ids already present, so rerunning after a stop adds no line twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

# Field names of each kind of line, in file order.
KIND_FIELDS = {
    "register": ("user_id", "register_day", "register_type", "device_type"),
    "launch": ("user_id", "day"),
    "create": ("user_id", "day"),
    "activity": ("user_id", "day", "page", "video_id", "author_id", "action_type"),
}
# Fields holding a day, which must lie in 1..30.
DAY_FIELDS = ("register_day", "day")
# Fields stored as 32-bit codes; the rest are 64-bit ids.
INT_FIELDS = ("register_type", "device_type", "page", "action_type", "register_day", "day")
FIRST_DAY, LAST_DAY = 1, 30

OUTPUT_COLUMNS = [
    ("user_id", "bigint"),
    ("day", "int"),
    ("register_type", "int"),
    ("device_type", "int"),
    ("page", "int"),
    ("video_id", "bigint"),
    ("author_id", "bigint"),
    ("action_type", "int"),
]

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1


def _number(field: Column) -> Column:
    """ASCII digits, optionally followed by '.' and zeros only, as a decimal; else NULL."""
    ok = field.rlike(r"^[0-9]+(\.0+)?\z")
    digits = F.regexp_extract(field, r"^([0-9]+)", 1)
    return F.when(ok, digits.try_cast("decimal(38,0)"))


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """One typed row per raw line: valid flag, reason, and the kind's columns.

    Columns: line_id, kind, valid, reason, user_id, day, register_type,
    device_type, page, video_id, author_id, action_type.
    """
    text = F.col("line")
    text = F.regexp_replace(text, r"\r\z", "")
    text = F.regexp_replace(text, r"^\x{FEFF}", "")
    fields = F.split(text, "\t", -1)
    df = lines.select("line_id", "kind", F.transform(fields, lambda f: F.regexp_replace(f, "^[ \\t]+|[ \\t]+\\z", "")).alias("_f"))
    n = F.size(F.col("_f"))

    checks: list[tuple[Column, str]] = []
    expected = F.coalesce(
        *[F.when(F.col("kind") == k, F.lit(len(v))) for k, v in KIND_FIELDS.items()], F.lit(None).cast("int")
    )
    checks.append((expected.isNull(), "unknown kind"))
    checks.append((n != expected, "wrong field count"))

    values: dict[str, Column] = {}
    for kind, names in KIND_FIELDS.items():
        mine = F.col("kind") == kind
        for pos, name in enumerate(names):
            raw = F.element_at(F.col("_f"), pos + 1)
            num = _number(raw)
            limit = INT_MAX if name in INT_FIELDS else LONG_MAX
            checks.append((mine & (n == len(names)) & num.isNull(), f"{name}: not a plain number"))
            checks.append((mine & (n == len(names)) & (num > limit), f"{name}: out of range"))
            if name in DAY_FIELDS:
                checks.append(
                    (mine & (n == len(names)) & ((num < FIRST_DAY) | (num > LAST_DAY)), f"{name}: day outside {FIRST_DAY}-{LAST_DAY}")
                )
            target = "day" if name in DAY_FIELDS else name
            cast = dict(OUTPUT_COLUMNS)[target]
            values.setdefault(target, [])
            values[target].append(F.when(mine, num.cast(cast)))

    reason = F.lit(None).cast("string")
    for cond, text_ in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(text_)).otherwise(reason)
    df = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    out = [F.col("line_id"), F.col("kind"), F.col("valid"), F.col("reason")]
    for name, cast in OUTPUT_COLUMNS:
        value = F.coalesce(*values[name]) if name in values else F.lit(None)
        out.append(F.when(F.col("valid"), value).cast(cast).alias(name))
    return df.select(*out)


TYPED_TABLES = {
    "register": ("register_log", ["user_id", "day AS register_day", "register_type", "device_type"]),
    "launch": ("launch_log", ["user_id", "day"]),
    "create": ("create_log", ["user_id", "day"]),
    "activity": ("activity_log", ["user_id", "day", "page", "video_id", "author_id", "action_type"]),
}


def _existing_ids(spark: SparkSession, path: str) -> DataFrame | None:
    """The line ids already loaded at ``path``, or None before the first load."""
    try:
        return spark.read.parquet(path).select("line_id")
    except AnalysisException:
        return None


def load_parsed_lines(spark: SparkSession, parsed: DataFrame, out_dir: str) -> dict[str, int]:
    """Append valid rows to the four typed tables and invalid lines to ``quarantine``.

    Rows whose line_id is already in the target table are skipped, so a rerun
    after a partial load completes it without duplicates. Returns rows added.
    """
    added = {}
    targets = {kind: (table, cols) for kind, (table, cols) in TYPED_TABLES.items()}
    for kind, (table, cols) in targets.items():
        rows = parsed.where(F.col("valid") & (F.col("kind") == kind)).selectExpr("line_id", *cols)
        added[table] = _append_new(spark, rows, os.path.join(out_dir, table))
    bad = parsed.where(~F.col("valid")).select("line_id", "kind", "reason")
    added["quarantine"] = _append_new(spark, bad, os.path.join(out_dir, "quarantine"))
    return added


def _append_new(spark: SparkSession, rows: DataFrame, path: str) -> int:
    """Append the rows whose line_id is not at ``path`` yet; returns how many were added.

    The new rows are computed once, by the write; the number added is the
    difference of the table's row counts, which Parquet answers from file footers.
    """
    seen = _existing_ids(spark, path)
    before = 0
    if seen is not None:
        rows = rows.join(seen, "line_id", "left_anti")
        before = spark.read.parquet(path).count()
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).count() - before


def read_raw_log(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read headerless tab-separated log files of one ``kind`` as raw lines for ``parse_raw_lines``.

    Files are read as plain text, one row per line, so no line is dropped or
    split by a CSV reader before it is checked. ``line_id`` is a hash of the file
    name, the line and how many equal lines come before it in the file, so it
    stays the same however files are split. ``line_no`` grows with the position.
    """
    if kind not in KIND_FIELDS:
        raise ValueError(f"unknown log kind {kind!r}; expected one of {sorted(KIND_FIELDS)}")
    text = spark.read.text(path).select("value", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    repeat = F.row_number().over(Window.partitionBy("_file", "value").orderBy("_pos"))
    return text.select(
        F.xxhash64("_file", "value", repeat).alias("line_id"),
        F.lit(kind).alias("kind"),
        (F.col("_pos") + 1).alias("line_no"),
        F.col("value").alias("line"),
    )
