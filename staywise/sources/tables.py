"""Typed reads of the app's logs and of the tables earlier model runs left.

Each table is read with an explicit schema, so a file with drifted types fails
at read time instead of producing silently wrong features downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("register_day", T.IntegerType()),
        T.StructField("register_type", T.IntegerType()),
        T.StructField("device_type", T.IntegerType()),
    ]
)
LAUNCH_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("recv_ts", T.TimestampNTZType()),
    ]
)
CREATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("day", T.IntegerType()),
    ]
)
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("action_type", T.IntegerType()),
        T.StructField("recv_ts", T.TimestampNTZType()),
    ]
)
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("anchor", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)
FEATURE_GAINS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("gain", T.DoubleType()),
    ]
)
FOLD_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("best_round", T.IntegerType()),
    ]
)
EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS = {
    "register_log": REGISTER_SCHEMA,
    "launch_log": LAUNCH_SCHEMA,
    "create_log": CREATE_SCHEMA,
    "activity_log": ACTIVITY_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "feature_gains": FEATURE_GAINS_SCHEMA,
    "fold_results": FOLD_RESULTS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Logs:
    """The four event logs of the app, as DataFrames."""

    register: DataFrame
    launch: DataFrame
    create: DataFrame
    activity: DataFrame


def read_logs(spark: SparkSession, tables_dir: str) -> Logs:
    """Read the registration, launch, creation and interaction logs."""
    return Logs(
        register=read_table(spark, tables_dir, "register_log"),
        launch=read_table(spark, tables_dir, "launch_log"),
        create=read_table(spark, tables_dir, "create_log"),
        activity=read_table(spark, tables_dir, "activity_log"),
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV table (cohorts, features, scores) into ``schema``, binding columns by name.

    Every field is read as text and matched to the header, so a file whose
    columns come in another order still lands in the right columns, and a
    missing column fails. Integer columns accept values written as decimals
    with a zero fraction (``3.0``), as tools that write counts as floats do;
    any other text that does not parse becomes NULL.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the header of {path}")
    cols = []
    for f in schema.fields:
        text = F.trim(F.col(f.name))
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            whole = F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_extract(text, r"^([+-]?[0-9]+)", 1))
            value = whole.try_cast(f.dataType)
        else:
            value = text.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)
