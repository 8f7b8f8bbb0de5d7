"""Per-user daily counts maintained from a log read as a stream.

Files of a log arrive in a folder over time; each micro-batch adds the rows of
the new files to a running count per (user_id, day). The count is a stateful
streaming aggregation in update mode, so every batch emits the new total of
exactly the keys it touched. There is no watermark: a row that arrives days
late still counts toward its own day, and no row is ever dropped.

The result is an upserted table keyed by (user_id, day). Each batch's changed
keys are written to their own ``batch=<id>`` folder, overwriting it if the
batch runs again, and a key's current value is the one of its latest batch.
Together with the query checkpoint (processed files and aggregation state),
a restart replays at most the last unfinished batch, whose totals are the
same, so no row is counted twice. ``compact_counts`` folds the batches into
one table keyed by (user_id, day) for readers that want a plain table.

The aggregation state holds one count per (user_id, day) ever seen, since no
watermark may drop late rows; on a cluster, run the session with the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``)
so the state lives on local disk instead of executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COL = "batch"


def _upsert_batch(table_dir: str, count_col: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(table_dir, f"{BATCH_COL}={batch_id}")
        batch.select("user_id", "day", count_col).write.mode("overwrite").parquet(path)

    return write


def start_daily_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    count_col: str = "n",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the stream that keeps ``count_col`` per (user_id, day) of the files in ``source_dir``.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running. Returns the ``StreamingQuery``.
    """
    rows = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
        .where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    )
    counts = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias(count_col))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert_batch(table_dir, count_col))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_counts(spark: SparkSession, table_dir: str, count_col: str = "n") -> DataFrame:
    """The current (user_id, day, count) table: for each key, the value of its latest batch."""
    batches = spark.read.parquet(table_dir)
    return batches.groupBy("user_id", "day").agg(F.max_by(count_col, BATCH_COL).alias(count_col))


def compact_counts(spark: SparkSession, table_dir: str, out_dir: str, count_col: str = "n") -> DataFrame:
    """Write the current counts as one table partitioned by day, and return it."""
    read_counts(spark, table_dir, count_col).write.mode("overwrite").partitionBy("day").parquet(out_dir)
    return spark.read.parquet(out_dir).select("user_id", F.col("day").cast("int"), count_col)


def maintain_daily_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    count_col: str = "n",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Run the stream over every file now in ``source_dir`` and return the current counts.

    ``work_dir`` holds the upserted table (``table``) and the query checkpoint
    (``checkpoint``); calling this again with the same ``work_dir`` after more
    files arrived continues from the checkpoint.
    """
    table_dir = os.path.join(work_dir, "table")
    query = start_daily_counts(
        spark,
        source_dir,
        schema,
        table_dir,
        os.path.join(work_dir, "checkpoint"),
        count_col=count_col,
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_counts(spark, table_dir, count_col)
