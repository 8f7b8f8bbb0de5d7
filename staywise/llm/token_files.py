"""Token ids of a corpus in ORC files, in ascending document order.

ORC packs integer columns by run length and bit width, keeps row indexes with
the smallest and largest document id of every row group, and Bloom filters on
the id. Readers split the files by stripe, and a look-up by document id skips
the stripes and row groups that cannot hold it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.llm.pieces import ID_TYPE, TEXTS_AT_ONCE, encoder

SCHEMA = "part INT, part_start BIGINT, doc_id BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
NAMES = ["part", "part_start", "doc_id", "n_tokens", "ids"]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, partitions: int | None = None) -> None:
    """Encode ``doc_id, text`` and write the ids, each document closed by ``end_id``.

    Rows are range-partitioned and sorted by document id (missing ids first), so
    the files in order hold the corpus in order. A missing or empty text is just
    ``end_id``; rows that repeat an id are all kept. ``part`` and ``part_start``
    place a document: the range it lies in, and the ids before it there.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    ordered = texts.repartitionByRange(*([partitions] if partitions else []), "doc_id").sortWithinPartitions("doc_id", "text")

    def encode(batches):
        ids = encoder(tokenizer_file)
        part, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], ID_TYPE).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                tokens = [x + end for x in ids.encode(rows["text"].to_pylist())]
                sizes = np.array([len(x) for x in tokens], np.int64) // ID_TYPE.itemsize
                ends = np.cumsum(sizes)
                values = np.frombuffer(b"".join(tokens), ID_TYPE).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values)
                columns = [np.full(len(sizes), part, np.int32), before + ends - sizes, rows["doc_id"], sizes, lists]
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], NAMES)

    (
        ordered.mapInArrow(encode, SCHEMA)
        .write.option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; filters on ``doc_id`` reach the files' indexes and Bloom filters."""
    return spark.read.schema(SCHEMA).orc(path)


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its place in the corpus, length and checksum.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    stored = read_token_files(spark, path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range partition
    starts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))

    def checksums(batches):
        for batch in batches:
            ids = batch["ids"]
            values, at = ids.values.to_numpy().astype(ID_TYPE, copy=False), ids.offsets.to_numpy()
            crc = pa.array([zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], crc], [*NAMES[:4], "ids_crc32"])

    rows = stored.mapInArrow(checksums, "part INT, part_start BIGINT, doc_id BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
    return rows.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )
