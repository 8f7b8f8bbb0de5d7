"""Nearest neighbours by a forest of sorted hash strings.

Every tree gives each vector a long string of bits, one for the side of a random
plane it lies on, and keeps the strings sorted, so vectors that agree on a prefix
stand together. A query goes down every tree to its longest matching prefix, then
up in all trees at once, a bit at a time, until it has met enough candidates, and
these are measured exactly.

The rows are dealt to blocks with a forest each, so every row is indexed, blocks
are built and searched in parallel, and the nearest of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


class HashForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 5):
        self.vectors, self.centre = vectors, vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        codes = [self._codes(vectors, t) for t in range(trees)]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.codes = [c[o] for c, o in zip(codes, self.order)]

    def _codes(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        sides = (vectors - self.centre) @ self.planes[tree] > 0
        return sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the places of at least ``wanted`` vectors (or all) that share the longest prefixes."""
        free = (1 << np.arange(BITS + 1, dtype=np.int64)) - 1  # low bits ignored at each step up
        ranges = []
        for tree, codes in enumerate(self.codes):
            own = self._codes(queries, tree)[:, None]
            ranges.append((np.searchsorted(codes, own & ~free), np.searchsorted(codes, own | free, "right")))
        met = sum(high - low for low, high in ranges)
        for q in range(len(queries)):
            seen = np.zeros(len(self.vectors), bool)
            for up in range(int(np.argmax(met[q] >= min(wanted, len(seen)))), BITS + 1):
                for (low, high), order in zip(ranges, self.order):
                    seen[order[low[q, up] : high[q, up]]] = True
                if seen.sum() >= wanted:
                    break
            yield np.flatnonzero(seen)


def usable(vector: Column) -> Column:
    """Whether a vector can be measured: present, finite throughout, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    trees: int = 16,
    share: float = 0.55,
    least: int = 1024,
    block_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """The ``k`` nearest found of every query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` marks the rows to search
    for. ``score`` is the Euclidean distance in double precision, ``rank`` starts
    at 1 and ties go to the smaller id. A query looks at ``least`` rows and
    ``share`` of each block or more: vectors that fill all directions evenly need about half for a recall
    over 0.9, clustered ones far less. Vectors that are missing, zero or not
    finite, and rows without an id, take no part; an id that repeats counts once,
    with its smallest vector; vectors of different lengths are never compared.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.withColumn("_query", is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("_query").alias("_query"))
    total, asked = rows.agg(F.count("*"), F.count_if("_query")).first()
    blocks, query_blocks = -(-total // block_rows) or 1, -(-asked // block_queries) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    size = F.size("embedding").alias("size")
    indexed = rows.select("vec_id", "embedding", size, part(blocks).alias("block")).select("*", every(query_blocks).alias("asked"))
    queries = rows.filter("_query").select("vec_id", "embedding", size, part(query_blocks).alias("asked")).select("*", every(blocks).alias("block"))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.astype(np.float64).reshape(table.num_rows, -1)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            ids, forest, wanted = block["vec_id"].to_numpy(), HashForest(matrix(block), trees), matrix(asked)
            places = forest.candidates(wanted, max(least, int(np.ceil(share * len(ids)))))
            for query, vector, near in zip(asked["vec_id"].to_pylist(), wanted, places):
                near = near[ids[near] != query]
                apart = np.sqrt(((forest.vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], apart))[:k]
                found += [(query, int(ids[near[b]]), float(apart[b])) for b in best]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    key = ["size", "block", "asked"]
    found = indexed.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
