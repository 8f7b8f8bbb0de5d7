"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.session import ensure_checkpoint_dir

AT_ONCE = 1_000_000  # edges that one task connects by itself, in about 100 MB


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node is connected with, from all edges of a graph."""
    edges = [(b["a"].to_numpy(), b["b"].to_numpy()) for b in batches]
    if not edges:
        return
    ends = [np.concatenate(e) for e in zip(*edges)]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = at.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["node", "root"])


def connected_components(edges: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``, BIGINT): the smallest node it is connected with.

    A graph of up to ``at_once`` different edges is connected by one task. For a
    larger one, two steps alternate until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows. Paths shrink by
    half each time, so long chains need few passes. Each pass is written to the
    checkpoint folder; only counts reach the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    if links.count() <= at_once:
        return links.coalesce(1).mapInArrow(_connect, "node BIGINT, root BIGINT")
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = both.join(smallest, "node").filter("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = smaller.filter("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.toDF("node", "root").union(roots.select("b", "b"))
