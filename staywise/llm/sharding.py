"""Cutting a corpus into shards of nearly equal bytes with sampled splitters.

Rows are ordered by a hash of their text, so copies of a text lie together.
A sample that draws rows in proportion to their size gives quantile boundaries,
which cut that order into ranges of similar weight; a range that still came out
overfull is sampled again and subdivided. Exact sums over the ranges then place
every row at its byte position in the whole order, and shards are equal
stretches of it. Only splitters and one row per range reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("_text_key", "_id_key")
SIZE, RANGE, PLACE = "_shard_size", "_shard_range", "_shard_place"
OVERFULL = 2.0


def _draw(keyed: DataFrame, bytes_per_sample: float) -> list[tuple[int, int]]:
    """Distinct keys of rows drawn with a chance of their size over ``bytes_per_sample``, in order."""
    chance = F.pmod(F.xxhash64(*KEY, F.lit("splitter")), F.lit(1 << 30)) / float(1 << 30)
    drawn = keyed.filter(chance * F.lit(bytes_per_sample) < F.col(SIZE)).select(*KEY)
    return sorted({tuple(r) for r in drawn.collect()})


def _with_range(keyed: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """Number each row's range: how many splitters are at or below its key."""
    if not splitters:
        return keyed.withColumn(RANGE, F.lit(0))
    bounds = F.array(*[F.struct(F.lit(a).cast("bigint").alias(KEY[0]), F.lit(b).cast("bigint").alias(KEY[1])) for a, b in splitters])
    return keyed.withColumn(RANGE, F.size(F.filter(bounds, lambda b: b <= F.struct(*KEY))))


def _lookup(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), index + 1)


def shard_by_size(
    docs: DataFrame,
    size: Column,
    text_col: str = "text",
    id_col: str = "doc_id",
    shards: int = 24,
    ranges_per_shard: int = 8,
    samples_per_range: int = 32,
) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (INT, from 0) and ``slot`` (BIGINT, gapless from 0 in its shard).

    ``size`` is what to balance: shards differ by about one row's size. It must
    be positive. Copies of a text stay in one shard unless a boundary falls
    between them. Missing texts and ids are values like any other, repeated
    rows each get a slot, and an empty table gives an empty result. Existing
    ``shard`` and ``slot`` columns are replaced. The same rows always get the
    same shards. Give a large cluster more ranges: each is sorted by one task.
    """
    keyed = docs.drop("shard", "slot").withColumns(
        {KEY[0]: F.xxhash64(text_col), KEY[1]: F.xxhash64(id_col), SIZE: size.cast("bigint")}
    )
    total = keyed.agg(F.sum(SIZE)).first()[0] or 1
    ranges = shards * ranges_per_shard
    splitters = _draw(keyed, total / (ranges * samples_per_range))[samples_per_range::samples_per_range]
    while True:
        ranged = _with_range(keyed, splitters)
        sums = {r[RANGE]: r for r in ranged.groupBy(RANGE).agg(F.sum(SIZE).alias("bytes"), F.count("*").alias("rows")).collect()}
        overfull = [r for r, s in sums.items() if s["bytes"] > OVERFULL * total / ranges and s["rows"] > 1]
        if not overfull:
            break
        again = _draw(ranged.filter(F.col(RANGE).isin(overfull)), total / (ranges * samples_per_range))
        more = sorted({*splitters, *again[samples_per_range // 2 :: samples_per_range // 2]})
        if len(more) == len(splitters):  # what is left are single large rows, or repeats of one row
            break
        splitters = more

    counts = [sums[r][1:] if r in sums else (0, 0) for r in range(len(splitters) + 1)]
    bytes_before, rows_before = ([0, *accumulate(column)][:-1] for column in zip(*counts))
    in_order = Window.partitionBy(RANGE).orderBy(*KEY)
    up_to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (_lookup(bytes_before, F.col(RANGE)) + F.sum(SIZE).over(up_to_here)) - F.col(SIZE)
    placed = ranged.withColumns(
        {
            "shard": F.floor(middle * shards / (2 * total)).cast("int"),
            PLACE: _lookup(rows_before, F.col(RANGE)) + F.row_number().over(in_order) - 1,
        }
    )
    first = dict(placed.groupBy("shard").agg(F.min(PLACE)).collect())
    starts = [first.get(s, 0) for s in range(shards)]
    return placed.withColumn("slot", F.col(PLACE) - _lookup(starts, F.col("shard"))).drop(*KEY, SIZE, RANGE, PLACE)
