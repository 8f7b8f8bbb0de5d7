"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. A document's expected copies are its
source's target over its size; running along the source's documents, their sum
grows by that much at each one, and a document is taken once for every whole
number the sum passes. One random offset per source makes the choice fair.

The documents come from the longest to the shortest. A long one, taken or not, moves
its source's total by much of the target, so after each of the long ones the expected
copies of all later documents are set anew, from the words that are still to be taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SALTS = 64
LARGE = 256  # a text of over one part in so many of its source's target counts as long
MOST_LARGE = 10_000  # and so does none of under one part in so many of its source, which bounds their number
FEW_SOURCES = 100_000  # up to which the targets are sent to every task
LONG_ONES = 1 << 10  # above the class of any length
CLASS, SALT, TIE = "_mix_class", "_mix_salt", "_mix_tie"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per ``source, source_size``.

    Sources in code-point order (missing last) weigh ``weights`` in turn and
    share the sum of all sizes. None gets over ``max_repeats`` times its size;
    what it cannot take goes to the others by weight. That is the same as one
    level per unit of weight for all sources below their limit: in order of the
    level at which a source is full, it is the highest level any prefix leaves.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    full_before = F.coalesce(F.sum("_limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumns({"_weight": turn, "_limit": limit, "_total": F.sum("source_size").over(everything)})
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", (F.col("_total") - full_before) / weight_left)
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "source_size", "target")
    )


def _place_long(sizes: Column, target: Column, source_size: Column, offset: Column, most: int) -> Column:
    """``copies`` of the long texts of a source, longest first, and what they leave for the others.

    ``left`` is the words still to be taken, ``rest`` the words of the texts still to
    come, and ``passed`` the sum of expected copies so far. No text is taken that
    would exceed what is left.
    """
    number = "struct<left: double, rest: double, passed: double, copies: array<int>>"

    def place(state: Column, size: Column) -> Column:
        passed = state["passed"] + F.least(state["left"] / state["rest"], F.lit(float(most)))
        fits = F.floor(state["left"] / size + 1e-9)
        copies = F.least(F.floor(passed) - F.floor(state["passed"]), fits, F.lit(most)).cast("int")
        left = F.greatest(state["left"] - copies * size, F.lit(0.0))
        return F.struct(left, state["rest"] - size, passed, F.concat(state["copies"], F.array(copies))).cast(number)

    start = F.struct(target, source_size.cast("double"), offset, F.array().cast("array<int>")).cast(number)
    return F.aggregate(sizes, start, place)


def mix_sources(docs: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """All rows of ``docs`` with ``size, source_size, target`` and ``copies``, how often the mix takes the row.

    ``docs`` needs ``doc_id, text, source``. Rows without a source form one
    source; texts without words have size 0 and may be taken at no cost; repeated
    rows count separately; an empty table stays empty. Columns of those four
    names are replaced. The same rows and seed give the same copies. A text
    longer than its source's target is not taken. A large
    source is numbered in groups of similar length, each spread over ``SALTS``
    parts, so no task holds a source or a length as a whole; of its long texts,
    which are at most ``MOST_LARGE``, one task sees the sizes.
    """
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    ensure_checkpoint_dir(docs.sparkSession)
    targets = targets.withColumnRenamed("source", "_target_source").checkpoint()
    targets = F.broadcast(targets) if targets.count() <= FEW_SOURCES else targets
    long = (F.col("size") * LARGE > F.col("target")) & (F.col("size") * MOST_LARGE > F.col("source_size"))
    salt = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS))
    sized = sized.join(targets, F.col("source").eqNullSafe(F.col("_target_source"))).drop("_target_source")
    sized = sized.withColumns(
        {
            CLASS: F.when(long, LONG_ONES).otherwise(F.floor(4 * F.log2(F.col("size") + 1))).cast("int"),
            SALT: F.when(long, 0).otherwise(salt).cast("int"),
            TIE: F.xxhash64("doc_id", "text", F.lit(seed)),
        }
    )

    is_long = F.col(CLASS) == LONG_ONES
    groups = sized.groupBy("source", "source_size", "target", CLASS, SALT).agg(
        F.count("*").alias("_rows"), F.sort_array(F.collect_list(F.when(is_long, F.col("size"))), asc=False).alias("_sizes")
    )
    whole = Window.partitionBy("source").orderBy(F.col(CLASS).desc(), F.col(SALT))
    earlier = F.sum(F.when(~is_long, F.col("_rows"))).over(whole.rowsBetween(Window.unboundedPreceding, -1))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 16)) / float(1 << 16)
    # The long texts are the first group of their source; without any, the first group places none.
    placed = F.first(_place_long(F.col("_sizes"), F.col("target"), F.col("source_size"), offset, max_repeats)).over(whole)
    g = groups.withColumns({"_before": F.coalesce(earlier, F.lit(0)), "_placed": placed}).select(
        F.col("source").alias("_group_source"), F.col(CLASS).alias("_group_class"), F.col(SALT).alias("_group_salt"), "_before", "_placed"
    )

    in_group = Window.partitionBy("source", CLASS, SALT).orderBy(F.col("size").desc(), TIE)
    same_group = (
        F.col("source").eqNullSafe(F.col("_group_source"))
        & (F.col(CLASS) == F.col("_group_class"))
        & (F.col(SALT) == F.col("_group_salt"))
    )
    place = F.col("_before") + F.col("_place")
    passed, left, rest = (F.col(f"_placed.{name}") for name in ("passed", "left", "rest"))
    expected = F.when(rest > 0, F.least(left / rest, F.lit(float(max_repeats)))).otherwise(0.0)
    crossed = F.least(F.floor(passed + expected * place) - F.floor(passed + expected * (place - 1)), F.lit(max_repeats))
    copies = F.when(is_long, F.get("_placed.copies", F.col("_place") - 1)).otherwise(crossed)
    return (
        sized.withColumn("_place", F.row_number().over(in_group))
        .join(g, same_group)
        .withColumn("copies", copies.cast("int"))
        .drop(CLASS, SALT, TIE, "_place", "_before", "_placed", "_group_source", "_group_class", "_group_salt")
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as ``copies`` says, without the columns ``mix_sources`` added."""
    taken = mixed.filter(F.col("copies") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.drop("_copy", "size", "source_size", "target", "copies")
