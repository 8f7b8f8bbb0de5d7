"""A Katz backoff language model whose tables are built, stored and applied by Spark.

The chance of a word after its context comes from how often the two met. Counts
up to five are discounted as Good and Turing propose, and what that frees goes to
words never met there, in proportion to what the next shorter context says. The
backoff weight of every context is the freed share over the shorter context's
share of unmet words, so all chances after any context sum to exactly one.

Tables under the model folder, each partitioned by n-gram length ``n``:
``grams`` (``gram, log_p``) and ``contexts`` (``context, log_backoff``), with word
sequences as 64-bit hashes. Single words are in ``grams`` with their ``times`` too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = "\t\n\x0b\x0c\r"
DISCOUNTED = 5
ADDED = 0.1


@dataclass(frozen=True)
class Model:
    """Where the tables are, and the few numbers that go with them."""

    path: str
    order: int
    tokens: int
    words: int
    log_unknown: float


def token_grams(docs: DataFrame, order: int) -> DataFrame:
    """One row per token of ``text``, with all columns of ``docs`` but the text.

    Tokens are the words between ASCII white space, A-Z in lower case, then one
    end mark; a missing text is just that. ``g1`` to ``g<order>`` are the word and
    the n-grams it ends, ``c2`` and up what comes before it in them.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER + BLANKS, LOWER + " " * len(BLANKS))
    words = F.transform(F.array_remove(F.split(text, " "), ""), lambda w: F.xxhash64(w))
    # No word contains white space, so these two hashes are free for the marks.
    start, end = F.array_repeat(F.xxhash64(F.lit("\t")), order - 1), F.array(F.xxhash64(F.lit("\n")))
    rows = docs.withColumn("_words", F.concat(start, words, end)).drop("text")

    def grams(i: Column) -> Column:
        last = [F.xxhash64(F.slice("_words", i - n + 1, n)).alias(f"g{n}") for n in range(1, order + 1)]
        before = [F.xxhash64(F.slice("_words", i - n + 1, n - 1)).alias(f"c{n}") for n in range(2, order + 1)]
        return F.struct(*last, *before)

    places = F.sequence(F.lit(order), F.size("_words"))
    return rows.withColumn("_token", F.explode(F.transform(places, grams))).select(*docs.drop("text").columns, "_token.*")


def discounts(counts: DataFrame) -> list[float]:
    """What remains of counts 1 to 5, from how many n-grams occur 1 to 6 times.

    Where too few n-grams make those numbers unusable, a constant is taken off
    every count instead.
    """
    seen = dict(counts.filter(F.col("times") <= DISCOUNTED + 1).groupBy("times").count().collect())
    n = [seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    if all(n[1:]):
        over = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        kept = [((r + 1) * n[r + 1] / (r * n[r]) - over) / (1 - over) if over < 1 else 0 for r in range(1, DISCOUNTED + 1)]
        if all(0 < d < 1 for d in kept):
            return kept
    off = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    return [(r - off) / r for r in range(1, DISCOUNTED + 1)]


def _discounted(times: Column, kept: list[float]) -> Column:
    return times * F.when(times <= DISCOUNTED, F.element_at(F.array(*map(F.lit, kept)), F.least(times, F.lit(DISCOUNTED)).cast("int"))).otherwise(1.0)


def fit(docs: DataFrame, path: str, order: int = 2) -> Model:
    """Learn from every row of ``docs`` (``text``) and write the tables under ``path``, which must be new."""
    spark = docs.sparkSession
    tokens = token_grams(docs.select("text"), order)

    def stored(kind: str, n: int) -> DataFrame:
        return spark.read.parquet(f"{path}/{kind}/n={n}")

    tokens.groupBy(F.col("g1").alias("gram")).agg(F.count("*").alias("times")).write.parquet(f"{path}/counts/n=1")
    counts = stored("counts", 1)
    kept = discounts(counts)
    words, total, mass = counts.agg(F.count("*"), F.sum("times"), F.sum(_discounted(F.col("times"), kept))).first()
    total, mass = total or 0, mass or 0.0
    out_of = total if total - mass > 1e-9 * total else total + 1  # keep a share for unknown words
    log_unknown = math.log10((out_of - mass) / out_of) if total else 0.0
    counts.select("gram", "times", F.log10(_discounted(F.col("times"), kept) / out_of).alias("log_p")).write.parquet(f"{path}/grams/n=1")

    for n in range(2, order + 1):
        met = tokens.groupBy(F.col(f"g{n}").alias("gram"), F.col(f"c{n}").alias("context"), F.col(f"g{n - 1}").alias("shorter"))
        met.agg(F.count("*").alias("times")).write.parquet(f"{path}/counts/n={n}")
        counts = stored("counts", n)
        kept = discounts(counts)
        counts = counts.withColumn("mass", _discounted(F.col("times"), kept))
        lower = stored("grams", n - 1).select(F.col("gram").alias("shorter"), F.pow(F.lit(10.0), "log_p").alias("lower"))
        contexts = counts.join(lower, "shorter").groupBy("context").agg(
            F.sum("times").alias("total"), F.sum("mass").alias("mass"), F.sum("lower").alias("lower")
        )
        # After a context whose words all came often, nothing is freed: one more count is set aside.
        out_of = F.when(F.col("total") - F.col("mass") > 1e-9 * F.col("total"), F.col("total")).otherwise(F.col("total") + 1)
        contexts = contexts.withColumn("out_of", out_of.cast("double"))
        free = (F.col("out_of") - F.col("mass")) / F.col("out_of")
        contexts.select("context", "out_of", F.log10(free / (1 - F.col("lower"))).alias("log_backoff")).write.parquet(f"{path}/contexts/n={n}")
        shares = counts.join(stored("contexts", n), "context").select("gram", F.log10(F.col("mass") / F.col("out_of")).alias("log_p"))
        shares.write.parquet(f"{path}/grams/n={n}")
    return Model(path, order, total, words, log_unknown)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All rows of ``docs`` with ``score``, the model's log10 probability of the text, and simpler figures.

    ``n_tokens`` counts the end mark, ``n_known`` the tokens seen in training;
    ``base_score`` is what single words alone give with 0.1 added to every count.
    Every token asks for its longest n-gram; only those not found go on to the
    next shorter one, with the backoff weight of their context. Words never
    seen share one chance. Columns of those names are replaced. ``docs`` should
    be a stored table: rows are told apart by their place in it.
    """
    spark = docs.sparkSession
    docs = docs.drop("score", "n_tokens", "n_known", "base_score").withColumn("_row", F.monotonically_increasing_id())
    tokens = token_grams(docs.select("_row", "text"), model.order)

    def stored(kind: str, n: int) -> DataFrame:
        return spark.read.parquet(f"{model.path}/{kind}/n={n}")

    def names(n: int) -> list[str]:
        return [*(f"g{i}" for i in range(1, n + 1)), *(f"c{i}" for i in range(2, n + 1))]

    asked = tokens.groupBy("_row", *names(model.order)).agg(F.count("*").alias("times"), F.lit(0.0).alias("sum"))
    for n in range(model.order, 1, -1):
        grams = stored("grams", n).withColumnRenamed("gram", f"g{n}")
        contexts = stored("contexts", n).select(F.col("context").alias(f"c{n}"), "log_backoff")
        asked = asked.join(grams, f"g{n}", "left").join(contexts, f"c{n}", "left")
        found = F.col("log_p").isNotNull()
        value = F.col("times") * F.coalesce("log_p", "log_backoff", F.lit(0.0))
        open_ = [F.when(~found, F.col(c)).alias(c) for c in names(n - 1)]
        asked = asked.select("_row", *open_, F.when(found, 0).otherwise(F.col("times")).alias("times"), (F.col("sum") + value).alias("sum"))
        asked = asked.groupBy("_row", *names(n - 1)).agg(F.sum("times").alias("times"), F.sum("sum").alias("sum"))
    words = stored("grams", 1).select(F.col("gram").alias("g1"), "log_p", F.col("times").alias("seen"))
    last = asked.join(words, "g1", "left").groupBy("_row")
    scores = last.agg(F.sum(F.col("sum") + F.col("times") * F.coalesce("log_p", F.lit(model.log_unknown))).alias("score"))

    single = tokens.groupBy("_row", "g1").agg(F.count("*").alias("times")).join(words, "g1", "left")
    chance = (F.coalesce("seen", F.lit(0)) + ADDED) / (model.tokens + ADDED * (model.words + 1))
    base = single.groupBy("_row").agg(
        F.sum("times").alias("n_tokens"),
        F.sum(F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("times") * F.log10(chance)).alias("base_score"),
    )
    return docs.join(base, "_row").join(scores, "_row").drop("_row")
