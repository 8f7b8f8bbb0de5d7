"""Quality rules judged per document and per host.

Rules on single documents miss the host that produces junk by the thousand with
a few passable pages between. Failures are therefore counted per host; as small
hosts have unreliable rates, each rate is drawn towards what hosts in general
show, by a beta prior fitted to all hosts. Documents of a bad host go with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_HOST_RATE = 0.5
FEW_HOSTS = 100_000  # up to which the rates are sent to every task

BLANKS = r"\t\n\u000b\u000c\r"
WORDS = f"array_remove(split(translate(coalesce(text, ''), '{BLANKS}', '     '), ' '), '')"
LINES = r"filter(split(coalesce(text, ''), '\n'), line -> translate(line, ' \t\n\u000b\u000c\r', '') != '')"
WINDOW_HASHES = """
    if(n_words < 5, array(), transform(sequence(0, n_words - 5), i ->
        xxhash64(get(_hashes, i), get(_hashes, i + 1), get(_hashes, i + 2), get(_hashes, i + 3), get(_hashes, i + 4))))
"""
# Hash in the high bits, place in the low ones: sorting puts equal windows side by side.
SORTED_WINDOWS = "sort_array(transform(_windows, (hash, i) -> shiftleft(hash, _bits) | cast(i as bigint)))"
REPEATED_STARTS = """
    sort_array(transform(filter(_sorted, (x, i) ->
            shiftright(x, _bits) = shiftright(get(_sorted, i - 1), _bits)
            or shiftright(x, _bits) = shiftright(get(_sorted, i + 1), _bits)),
        x -> cast(x & (shiftleft(1L, _bits) - 1) as int)))
"""
# Windows that start less than five words after the one before share words with it.
COVERED_WORDS = """
    aggregate(_starts, named_struct('last', -5, 'covered', 0L),
        (sum, start) -> named_struct('last', start, 'covered', sum.covered + least(5, start - sum.last)),
        sum -> sum.covered)
"""
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def measure_rules(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with counts over the whole ``text`` and ``base_failed``.

    ``n_words`` between ASCII white space, ``word_chars`` in them, ``n_symbols``
    of ``#*$%&|<>``, ``n_dup_lines`` equal to an earlier line (blank ones aside),
    ``n_repeat_words`` that lie in a window of five words found twice or more.
    A text fails with under 10 words or over a fifth of them in such windows; a
    missing text counts as empty and fails. Columns of these names are replaced.
    """
    measured = (
        docs.drop(*MEASURES)
        .withColumn("_words", F.expr(WORDS))
        .withColumns({"n_words": F.size("_words"), "_hashes": F.expr("transform(_words, word -> xxhash64(word))")})
        .withColumns({"_windows": F.expr(WINDOW_HASHES), "_bits": F.expr("length(bin(n_words))")})
        .withColumn("_repeats", F.expr("size(array_distinct(_windows)) < size(_windows)"))
        .withColumn("_sorted", F.expr(f"if(_repeats, {SORTED_WINDOWS}, array())"))
        .withColumn("_starts", F.expr(REPEATED_STARTS))
        .withColumns(
            {
                "n_words": F.col("n_words").cast("bigint"),
                "word_chars": F.expr(f"length(translate(coalesce(text, ''), ' {BLANKS}', ''))").cast("bigint"),
                "n_symbols": F.expr("length(coalesce(text, '')) - length(translate(coalesce(text, ''), '#*$%&|<>', ''))").cast("bigint"),
                "_lines": F.expr(LINES),
                "n_repeat_words": F.expr(COVERED_WORDS),
            }
        )
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
    )
    few = F.col("n_words") < MIN_WORDS
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    measured = measured.withColumn("base_failed", few | repeated)
    return measured.drop("_words", "_hashes", "_windows", "_bits", "_repeats", "_sorted", "_starts", "_lines")


def judge_hosts(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add ``host_rate`` and ``kept`` to rows that have ``base_failed``.

    ``host_rate`` is the host's share of failed documents after shrinking: the
    prior's mean and weight come from the mean and spread of all hosts' shares,
    less the spread that chance alone gives. Hosts that all agree shrink to the
    mean; a single host keeps its own rate. A document is kept if it passed and
    its host's rate is at most ``max_rate``. Rows without a host form one host.
    ``measured`` is read twice, so pass a stored table.
    """
    hosts = measured.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("_n"), F.sum(F.col("base_failed").cast("int")).alias("_failed")
    )
    share = F.col("_failed") / F.col("_n")
    prior = hosts.agg(
        F.count("*").alias("hosts"), F.avg(share).alias("mean"), F.var_samp(share).alias("spread"), F.avg(share * (1 - share) / F.col("_n")).alias("chance")
    ).first()
    mean, weight = prior["mean"] or 0.0, 0.0
    if prior["spread"] is not None:
        between = max(prior["spread"] - prior["chance"], 1e-9)
        weight = max(mean * (1 - mean) / between - 1, 0.0)
    rates = hosts.select("_host", ((F.col("_failed") + mean * weight) / (F.col("_n") + weight)).alias("host_rate"))
    # Sent to every task, so that the texts stay where they are.
    rates = F.broadcast(rates) if prior["hosts"] <= FEW_HOSTS else rates
    judged = measured.drop("host_rate", "kept").join(rates, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_rate))
