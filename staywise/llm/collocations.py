"""Word sequences that belong together, mined per language from whole texts.

A phrase can only be frequent if all its parts are. So single words and pairs are
counted by hash first, longer runs only where every pair in them was frequent. A run
is told apart by 95 bits of hash, so its count is that of the phrase. With its count
goes the mark of one text that holds it, and only there is a frequent run spelt out.
The texts are read three times, however many phrases are frequent.

Whatever goes to every task has a fixed size: marks of frequent hashes fill
``MARKS`` bits. Where they clash a run is counted or spelt once more than needed, and
never lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.words import Words, letter_table, split_words
from staywise.session import work_path

LONGEST = 4
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
LETTERS = letter_table(b" \t" + BREAKS)
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
MARKS = 1 << 26
MOST_PHRASES = 150_000  # a task adds up its runs and passes them on once it holds so many
MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


def _pieces(words: Words) -> np.ndarray:
    """A number for every word that is the same only for words with no break between them."""
    return np.searchsorted(np.flatnonzero(IS_BREAK[words.joined]), words.start)


def _mixed(a: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(32))) * MIX
    return a ^ (a >> np.uint64(29))


def _digests(names: pa.Array, seed: int = 0) -> np.ndarray:
    """Two independent hashes of every name."""
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(name, seed=seed) for name in names.to_pylist()), np.uint64).reshape(-1, 2).T


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[Words, dict[int, np.ndarray], dict[int, np.ndarray]]]:
    """The words of some texts, with a hash and a tag by length for the run that starts at each word; the hash is 0 where a break cuts it.

    The upper half of a tag is more of the run's hash, the lower half stands for the text.
    """
    langs = batch["lang"].dictionary_encode()
    seeds, lang = _digests(langs.dictionary, seed=1), langs.indices.to_numpy()
    mark = np.array([xxhash.xxh32_intdigest(text) for text in batch["text"].to_pylist()], np.uint64)
    for _, _, words in split_words(batch["text"], LETTERS):
        single, piece, text = _digests(words.spelt)[:, words.code], _pieces(words), mark[words.text]
        run, hashes, tags = seeds[:, lang[words.text]], {}, {}
        for n in range(1, LONGEST + 1):
            size = max(0, len(piece) - n + 1)
            run = _mixed(run[:, :size] * MIX + single[:, n - 1 :])
            hashes[n], tags[n] = np.zeros((2, len(piece)), np.uint64)
            hashes[n][:size] = np.where(piece[:size] == piece[n - 1 :], run[0] | np.uint64(1), 0)
            tags[n][:size] = run[1] >> HALF << HALF | text[:size]
        yield words, hashes, tags


def _is_marked(marks: np.ndarray, runs: np.ndarray) -> np.ndarray:
    place = (runs >> np.uint64(1)) & np.uint64(MARKS - 1)
    return (runs > 0) & ((marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)


def _eligible(runs: dict[int, np.ndarray], pairs: np.ndarray | None) -> dict[int, np.ndarray]:
    """Places where a run of each length may be frequent: with marks of ``pairs``, three and more words of frequent pairs, else all words and pairs."""
    if pairs is None:
        return {n: np.flatnonzero(runs[n]) for n in (1, 2)}
    pair = _is_marked(pairs, runs[2])
    good, out = pair.copy(), {}
    for n in range(3, LONGEST + 1):
        good[: 2 - n] &= pair[n - 2 :]
        out[n] = np.flatnonzero(good & (runs[n] > 0))
    return out


def _added_up(run: np.ndarray, tag: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run once, with the tag of one of its places and all its ``times``."""
    order = np.argsort(run)
    run, tag = run[order], tag[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (tag[1:] >> HALF != tag[:-1] >> HALF)
    first = np.flatnonzero(new)
    return run[first], tag[first], np.add.reduceat(times[order], first) if len(first) else times


def _frequent(docs: DataFrame, least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``run, more, tag, times`` of words and pairs, or of longer runs, that occur ``least`` times or more; ``run`` and ``more`` tell runs apart."""
    marks = None if pairs is None else docs.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def spill() -> pa.RecordBatch:
            run, tag, times = _added_up(*(np.concatenate(c) for c in zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(tag.view(np.int64)), pa.array(times.astype(np.int32))], ["run", "tag", "times"])

        for batch in batches:
            for _, runs, tags in _runs(batch):
                for n, at in _eligible(runs, marks and marks.value).items():
                    found = runs[n][at], tags[n][at], np.ones(len(at), np.int32)
                    held.append(_added_up(*found) if n == 1 else found)
                    size += len(held[-1][0])
                if size > MOST_PHRASES:
                    yield spill()
                    held, size = [], 0
        if size:
            yield spill()

    # Tasks have added up their own counts, so nothing is gained by doing it again before the shuffle.
    counted = docs.mapInArrow(count, "run BIGINT, tag BIGINT, times INT").repartition("run")
    counted = counted.groupBy("run", F.shiftright("tag", 32).alias("more")).agg(F.min("tag").alias("tag"), F.sum("times").alias("times"))
    return counted.filter(F.col("times") >= least)


def _marks(runs: DataFrame, run: Column) -> np.ndarray:
    """One bit for every hash ``run``, in ``MARKS`` bits."""
    place = F.shiftrightunsigned(run, 1).bitwiseAND(MARKS - 1)
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    words = runs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return marks.view(np.uint64)


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """``lang, phrase, times``: exact counts of every phrase of 1 to ``LONGEST`` words that occurs ``least`` times; the empty one stands for any word."""
    spark = docs.sparkSession
    path = work_path(spark, "phrases")
    _frequent(docs, least).write.parquet(f"{path}/frequent/part=1")
    short = spark.read.parquet(f"{path}/frequent/part=1")
    pairs = _marks(short, F.col("run"))
    _frequent(docs, least, pairs).write.parquet(f"{path}/frequent/part=2")
    frequent = spark.read.parquet(f"{path}/frequent").drop("part")
    place = F.col("run").bitwiseXOR(F.col("tag"))
    marks = spark.sparkContext.broadcast((pairs, _marks(frequent, F.col("run")), _marks(frequent, place)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, whole, places = marks.value
        names = ["run", "more", "lang", "phrase", "words"]
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for words, runs, tags in _runs(batch):
                for n, at in (_eligible(runs, None) | _eligible(runs, pairs)).items():
                    at = at[_is_marked(whole, runs[n][at])]
                    at = at[_is_marked(places, runs[n][at] ^ tags[n][at])]
                    key, first = np.unique(runs[n][at] ^ (tags[n][at] >> HALF), return_index=True)
                    new = ~np.isin(key, seen)
                    at, seen = at[first[new]], np.concatenate([seen[-MOST_PHRASES:], key[new]])
                    phrase = pc.binary_join_element_wise(*(words.spelt.take(pa.array(words.code[at + i])) for i in range(n)), b" ")
                    hashes = (pa.array(runs[n][at].view(np.int64)), pa.array((tags[n][at].view(np.int64) >> 32)))
                    lang = batch["lang"].take(pa.array(words.text[at]))
                    yield pa.RecordBatch.from_arrays([*hashes, lang, phrase, pa.array(np.zeros(len(at), np.int64))], names)
                text, size = np.unique(words.text, return_counts=True)
                total = pa.table({"lang": batch["lang"].take(pa.array(text)), "words": size}).group_by("lang").aggregate([("words", "sum")])
                none = pa.nulls(len(total), pa.int64())
                columns = [none, none, total["lang"].combine_chunks(), pa.array([b""] * len(total), pa.binary()), total["words_sum"].combine_chunks()]
                yield pa.RecordBatch.from_arrays(columns, names)

    docs.mapInArrow(spell, "run BIGINT, more BIGINT, lang STRING, phrase BINARY, words BIGINT").write.parquet(f"{path}/spelt")
    spelt = spark.read.parquet(f"{path}/spelt").withColumn("phrase", F.col("phrase").cast("string"))
    words = spelt.filter("run is null").groupBy("lang", "phrase").agg(F.sum("words").alias("times"))
    phrases = spelt.filter("run is not null").dropDuplicates(["run", "more"]).join(frequent, ["run", "more"])
    phrases.select("lang", "phrase", "times").union(words).write.parquet(f"{path}/counted")
    return spark.read.parquet(f"{path}/counted")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language.

    Reads ``text`` and ``lang`` of every row and no other column; a missing text is
    empty, a missing language ``und``, and a repeated row counts again. Words lie
    between blanks or tabs, with A-Z in lower case; punctuation and line ends part
    phrases. Phrases of 2 to 4 words that occur ``a >= least`` times are cut in two
    where the parts, seen ``l`` and ``r`` times, hold together least: the score is
    ``2000000 * a / (l + r)``, rounded down. Phrases that lie in a longer one at least
    four fifths as frequent are left out. ``n`` counts all words of the language.
    Without such phrases there are no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text)
    counted = phrase_counts(docs, least)
    words = counted.filter("phrase = ''").select("lang", F.col("times").alias("n"))
    found = counted.filter((F.col("times") >= least) & F.col("phrase").contains(" "))
    found = found.select("lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, k).alias("first"), part(k + 1, F.size("words") - k).alias("rest"))
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
    score = F.expr("(CAST(2000000 AS DECIMAL(20, 0)) * a) DIV CAST(l + r AS DECIMAL(20, 0))").alias("score")
    loosest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(loosest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    spans = [(start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    inside = F.explode(F.array(*[F.when(F.size("words") >= max(start + length - 1, length + 1), part(start, length)) for start, length in spans]))
    longer = found.filter(F.size("words") > 2).select("lang", inside.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    wide = "decimal(38, 0)"
    covered = 100 * F.col("longer").cast(wide) >= 80 * F.col("a").cast(wide)
    scored = scored.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False))).join(words, "lang")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
