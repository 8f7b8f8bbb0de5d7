"""How far the sources of each language differ in their words, and in which words.

Every task folds whole documents into stripes: per language and term, in how many
documents it occurs and how often in each source. A task that holds many stripes
hands them on and starts anew; Spark sorts them by term and the parts of a stripe
are added up as they pass by. Each finished stripe then gives all differences in
its term at once, and these only have to be summed.

Shares of a source's words are whole numbers of billionths, with ``ADDED`` counts
for every term, so all results are exact however the documents are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.words import letter_table, split_words
from staywise.session import work_path

LETTERS = letter_table(bytes(b for b in range(128) if not chr(b).isalpha()))
MOST_CELLS = 4_000_000
ADDED = 5
STRIPE = "lang STRING, term BINARY, documents BIGINT, sources ARRAY<STRING>, times ARRAY<BIGINT>"
DIFFERENCE = "lang STRING, source STRING, item BINARY, value BIGINT"


def _stripes(table: pa.Table) -> pa.RecordBatch:
    """One row per language and term from ``lang, term, source, documents, times``, adding up what is equal in the first three."""
    table = table.group_by(["lang", "term", "source"], use_threads=False).aggregate([("documents", "sum"), ("times", "sum")])
    table = table.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
    first = _first_of_key(table)
    offsets = pa.array(np.append(first, table.num_rows), pa.int32())
    sources, times = (pa.ListArray.from_arrays(offsets, _whole(table[c])) for c in ("source", "times_sum"))
    documents = np.add.reduceat(table["documents_sum"].to_numpy(), first) if len(first) else []
    at = pa.array(first, pa.int64())
    columns = [_whole(table["lang"]).take(at), _whole(table["term"]).take(at), pa.array(documents, pa.int64()), sources, times]
    return pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents", "sources", "times"])


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def _first_of_key(table: pa.Table) -> np.ndarray:
    """Rows that begin a new language and term."""
    if not table.num_rows:
        return np.zeros(0, np.int64)
    new = pc.or_(*(pc.not_equal(table[c].slice(1), table[c].slice(0, table.num_rows - 1)) for c in ("lang", "term")))
    return np.append(0, np.flatnonzero(new.to_numpy()) + 1)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents (``lang, source, text``) to stripes; those held are handed on when they fill ``MOST_CELLS`` cells."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        for _, _, words in split_words(batch["text"], LETTERS):
            # Once per document and term, with how often it occurs there.
            met, times = np.unique(words.text * len(words.spelt) + words.code, return_counts=True)
            document, term = (pa.array(x) for x in np.divmod(met, max(len(words.spelt), 1)))
            columns = [batch["lang"].take(document), words.spelt.take(term), batch["source"].take(document), pa.array(times)]
            found = pa.table(columns, ["lang", "term", "source", "times"]).group_by(["lang", "term", "source"], use_threads=False)
            found = found.aggregate([("times", "count"), ("times", "sum")]).rename_columns(["lang", "term", "source", "documents", "times"])
            held.append(found)
            size += found.num_rows
            if size >= MOST_CELLS:
                yield _stripes(pa.concat_tables(held))
                held, size = [], 0
    if held:
        yield _stripes(pa.concat_tables(held))


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each stripe, which come one after another, and keep terms of ``least`` documents or more."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is None and not held:
            break
        table = pa.Table.from_batches([*held, *([] if batch is None else [batch])], batch and batch.schema)
        first = _first_of_key(table)
        if batch is not None and len(first):  # the last stripe may go on
            held, table, first = table.slice(first[-1]).to_batches(), table.slice(0, first[-1]), first[:-1]
        if not len(first):
            continue
        parts = np.diff(first, append=table.num_rows)
        common = np.add.reduceat(table["documents"].to_numpy(), first) >= least
        table = table.filter(pa.array(np.repeat(common, parts))).combine_chunks()
        if table.num_rows:
            sources, times = _whole(table["sources"]), _whole(table["times"])
            row = pc.list_parent_indices(sources)
            # A part's documents are counted with its first source.
            documents = np.zeros(len(row), np.int64)
            documents[np.flatnonzero(np.diff(row.to_numpy(), prepend=-1))] = table["documents"].to_numpy()
            cells = [_whole(table["lang"]).take(row), _whole(table["term"]).take(row), sources.flatten(), pa.array(documents), times.flatten()]
            yield _stripes(pa.table(cells, ["lang", "term", "source", "documents", "times"]))


def stripes(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term, documents, sources, times`` of every term in at least ``least`` documents of its language."""
    parts = docs.mapInArrow(_fold, STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term")
    return parts.mapInArrow(lambda rows: _merge(rows, least), STRIPE)


def shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + ADDED) / (totals + ADDED * terms))``, in steps that stay within 64 bits."""
    out, rest, whole = 0, counts + ADDED, totals + ADDED * terms
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // whole, rest % whole
    return out + 1


class _Language:
    """The sources of one language with their numbers of words, and its number of terms."""

    def __init__(self, sources: list[str], words: list[int], terms: int):
        self.sources, self.words, self.terms = pa.array(sources, pa.string()), np.array(words, np.int64), terms

    def blocks(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Terms, their counts in every source, and the shares these give, for a bounded number of terms at a time."""
        step = max(1, MOST_CELLS // len(self.sources) ** 2)
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            counts = np.zeros((part.num_rows, len(self.sources)), np.int64)
            at = pc.index_in(part["sources"].flatten(), self.sources).to_numpy()
            counts[pc.list_parent_indices(part["sources"]).to_numpy(), at] = part["times"].flatten().to_numpy()
            yield part["term"], counts, shares(counts, self.words, self.terms)


def _by_language(batches: Iterator[pa.RecordBatch], languages: dict[str, _Language]) -> Iterator[tuple]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for block in languages[lang].blocks(batch.filter(pc.equal(batch["lang"], lang))):
                yield lang, languages[lang], *block


def _differences(lang: str, sources, items, values) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(values), pa.string()), sources, items.cast(pa.binary()), pa.array(values, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def _ranked(found: DataFrame, part: str) -> DataFrame:
    """Rank items by value within each source; equal values go by the item's bytes."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), F.col("item").cast("string").alias("item"), "value", F.row_number().over(order).alias("rank"))


def source_divergences(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: distances between sources, and the words that mark each of them.

    Reads ``text``, ``lang`` and ``source`` of every row and no other column;
    missing ones count as empty strings, and a repeated row counts again. Terms
    are runs of letters, with only A-Z put in lower case, in at least ``least``
    documents of their language. In part ``pair`` an item is another source of the
    language and the value the sum over all terms of how far the two sources'
    shares differ, 0 without terms; in part ``term`` it is a word that the source uses
    more than its language does, for the ``top`` differences. An empty table gives
    no rows.

    The driver holds one number per source and language, while the result has a row
    for every two of them.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    path = work_path(spark, "stripes")
    stripes(docs, least).write.parquet(path)
    kept = spark.read.parquet(path)

    groups = docs.select("lang", "source").distinct()
    words = kept.select("lang", F.explode(F.arrays_zip("sources", "times")).alias("s")).groupBy("lang", F.col("s.sources").alias("source")).agg(F.sum("s.times").alias("words"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = groups.join(words, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0).toPandas()
    languages = {lang: _Language(list(g["source"]), list(g["words"]), int(g["terms"].iloc[0])) for lang, g in totals.groupby("lang")}

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, language, _, _, own in _by_language(batches, languages):
            sums.setdefault(lang, np.zeros((len(language.sources),) * 2, np.int64))
            sums[lang] += np.abs(own[:, :, None] - own[:, None, :]).sum(axis=0)
        for lang, found in sums.items():
            for i, source in enumerate(languages[lang].sources):
                yield _differences(lang, pa.repeat(source, len(found)), languages[lang].sources, found[i])

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, language, term, counts, own in _by_language(batches, languages):
            usual = shares(counts.sum(axis=1), int(language.words.sum()), language.terms)
            more = own - usual[:, None]
            row, source = np.nonzero((counts > 0) & (more > 0))
            yield _differences(lang, language.sources.take(pa.array(source)), term.take(pa.array(row)), more[row, source])

    others = groups.groupBy("lang").agg(F.collect_list("source").alias("sources"))
    none = others.select("lang", F.explode("sources").alias("source"), "sources").select("lang", "source", F.explode("sources").alias("item"))
    none = none.select("lang", "source", F.col("item").cast("binary").alias("item"), F.lit(0).cast("bigint").alias("value"))
    distances = kept.mapInArrow(pairs, DIFFERENCE).union(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    distances = _ranked(distances.filter(F.col("item") != F.col("source").cast("binary")), "pair")
    return distances.union(_ranked(kept.mapInArrow(marks, DIFFERENCE), "term").filter(F.col("rank") <= top))
