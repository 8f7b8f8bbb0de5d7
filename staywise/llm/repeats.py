"""Long passages that occur more than once in a corpus, found to the byte.

Every window of ``width`` bytes chooses its ``SEED``-byte string with the least
hash, so equal windows choose alike. Neighbouring windows with the same choice are
one slice, and only slices whose choice occurs elsewhere are looked at further.
They are dealt by it to blocks of bounded size, and each block gets an index: the
Burrows-Wheeler transform of its slices, kept as runs, with the length of the match
to the neighbouring suffix at the ends of each run. Inside a run matches only
shrink by one byte a step, so streaming along the text from one sampled run end to
the next tells how far the longest match reaches from every byte. The more a block
repeats itself, the fewer runs and samples there are.

A string that is chosen more than ``HOT`` times could outgrow a block. Its windows
are told apart one by one instead, by their hashes, which Spark spreads evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.session import work_path

WIDTH = 200
SEED = 32
HOT = 5_000
BLOCK = 1_500_000  # bytes of slices in an index
CHUNK = 1_000_000  # bytes of text at a time
MARKS = 1 << 26
MOST_SEEN = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED = 7  # symbols of 9 bits in a 64-bit number


def _joined_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ (a >> np.uint64(31))) * MIX + b
    return out ^ (out >> np.uint64(29))


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every place where so many are left, made from those of two halves at a time."""
    part, size, out, covered = data * MIX, 1, None, 0
    while True:
        if length & size:
            out = part[: len(data) - size + 1] if out is None else _joined_hash(out[: len(data) - covered - size + 1], part[covered:])
            covered += size
        if 2 * size > length:
            return out
        part, size = _joined_hash(part[:-size], part[size:]), 2 * size


def _least_of(values: np.ndarray, length: int) -> np.ndarray:
    """The least of the ``length`` values from every place on."""
    size, n = 1, len(values) - length + 1
    while 2 * size <= length:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:n], values[length - size : length - size + n])


class _Slices:
    """Slices of several whole texts: ``text`` they lie in, ``start`` there, number of ``windows`` and ``choice``."""

    def __init__(self, texts: list[bytes], width: int):
        self.data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        self.text = self.start = self.windows = self.at = np.zeros(0, np.int64)
        self.choice = np.zeros(0, np.uint64)
        if len(self.data) < width:
            return
        hashes = _string_hashes(self.data, SEED)
        # The upper half of the hash decides; of equal ones the first place, which the lower half holds.
        placed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (_least_of(placed, width - SEED + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.zeros(len(chosen) + 1, np.int8)  # windows that lie within one text
        long_ = sizes >= width
        np.add.at(whole, (ends - sizes)[long_], 1)
        np.add.at(whole, (ends - width + 1)[long_], -1)
        place = np.flatnonzero(np.cumsum(whole[:-1]))
        if not len(place):
            return
        first = np.flatnonzero(np.diff(chosen[place], prepend=-1))
        self.at, self.windows = place[first], np.diff(first, append=len(place))
        self.text = np.searchsorted(ends, self.at, side="right")
        self.start, self.choice = self.at - (ends - sizes)[self.text], hashes[chosen[self.at]]


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[bytes], _Slices]]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        start, size = 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size > CHUNK or i == len(texts):
                yield batch.slice(start, i - start), texts[start:i], _Slices(texts[start:i], width)
                start, size = i, 0


def _marks(choices: DataFrame) -> np.ndarray:
    """One bit for every choice, in ``MARKS`` bits."""
    place = F.col("choice").bitwiseAND(MARKS - 1)
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    words = choices.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return marks.view(np.uint64)


def _is_marked(marks: np.ndarray, choices: np.ndarray) -> np.ndarray:
    place = choices & np.uint64(MARKS - 1)
    return ((marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)


def _packed(symbols: np.ndarray) -> np.ndarray:
    """The next ``PACKED`` symbols from every place in one number."""
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(PACKED, np.int64)])
    two = padded[:-1] << 9 | padded[1:]
    four = two[:-2] << 18 | two[2:]
    return (four[:-4] << 27 | four[4:] >> 9)[: len(symbols)]


def suffix_order(symbols: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Places of all suffixes in sorted order; the length by which they are sorted doubles until none are equal."""
    order = np.argsort(packed)
    active, keys, rank, length = np.arange(len(order)), packed[order], np.zeros(len(order), np.int64), PACKED
    while True:
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[active]] = active[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        tied = ~(first & np.append(first[1:], True))
        active = active[tied]
        if not len(active):
            return order
        place = order[active]
        after = place + length
        keys = rank[place] << 32 | np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)] + 1, 0)
        sort = np.argsort(keys)
        order[active], keys, length = place[sort], keys[sort], 2 * length


def _common_length(packed: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share from their start."""
    packed = np.append(packed, -1)
    out, going, end = np.zeros(len(a), np.int64), np.arange(len(a)), len(packed) - 1
    while len(going):
        apart = packed[np.minimum(a[going] + out[going], end)] ^ packed[np.minimum(b[going] + out[going], end)]
        done = apart != 0
        for n in range(1, PACKED):
            out[going[done]] += (apart[done] >> 9 * (PACKED - n)) == 0
        going = going[~done]
        out[going] += PACKED
    return out


def match_ends(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts when they are laid end to end, and how far the longest match elsewhere reaches from every byte.

    ``texts`` are different from each other. One more byte lies after each; no match goes beyond it.
    """
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    symbols[starts[1:] - 1] = 0
    packed = _packed(symbols)
    order = suffix_order(symbols, packed)
    transform = symbols[order - 1]
    run_ends = (transform[1:] != transform[:-1]) | (order[1:] == 0) | (order[:-1] == 0)
    above, below = order[:-1][run_ends], order[1:][run_ends]
    common = _common_length(packed, above, below)

    place, reach = np.arange(len(order)), np.zeros(len(order), np.int64)
    for sampled, edge in ((below, order[0]), (above, order[-1])):  # matches with the suffix before in the order, and with the one after
        ends = np.full(len(order), -1)
        ends[sampled] = sampled + common
        ends[edge] = edge
        np.maximum(reach, ends[np.maximum.accumulate(np.where(ends >= 0, place, 0))], out=reach)
    return starts, np.minimum(reach, np.repeat(starts[1:] - 1, np.diff(starts)))


def _index_block(table: pa.Table, width: int) -> pa.Table:
    """``choice, digest, first, last``: the ranges of windows in each slice that also start elsewhere."""
    known: dict[tuple[int, int], list] = {}
    for choice, digest, times, text in zip(*(table[c].to_pylist() for c in ("choice", "digest", "times", "slice"))):
        held = known.setdefault((choice, digest), [0, None])
        held[0] += times
        held[1] = held[1] or text
    found = [(*key, 0, 0) for key, (times, text) in known.items() if text is None and times > 1]  # single windows
    slices = [(key, times, text) for key, (times, text) in known.items() if text is not None]
    if slices:
        starts, reach = match_ends([text for *_, text in slices])
        again = reach - np.arange(len(reach)) >= width
        for (_, times, text), start in zip(slices, starts.tolist()):
            if times > 1:
                again[start : start + len(text) - width + 1] = True
        edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
        first, last = edges[::2], edges[1::2] - 1
        at = np.searchsorted(starts, first, side="right") - 1
        found += [(*slices[i][0], a, b) for i, a, b in zip(at.tolist(), (first - starts[at]).tolist(), (last - starts[at]).tolist())]
    columns = zip(*found) if found else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["choice", "digest", "first", "last"])


def _signed(numbers: np.ndarray) -> pa.Array:
    return pa.array(numbers.astype(np.uint64).view(np.int64))


def _repeated_choices(docs: DataFrame, width: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, slices in _chunks(batches, width):
            choice, times = np.unique(slices.choice, return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(choice), pa.array(times.astype(np.int64))], ["choice", "times"])

    counted = docs.select("text").mapInArrow(count, "choice BIGINT, times BIGINT").repartition("choice")
    return counted.groupBy("choice").agg(F.sum("times").alias("times")).filter("times > 1")


def _shared_slices(docs: DataFrame, marks: tuple[np.ndarray, np.ndarray], width: int) -> DataFrame:
    """Slices whose choice is marked, with the row they are from; ``slice`` is missing where the task gave it before."""
    known = docs.sparkSession.sparkContext.broadcast(marks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, hot = known.value
        seen: set[int] = set()
        for batch, texts, slices in _chunks(batches, width):
            is_hot = _is_marked(hot, slices.choice)
            at = np.flatnonzero(_is_marked(shared, slices.choice) & ~is_hot)
            text, start = slices.text[at], slices.start[at]
            spelt = [texts[t][s : s + n] for t, s, n in zip(text.tolist(), start.tolist(), (slices.windows[at] + width - 1).tolist())]
            digest = np.array([xxhash.xxh3_64_intdigest(s) for s in spelt], np.uint64)
            choice = slices.choice[at]
            for i, d in enumerate(digest.tolist()):
                if d in seen:
                    spelt[i] = None
                seen.add(d)
            if len(seen) > MOST_SEEN:
                seen.clear()
            if is_hot.any():  # one slice for every window
                times = slices.windows[is_hot]
                each = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                window = _string_hashes(slices.data, width)[np.repeat(slices.at[is_hot], times) + each]
                text, start = np.append(text, np.repeat(slices.text[is_hot], times)), np.append(start, np.repeat(slices.start[is_hot], times) + each)
                choice, digest = np.append(choice, window), np.append(digest, np.repeat(slices.choice[is_hot], times))
                spelt += [None] * len(each)
            rows = pa.array(text)
            columns = [batch["_id"].take(rows), batch["_text"].take(rows), pa.array(start), _signed(choice), _signed(digest), pa.array(spelt, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "_text", "start", "choice", "digest", "slice"])

    return docs.mapInArrow(cut, "_id BIGINT, _text BIGINT, start BIGINT, choice BIGINT, digest BIGINT, slice BINARY")


def _remove(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Unite the ranges of windows of each text, and take the bytes they cover out of it."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        removed, kept = [], []
        for text, found in zip(batch["text"].cast(pa.binary()).fill_null(b"").to_pylist(), batch["_found"].to_pylist()):
            runs: list[list[int]] = []
            for window in sorted((f["first"], f["last"]) for f in found or ()):
                if runs and window[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], window[1] + width)
                else:
                    runs.append([window[0], window[1] + width])
            cuts = [0, *(i for run in runs for i in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            removed.append([{"start": a, "end": b} for a, b in runs])
        added = {"removed": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary())}
        columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != "_found"}
        yield pa.RecordBatch.from_pydict(columns | added)


def remove_repeats(docs: DataFrame, width: int = WIDTH, hot: int = HOT) -> DataFrame:
    """All rows of ``docs`` with ``removed``, the byte ranges of repeated passages, and ``kept``, the text's other bytes.

    A byte is removed if it lies in a string of ``width`` bytes that also starts
    anywhere else in the corpus, in the same text too, and overlapping itself too. So
    copies of a passage all go, and a repeated row loses its whole text, if that is
    long enough. Texts are UTF-8 bytes; a missing one is empty, and no match crosses
    from one text to another. ``docs`` needs ``doc_id`` and ``text``; missing and
    repeated ids are allowed, and columns named ``removed`` and ``kept`` are replaced.
    """
    if width < SEED:
        raise ValueError(f"width must be {SEED} bytes or more")
    spark = docs.sparkSession
    path = work_path(spark, "repeats")
    text = F.coalesce(F.col("text"), F.lit(""))
    who = {"_id": F.xxhash64("doc_id"), "_text": F.xxhash64(text)}
    texts = docs.select(*(c.alias(n) for n, c in who.items()), text.alias("text"))

    _repeated_choices(texts, width).write.parquet(f"{path}/choices")
    choices = spark.read.parquet(f"{path}/choices")
    marks = _marks(choices), _marks(choices.filter(F.col("times") > hot))
    volume = choices.agg(F.sum(F.least("times", F.lit(hot)))).first()[0] or 0
    blocks = volume * 2 * width // BLOCK + 1

    _shared_slices(texts, marks, width).write.parquet(f"{path}/slices")
    slices = spark.read.parquet(f"{path}/slices")
    one = F.lit(1).cast("bigint").alias("times")
    again = slices.filter("slice is null").groupBy("choice", "digest").agg(F.sum(one).alias("times"), F.lit(None).cast("binary").alias("slice"))
    distinct = slices.filter("slice is not null").select("choice", "digest", one, "slice").union(again)
    distinct = distinct.withColumn("block", F.pmod("choice", F.lit(blocks)))
    found = distinct.groupBy("block").applyInArrow(lambda t: _index_block(t, width), "choice BIGINT, digest BIGINT, first BIGINT, last BIGINT")

    windows = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    of_text = slices.drop("slice").join(found, ["choice", "digest"]).groupBy("_id", "_text").agg(F.collect_list(windows).alias("_found"))
    rest = docs.drop("removed", "kept")
    rows = rest.withColumns(who).join(of_text, ["_id", "_text"], "left").drop("_id", "_text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rows.mapInArrow(lambda b: _remove(b, width), f"{schema}, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY")
