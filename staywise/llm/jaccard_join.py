"""Exact similarity join of documents on their word shingles, in a metric space.

Close documents share one of their first few shingles, rarest first. A few leaders
of each such shingle, drawn alike for all shingles, are compared with its other
documents first, which connects most of a family of near copies at a few links a
document. Shingles whose documents are all connected by then are done with.

The documents of each other shingle are dealt to regions round pivot documents. The
Jaccard distance is a metric: the triangle inequality tells how far beyond its
region a document must be copied so that no close pair is parted. Here distances
are taken on shingle counts over buckets, which never exceed those of the sets.

Regions that share documents are compared as one on whole sets while they are
small. Where they add up to more, every document is first compared with its
pivots, in as many tasks as needed, and only documents that this leaves
unconnected are compared with the others. No task ever holds more than two blocks
of a shingle's or a pivot's documents: each block meets each other one by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.components import connected_components
from staywise.llm.words import letter_table, split_words
from staywise.session import ensure_checkpoint_dir, work_path

LETTERS = letter_table(b" \t\n\x0b\x0c\r")
MIX = np.uint64(0x9E3779B97F4A7C15)
BUCKETS = 128
MOST_BUCKETS = 1024
LOAD = 16  # shingles in a bucket, up to which the counts tell unrelated texts apart
COMMON_SAMPLE = 2000
CELL = 1024  # sets up to which a region is joined undivided
WEIGHT = 2_000_000  # shingles in all sets of such a region
PIVOTS = 16
LEADERS = 3  # documents of a shingle that all others of it are compared with first
FEW = 500_000  # rows of a few numbers, up to which they are sent to every task
SKETCH = "_set BIGINT, _n BIGINT, _counts BINARY, _prefix ARRAY<BIGINT>"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct runs of ``words`` words.

    A shorter text is one shingle, one without words has none. Nothing is kept from
    one chunk of texts to the next, so a task's memory does not grow with its words.
    """
    for first, end, found in split_words(texts.fill_null(""), LETTERS):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found.spelt.to_pylist()), np.uint64, len(found.spelt))[found.code]
        edges = np.searchsorted(found.text, np.arange(first, end + 1))
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield _runs(hashes[start:stop], words)


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    if not len(hashes):
        return np.zeros(0, np.uint64)
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * MIX + hashes[i : len(hashes) - width + 1 + i]
    runs = (runs ^ (runs >> np.uint64(32))) * MIX
    return np.unique(runs ^ (runs >> np.uint64(29)))


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that several of a bounded sample of different texts hold. They only set the order of shingles."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("t")).orderBy(F.xxhash64("t")).limit(COMMON_SAMPLE).distinct().collect()
    found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(pa.array([r["t"] for r in texts], pa.string()), words)]), return_counts=True)
    return found[times > 2]


def _sketch(docs: DataFrame, words: int, least: float) -> DataFrame:
    """``docs`` with a digest of the shingle set, its size, bucket counts, and the first shingles to meet on.

    A set that shares ``least`` of the union with another lacks at most
    ``n - ceil(least * n)`` of its own shingles there, so one more than that many
    must include a common one, if both take them in the same order.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, words))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"], words):
                if not len(s):
                    rows.append((None, 0, None, None))
                    continue
                at = np.searchsorted(common.value, s)
                late = common.value[np.minimum(at, len(common.value) - 1)] == s if len(common.value) else np.zeros(len(s), bool)
                first = np.concatenate([s[~late], s[late]])[: len(s) - math.ceil(least * len(s) - 1e-9) + 1]
                buckets = BUCKETS
                while buckets < MOST_BUCKETS and len(s) > LOAD * buckets:
                    buckets *= 2
                counts = np.minimum(np.bincount((s % np.uint64(buckets)).astype(np.int64), minlength=buckets), 255)
                digest = np.array(xxhash.xxh3_64_intdigest(s.tobytes()), np.uint64).astype(np.int64).item()
                rows.append((digest, len(s), counts.astype(np.uint8).tobytes(), first.astype(np.int64)))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            added = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "_set", "_n", "_counts", "_prefix"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(sketch, f"{schema}, {SKETCH}")


class _Counts:
    """Bucket counts of several sets; those over more buckets are folded to compare them with those over fewer."""

    def __init__(self, counts: list[bytes]):
        self.width = np.array([len(c) for c in counts])
        self.rows, self.place = {}, {}
        for width in np.unique(self.width).tolist():
            at = np.flatnonzero(self.width >= width)
            folded = [np.frombuffer(counts[i], np.uint8).reshape(-1, width).sum(axis=0, dtype=np.int32) for i in at]
            self.rows[width], self.place[width] = np.stack(folded), at

    def apart(self, p: int, of: np.ndarray) -> np.ndarray:
        """Least number of shingles in which set ``p`` and each of the sets ``of`` differ."""
        out = np.zeros(len(of), np.int64)
        shared = np.minimum(self.width[of], self.width[p])
        for width in np.unique(shared).tolist():
            rows, place, here = self.rows[width], self.place[width], shared == width
            own = rows[np.searchsorted(place, p)]
            out[here] = np.abs(rows[np.searchsorted(place, of[here])] - own).sum(axis=1)
        return out


def _regions(rows: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Deal the documents of each shingle's region to pivots by their bucket counts.

    ``rows`` come sorted by shingle, and by a fixed order of documents within it.
    The first document that no pivot is near becomes a pivot. Close sets differ in
    at most ``part`` of their sizes' sum. For any document close to one near the
    pivot, the triangle inequality bounds the distance by the sum of two such
    parts; of the documents within that bound, those that are close to one near the
    pivot join its region. Of documents that have one root already, only those close
    to others of the region are of use there, and a region with one root is of none.

    Regions of a shingle that overlap so much that they add up to over twice their
    documents become one, named after its first document. Other shingles of the same
    family name theirs alike, so its documents do not gather ever more regions.
    """
    part = (1 - least) / (1 + least)

    def close_to(some, of, sizes, counts):
        found = [of[:0]]
        for i in some:
            if not len(of):
                break
            close = counts.apart(i, of) <= part * (sizes[of] + sizes[i])
            found.append(of[close])
            of = of[~close]
        return np.concatenate(found)

    def deal(sets, sizes, counts, roots):
        free, everyone, counts, regions = np.ones(len(sets), bool), np.arange(len(sets)), _Counts(counts), []
        while free.any():
            p = int(free.argmax())
            apart = counts.apart(p, everyone)
            near = free & (apart <= part * (sizes + sizes[p]))
            free &= ~near
            free[p] = False
            if near.sum() < 2:  # any link of the pivot is met in the region of an earlier one
                continue
            near[p] = True
            around = np.flatnonzero(~near & (apart <= part * (sizes + sizes[p] + 2 * np.minimum(sizes, sizes[p]) / least) + 1e-6))
            near = np.flatnonzero(near)
            members = np.concatenate([near, close_to(near, around, sizes, counts)])
            _, root, times = np.unique(roots[members], return_inverse=True, return_counts=True)
            if len(times) > 1:
                settled = root == times.argmax()
                others = members[~settled]
                members = np.concatenate([others, close_to(others, members[settled], sizes, counts)])
                if len(members) > 1:
                    regions.append((p, members))
        together = np.unique(np.concatenate([everyone[:0], *(m for _, m in regions)]))
        if sum(len(m) for _, m in regions) > 2 * len(together):
            regions = [(together[0], together)]
        return [(sets[p], sets[m]) for p, m in regions]

    held: list[pa.RecordBatch] = []
    for batch in chain(rows, [None]):
        if batch is not None:
            held.append(batch)
            if batch.num_rows and batch["key"][0] == batch["key"][-1] and held[0]["key"][0] == batch["key"][0]:
                continue
        table = pa.Table.from_batches(held) if held else None
        if table is None or not table.num_rows:
            continue
        keys = table["key"].to_numpy()
        cuts = np.flatnonzero(np.diff(keys)) + 1
        done = len(keys) if batch is None else int(cuts[-1]) if len(cuts) else 0
        sets, sizes = table["_set"].to_numpy(), table["_n"].to_numpy().astype(float)
        counts, roots = table["_counts"].to_pylist(), table["_root"].to_numpy()
        groups = [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(keys)]) if b <= done]
        out = [r for g in groups for r in deal(sets[g], sizes[g], counts[g], roots[g])]
        held = table.slice(done).to_batches()
        if out:
            pivots = np.repeat([p for p, _ in out], [len(m) for _, m in out])
            yield pa.RecordBatch.from_arrays([pa.array(pivots), pa.array(np.concatenate([m for _, m in out]))], ["pivot", "_set"])


def close_links(sets: list[np.ndarray], least: float) -> Iterator[tuple[int, int]]:
    """Pairs of places in ``sets`` that connect all sets linked by a similarity of ``least`` or more.

    Over ``CELL`` sets are dealt to their nearest of a few pivots, and also to any
    pivot not further than twice the greatest distance of a link beyond that; each
    region is then joined in the same way, unless dividing would save no work.
    """
    yield from _join(sets, np.arange(len(sets)), least)


def _join(sets: list[np.ndarray], members: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    if len(members) < 2:
        return
    sizes = np.array([len(sets[i]) for i in members])
    found, values = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
    own = np.split(values, np.cumsum(sizes)[:-1])
    marks = np.zeros(len(found), bool)

    def overlaps(p: int, values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the intersection and union of set ``p`` with each of the sets laid end to end in ``values``."""
        marks[own[p]] = True
        common = np.add.reduceat(marks[values], np.cumsum(sizes) - sizes, dtype=np.int64)
        marks[own[p]] = False
        return common, sizes + len(own[p]) - common

    if len(members) > CELL:
        pivots = np.linspace(0, len(members) - 1, PIVOTS).astype(int)
        apart = np.stack([1 - np.divide(*overlaps(p, values, sizes)) for p in pivots], axis=1)
        near = apart <= apart.min(axis=1, keepdims=True) + 2 * (1 - least) + 1e-6
        if 2 * (near.sum(axis=0) ** 2).sum() <= len(members) ** 2:  # dividing halves the pairs to compare
            for region in near.T:
                yield from _join(sets, members[region], least)
            return

    # Each set that is reached is compared with those not reached yet, of which a family of copies soon leaves few.
    left, reached = np.arange(len(members)), []
    while len(left):
        p = reached.pop() if reached else left[0]
        common, union = overlaps(p, values, sizes[left])
        linked = 100 * common >= round(100 * least) * union
        if linked.any():
            new = left[linked]
            yield from ((int(members[p]), int(members[i])) for i in new if i != p)
            reached.extend(i for i in new if i != p)
            values, left = values[np.repeat(~linked, sizes[left])], left[~linked]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest of the text, by which what is found for a text goes back to all rows that hold it."""
    return docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))


def _blocks(n: Column, shingles: Column | None = None) -> Column:
    """Number of blocks for ``n`` sets that hold ``shingles`` together."""
    load = n / CELL if shingles is None else n / CELL + shingles / WEIGHT
    return F.ceil(load).cast("bigint")


def _meet(rows: DataFrame, region: str, new: Column, known: Column, is_known: Column) -> DataFrame:
    """``rows`` (``region, _set``) with a ``meeting`` for every two blocks of a region.

    Any two sets of a region are together in a meeting, unless both are known to
    be connected. ``new`` and ``known`` are the numbers of blocks of either kind.
    """
    hashed = F.xxhash64("_set", F.lit("block"))
    own = F.when(is_known, new + F.pmod(hashed, F.greatest(known, F.lit(1)))).otherwise(F.pmod(hashed, F.greatest(new, F.lit(1))))
    last = F.when(is_known, new).otherwise(new + known) - 1
    dealt = rows.withColumns({"_own": own, "_alone": new + known == 1, "_last": last}).filter("_last >= 0")
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), "_last"))).filter("_own <> _other or _alone")
    meeting = F.xxhash64(region, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumn("meeting", meeting).drop("_own", "_other", "_alone", "_last")


def _few(rows: DataFrame) -> DataFrame:
    """``rows``, stored, which the next join sends to every task only if they are counted to be few."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= FEW else rows


def _shared(sets: DataFrame) -> DataFrame:
    """``key, _set, _n, _times``: the sets that begin with each shingle that several begin with."""
    # Counted over windows, so that the many shingles of only one set are shuffled once and then gone.
    same = Window.partitionBy("key")
    held = sets.select("_set", "_n", F.explode("_prefix").alias("key"))
    held = held.withColumns({"_times": F.count("*").over(same), "_who": F.bit_xor(F.xxhash64("_set")).over(same)}).filter("_times > 1").checkpoint()
    # Shingles held by the same sets say the same: one of them is enough.
    keys = held.groupBy("_times", "_who").agg(F.min("key").alias("key")).select("key")
    return held.join(keys, "key").select("key", "_set", "_n", "_times")


def _near_leaders(shared: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``pivot, _set``: the leaders of each shingle with its other sets, where the counts allow them to be close."""
    part = (1 - least) / (1 + least)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["_n"].to_numpy() + batch["_pivot_n"].to_numpy()
            pairs = zip(batch["_counts"].to_pylist(), batch["_pivot_counts"].to_pylist())
            apart = np.array([_Counts([*pair]).apart(0, np.array([1]))[0] for pair in pairs])
            yield batch.select(["pivot", "_set"]).filter(pa.array(apart <= part * sizes))

    drawn = [F.min(F.struct(F.xxhash64("_set", F.lit(i)).alias("draw"), "_set", "_n")) for i in range(LEADERS)]
    leaders = shared.groupBy("key").agg(F.array(*drawn).alias("_leaders"))
    met = shared.join(leaders, "key").select("_set", "_n", F.explode("_leaders").alias("_leader"))
    alike = F.least("_n", "_leader._n") >= least * F.greatest("_n", "_leader._n") - 1e-6
    met = met.filter(alike & (F.col("_set") != F.col("_leader._set")))
    met = met.select(F.least("_set", "_leader._set").alias("pivot"), F.greatest("_set", "_leader._set").alias("_set")).distinct()
    counts = sets.select("_set", "_n", "_counts")
    met = met.join(counts, "_set").join(counts.toDF("pivot", "_pivot_n", "_pivot_counts"), "pivot")
    return met.mapInArrow(close, "pivot BIGINT, _set BIGINT")


def _candidates(shared: DataFrame, sets: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """``pivot, _set``: regions such that any two close sets are in one together, unless ``roots`` connects them."""
    rooted = shared.join(roots, "_set", "left").withColumn("_root", F.coalesce("_root", "_set"))
    open_ = rooted.groupBy("key").agg(F.min("_root").alias("_low"), F.max("_root").alias("_high")).filter("_low <> _high").select("key")
    none = F.lit(0).cast("bigint")
    met = _meet(rooted.join(open_, "key").select("key", "_set", "_root", "_times"), "key", _blocks(F.col("_times")), none, F.lit(False))
    dealt = met.select(F.col("meeting").alias("key"), "_set", "_root").join(sets.select("_set", "_n", "_counts"), "_set").repartition("key")
    dealt = dealt.sortWithinPartitions("key", F.xxhash64("_set")).select("key", "_set", "_n", "_counts", "_root")
    return dealt.mapInArrow(lambda rows: _regions(rows, least), "pivot BIGINT, _set BIGINT").distinct()


def _linked_to_pivots(regions: DataFrame, whole: DataFrame, least: float) -> DataFrame:
    """``a, b``: the pairs of pivot and set in ``regions`` that are close, by their whole sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for own, other in zip(batch["own"], batch["other"]):
                a, b = np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                close.append(100 * common >= round(100 * least) * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["pivot"], batch["_set"]], ["a", "b"]).filter(pa.array(close, pa.bool_()))

    pairs = regions.filter("pivot <> _set").select("pivot", "_set").join(whole.select("_set", F.col("shingles").alias("own")), "_set")
    pairs = pairs.join(whole.select(F.col("_set").alias("pivot"), F.col("shingles").alias("other")), "pivot")
    return pairs.select("pivot", "_set", "own", "other").mapInArrow(compare, "a BIGINT, b BIGINT")


def _links(keyed: DataFrame, sets: DataFrame, words: int, least: float) -> DataFrame:
    """``a, b``: pairs of close sets that connect all sets connected by close pairs."""
    spark = keyed.sparkSession

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(batch["text"], words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["region"], batch["_set"], found], ["region", "_set", "shingles"])

    def join_region(table: pa.Table) -> pa.Table:
        ids = table["_set"].to_pylist()
        links = list(close_links([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], least))
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    def read_whole(wanted: DataFrame) -> DataFrame:
        wanted = _few(wanted.join(sets.select("_set", "_text_key"), "_set"))
        texts = keyed.select("_text_key", "text").join(wanted, "_text_key").dropDuplicates(["_text_key"]).select("region", "_set", "text")
        return texts.mapInArrow(whole_sets, "region BIGINT, _set BIGINT, shingles BINARY")

    def join_all(whole: DataFrame) -> DataFrame:
        return whole.groupBy("region").applyInArrow(join_region, "a BIGINT, b BIGINT")

    def stored_sets(wanted: DataFrame) -> DataFrame:
        path = work_path(spark, "whole-sets")
        read_whole(wanted.select(F.lit(0).cast("bigint").alias("region"), "_set")).select("_set", "shingles").write.parquet(path)
        return spark.read.parquet(path)

    shared = _shared(sets).checkpoint()
    near = _near_leaders(shared, sets, least).checkpoint()
    led = stored_sets(near.select(F.explode(F.array("pivot", "_set")).alias("_set")).distinct())
    to_leaders = _linked_to_pivots(near, led, least).checkpoint()
    regions = _candidates(shared, sets, connected_components(to_leaders).toDF("_set", "_root"), least).checkpoint()
    # Regions that share documents are joined as one while they are small, so that each whole set travels once.
    merged = connected_components(regions.toDF("a", "b")).toDF("_set", "region").join(sets.select("_set", "_n"), "_set")
    blocks = merged.groupBy("region").agg(_blocks(F.count("*"), F.sum("_n")).alias("_blocks"))
    merged = merged.join(blocks, "region").checkpoint()
    links = join_all(read_whole(merged.filter("_blocks = 1").select("_set", "region")))
    large = merged.filter("_blocks > 1").select("_set", "region", "_n")
    links = links.union(to_leaders)
    if large.isEmpty():
        return links

    whole = stored_sets(large)
    regions = regions.join(large.select("_set", "_n"), "_set")
    to_pivots = _linked_to_pivots(regions, whole, least).checkpoint()
    roots = connected_components(to_pivots.union(to_leaders))
    regions = regions.join(roots.toDF("_set", "_root"), "_set", "left").join(roots.toDF("pivot", "_pivot_root"), "pivot", "left")
    known = F.coalesce(F.col("_root") == F.col("_pivot_root"), F.col("_set") == F.col("pivot"))
    regions = regions.select("pivot", "_set", "_n", known.alias("_known"))
    new, old = (_blocks(F.count_if(c), F.coalesce(F.sum(F.when(c, F.col("_n"))), F.lit(0))) for c in (~F.col("_known"), F.col("_known")))
    sizes = regions.groupBy("pivot").agg(new.alias("_new"), old.alias("_old")).filter("_new > 0")
    met = _meet(regions.join(sizes, "pivot"), "pivot", F.col("_new"), F.col("_old"), F.col("_known"))
    rest = met.select(F.col("meeting").alias("region"), "_set").join(whole, "_set").select("region", "_set", "shingles")
    return links.union(to_pivots).union(join_all(rest))


def _groups(docs: DataFrame, words: int, least: float) -> tuple[DataFrame, DataFrame]:
    """What was found per row (``doc_id, _text_key, _n, component``), and each component's smallest id."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_path(spark, "shingles")
    keyed = _keyed(docs.select("doc_id", "text"))
    _sketch(keyed, words, least).drop("text").write.parquet(path)
    stored = spark.read.parquet(path)

    sets = stored.filter("_set is not null").select("_set", "_text_key", "_n", "_counts", "_prefix").dropDuplicates(["_set"])
    roots = connected_components(_links(keyed, sets, words, least)).select(F.col("node").alias("_node"), "root")
    found = stored.select("doc_id", "_text_key", "_n", "_set").join(roots, F.col("_set") == F.col("_node"), "left")
    found = found.select("doc_id", "_text_key", "_n", F.coalesce("root", "_set").alias("component"))
    return found, found.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))


def near_copies(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """All rows of ``docs`` with ``n_shingles``, ``component_id`` and ``component``, from whole texts in ``text``.

    Two documents link when their sets of ``words``-word shingles (A-Z in lower
    case) share at least ``least`` of their union. ``component_id`` is the smallest
    ``doc_id`` reachable by links, ``component`` a key that is the same for them
    and no others. Texts without words link with nothing: they have 0 shingles,
    their own id and no key. Equal sets are compared once, however many rows
    hold them. Columns of the three names are replaced.
    """
    found, lowest = _groups(docs, words, least)
    labels = found.select("_text_key", F.col("_n").alias("n_shingles"), "component").distinct().join(lowest, "component", "left")
    joined = _keyed(docs.drop("n_shingles", "component_id", "component")).join(labels, "_text_key").drop("_text_key")
    return joined.withColumn("component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """One row of every group of linked documents, that with the smallest id; rows without words all stay."""
    found, _ = _groups(docs, words, least)
    # Missing ids come last, so a group without any id keeps a row too.
    row = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_text_key")
    grouped = found.filter("component is not null")
    kept = grouped.groupBy("component").agg(F.min(row).alias("_kept")).select("component", "_kept.doc_id", "_kept._text_key")
    rows = grouped.groupBy("component", "doc_id", "_text_key").agg(F.count("*").alias("_rows"))
    kept = kept.toDF("_kept_in", "_kept_id", "_kept_key")
    is_kept = (F.col("component") == F.col("_kept_in")) & F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_key"))
    # Most rows stay as they are: only those to drop, and rows that are repeated, are looked up.
    odd = rows.join(kept, is_kept, "left").filter("_kept_in is null or _rows > 1")
    odd = _few(odd.select(F.col("doc_id").alias("_odd_id"), F.col("_text_key").alias("_odd_key"), F.col("_kept_in").isNotNull().alias("_repeated")))
    same = (F.col("_text_key") == F.col("_odd_key")) & F.col("doc_id").eqNullSafe(F.col("_odd_id"))
    keyed = _keyed(docs)
    once = keyed.join(odd.filter("_repeated"), same, "left_semi").dropDuplicates(["_text_key", "doc_id"])
    return keyed.join(odd, same, "left_anti").union(once).select(docs.columns)
