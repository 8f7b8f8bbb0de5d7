"""Packing tokenised documents into fixed-length training sequences with hardly any padding.

Documents arrive one at a time. A document's last part goes into the partly
filled sequence that keeps the fill levels most even: a count is held of the
open sequences at each level, and the place is taken that gives the smallest sum
of squared counts. Even levels mean that whatever length comes next finds a fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.pieces import ID_TYPE, MEMO_PIECES, TEXTS_AT_ONCE, encoder

PIECES = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"
SEQUENCES_PER_TASK = 1 << 40
ROWS_PER_BATCH = 1000


class SequencePacker:
    """Packs pieces of documents into sequences of ``capacity`` ids; holds only open sequences.

    A piece is ``(doc_id, start, doc_tokens, ids)``. Closed sequences come out as
    ``(sequence_id, [pieces])`` from ``add`` and ``finish``.
    """

    def __init__(self, capacity: int, first_id: int = 0, max_open: int = 2048):
        self.capacity, self.next_id, self.max_open = capacity, first_id, max_open
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)
        self.n_open = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple[int, list]]:
        """Place one document. Only one longer than a sequence is cut, into full sequences and a rest."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield self._close([(doc_id, start, len(ids), ids[start : start + self.capacity])])
        if whole < len(ids):
            yield from self._place((doc_id, whole, len(ids), ids[whole:]))

    def _place(self, piece: tuple) -> Iterator[tuple[int, list]]:
        size, levels = len(piece[3]), self.levels
        level = self._best_level(size)
        pieces = self.open[level].pop() if level else []
        levels[level] -= level > 0
        self.n_open -= level > 0
        pieces.append(piece)
        if level + size == self.capacity:
            yield self._close(pieces)
            return
        levels[level + size] += 1
        self.open[level + size].append(pieces)
        self.n_open += 1
        if self.n_open > self.max_open:
            yield from self._settle(last=False)

    def _best_level(self, size: int) -> int:
        """The level to fill up; 0 starts a sequence. Moving one sequence from level a to b changes
        the sum of squares by 2 * (count[b] - count[a] + 1); full sequences do not count."""
        before, after = self.levels[: self.capacity - size + 1], self.levels[size:]
        change = 2 * (after - before + 1)
        change[-1] -= 1
        change[0] = 2 * self.levels[size] + 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def _close(self, pieces: list) -> tuple[int, list]:
        self.next_id += 1
        return self.next_id - 1, pieces

    def _settle(self, last: bool) -> Iterator[tuple[int, list]]:
        """Join the open sequences end to end and cut them into full ones.

        What remains stays open, or at the end is cut into lengths that are powers
        of two, which need no padding.
        """
        pieces = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held]
        left = sum(len(p[3]) for p in pieces)
        self.open.clear()
        self.levels[:] = 0
        self.n_open = 0
        room, current = self._next_length(left, last), []
        for doc_id, start, total, ids in pieces:
            while len(ids):
                taken = ids[:room]
                current.append((doc_id, start, total, taken))
                start, ids, room, left = start + len(taken), ids[len(taken) :], room - len(taken), left - len(taken)
                if not room:
                    yield self._close(current)
                    room, current = self._next_length(left, last), []
        if current:
            level = sum(len(p[3]) for p in current)
            self.levels[level] = self.n_open = 1
            self.open[level].append(current)

    def _next_length(self, left: int, last: bool) -> int:
        return self.capacity if left >= self.capacity or not last else 1 << max(left.bit_length() - 1, 0)

    def finish(self) -> Iterator[tuple[int, list]]:
        """Close all that is open."""
        yield from self._settle(last=True)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, remembered: int = MEMO_PIECES
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``docs`` needs ``doc_id, text``; each document is its ids and ``end_id``, so a
    missing or empty text is one id. Every id lies in exactly one piece. Each
    input partition packs its own documents in one pass, without a shuffle, and
    numbers its sequences from its own range. Sequences are full, except for the
    few that end a partition, whose lengths are powers of two. A worker keeps the
    ids of up to ``remembered`` pieces of text, at some 300 bytes each.
    """

    def pack(batches):
        encode = encoder(tokenizer_file, remembered).encode
        packer = SequencePacker(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        end = np.array([end_id], ID_TYPE).tobytes()
        rows: list[tuple] = []

        def laid(sequences):
            for sequence_id, pieces in sequences:
                offset = 0
                for doc_id, start, total, ids in pieces:
                    rows.append((doc_id, start, len(ids), total, sequence_id, offset, ids.tobytes()))
                    offset += len(ids)

        def full(least):
            while len(rows) >= least:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[:ROWS_PER_BATCH]), types)], names)
                del rows[:ROWS_PER_BATCH]

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                docs = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, ids in zip(docs["doc_id"].to_pylist(), encode(docs["text"].to_pylist())):
                    laid(packer.add(doc_id, np.frombuffer(ids + end, ID_TYPE)))
                    yield from full(ROWS_PER_BATCH)
        laid(packer.finish())
        yield from full(1)

    names = [x.split()[0] for x in PIECES.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers) for the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
