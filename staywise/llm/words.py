"""Splitting many whole texts into words at once, without an object for every word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK = 1_000_000  # bytes of text at a time; a longer text is split by itself
GAP = 0xFF  # never part of UTF-8


def letter_table(gaps: bytes, lower: bool = True) -> bytes:
    """A table for ``bytes.translate``: ``gaps`` become ``GAP`` and, with ``lower``, A-Z lower case."""
    table = bytearray(bytes(range(256)).lower() if lower else range(256))
    for b in gaps:
        table[b] = GAP
    return bytes(table)


@dataclass
class Words:
    """Words in order: each one's ``code`` in ``spelt`` (distinct, UTF-8), the row its ``text`` is in, and where it starts and ends."""

    spelt: pa.Array
    code: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    joined: np.ndarray


def split_words(texts: pa.Array, table: bytes) -> Iterator[tuple[int, int, Words]]:
    """The words of a few texts at a time, with the first of these texts and the one after the last.

    Words are what lies between bytes that ``table`` turns into ``GAP``, which a line
    feed must be among. ``joined`` holds the texts as they were, with a line feed after each.
    """
    spelt = texts.cast(pa.binary()).to_pylist()
    first, size = 0, 0
    for i, text in enumerate(spelt, 1):
        size += len(text) + 1
        if size <= CHUNK and i < len(spelt):
            continue
        joined = b"\n".join(spelt[first:i]) + b"\n"
        letters = np.frombuffer(joined.translate(table), np.uint8)
        inside = letters != GAP
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        start, end = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])]).dictionary_encode()
        ends = np.cumsum([len(t) + 1 for t in spelt[first:i]])
        yield first, i, Words(
            found.dictionary, found.indices.to_numpy(), first + np.searchsorted(ends, start, side="right"), start, end, np.frombuffer(joined, np.uint8)
        )
        first, size = i, 0
