"""A supervised text-quality classifier on subword embeddings.

Every word, pair of neighbouring words and character n-gram of a word has a
learned vector in a hashed table. A document is the mean of its vectors, and a
softmax layer on that mean gives the chance that it is good text. Character
n-grams let the model judge words it has never seen, such as garbled ones.
Vectors and layer are trained together by stochastic gradient descent on a
bounded sample; scoring runs over every document where it lies.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.words import letter_table, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CHAR_NGRAMS = (3, 4)
END = "\n"  # closes every document, so that an empty one has a feature too
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
LETTERS = letter_table(b" \t\n\x0b\x0c\r", lower=False)


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the labelled documents that are learned from, and so the memory and time of training."""

    sample: int = 2000
    buckets: int = 1 << 18
    dimensions: int = 8
    epochs: int = 5
    rate: float = 0.5
    seed: int = 11


def word_features(word: str, buckets: int) -> np.ndarray:
    """Buckets of a word, first, and of its character n-grams, with marks at its ends."""
    marked = f"<{word}>".encode("utf-32-le", "surrogatepass")  # four bytes a character
    grams = [marked[i : i + 4 * n] for n in CHAR_NGRAMS for i in range(0, len(marked) - 4 * n + 1, 4)]
    return np.array([zlib.crc32(g) for g in (marked, *grams)], np.int64) % buckets


def _pair_features(first: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of neighbouring words, from the words' own; a word after itself is one feature, whatever the word."""
    words = first.astype(np.uint64)
    mixed = (words[:-1] * PAIR_FACTOR + words[1:]) * PAIR_FACTOR
    mixed[words[:-1] == words[1:]] = PAIR_FACTOR
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def document_features(text: str, buckets: int, memo: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature buckets of a text and how often each occurs."""
    words = [*WORD.findall(text), END]
    counts = Counter(words)
    for w in counts:
        if w not in memo:
            memo[w] = word_features(w, buckets)
    pairs = _pair_features(np.array([memo[w][0] for w in words]), buckets)
    features = np.concatenate([*(memo[w] for w in counts), pairs])
    times = np.concatenate([np.repeat(list(counts.values()), [len(memo[w]) for w in counts]), np.ones(len(pairs))])
    distinct, at = np.unique(features, return_inverse=True)
    return distinct, np.bincount(at, times)


def train(texts: list[str], labels: list[int], settings: Settings = Settings()) -> np.ndarray:
    """The weight of every feature bucket towards label 1.

    The log-odds of the softmax are linear in the mean vector, so vectors and
    layer fold into one number per bucket. Without texts all weights are 0.
    """
    rng = np.random.default_rng(settings.seed)
    vectors = rng.uniform(-1, 1, (settings.buckets, settings.dimensions)).astype(np.float32) / settings.dimensions
    layer = np.zeros((settings.dimensions, 2), np.float32)
    memo: dict[str, np.ndarray] = {}
    examples = []
    for text, label in zip(texts, labels):
        buckets, counts = document_features(text, settings.buckets, memo)
        examples.append((buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32), int(label)))
    steps, step = settings.epochs * len(examples), 0
    for _ in range(settings.epochs):
        for i in rng.permutation(len(examples)):
            buckets, shares, label = examples[i]
            rate = settings.rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            odds = np.exp((z := mean @ layer) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            to_mean = layer @ error
            layer -= rate * np.outer(mean, error)
            # A long document spreads its step over many vectors; the root keeps steps of all lengths alike.
            vectors[buckets] -= rate * len(buckets) ** 0.5 * shares[:, None] * to_mean
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)


def _gram_tables(n: int) -> tuple[np.ndarray, int]:
    """What each byte at each place adds to the CRC-32 of ``n`` characters, and the CRC-32 of zeros alone."""
    zeros = bytes(4 * n)
    start = zlib.crc32(zeros)
    added = [[zlib.crc32(zeros[:at] + bytes([b]) + zeros[at + 1 :]) ^ start for b in range(256)] for at in range(4 * n)]
    return np.array(added, np.uint32), start


GRAM_TABLES = {n: _gram_tables(n) for n in CHAR_NGRAMS}


class Scorer:
    """Scores texts with trained bucket weights, a chunk of them at a time.

    The distinct words of a chunk are looked up together, and none is kept for the
    next, so a task's memory does not grow with its words.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def word_values(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word the sum of its features' weights, their number, and the bucket of the word itself."""
        marked = [f"<{w.decode()}>" for w in words]
        length = np.fromiter(map(len, marked), np.int64, len(marked))
        spelt = "".join(marked).encode("utf-32-le")
        end = np.cumsum(length)
        own = [zlib.crc32(spelt[4 * a : 4 * b]) for a, b in zip((end - length).tolist(), end.tolist())]
        own = np.array(own, np.int64) % len(self.weights)
        places = np.frombuffer(spelt + bytes(4 * max(CHAR_NGRAMS)), np.uint8).reshape(-1, 4)
        grams = {}
        for n, (added, start) in GRAM_TABLES.items():
            crc = np.full(len(spelt) // 4, start, np.uint32)
            for i in range(4 * n):
                if i % 4 < 3:  # no character needs the fourth byte
                    crc ^= added[i].take(places[i // 4 : i // 4 + len(crc), i % 4])
            grams[n] = crc % len(self.weights)
        total, number = np.zeros(len(words)), np.zeros(len(words), np.int64)
        for size in np.unique(length).tolist():  # words of one length have equally many features
            same = np.flatnonzero(length == size)
            first = (end - length)[same, None]
            features = np.hstack([own[same, None], *(grams[n][first + np.arange(size - n + 1)] for n in CHAR_NGRAMS if size >= n)])
            total[same], number[same] = self.weights[features].sum(axis=1), features.shape[1]
        return total, number, own

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of label 1 for every text; a missing one counts as empty."""
        out = [np.zeros(0)]
        for first, stop, found in split_words(texts.fill_null(""), LETTERS):
            total, number, own = self.word_values([*found.spelt.to_pylist(), END.encode()])
            rows = np.arange(stop - first)
            ends = np.searchsorted(found.text, rows + first, side="right")
            words, text = np.insert(found.code, ends, len(found.spelt)), np.insert(found.text - first, ends, rows)
            pairs = _pair_features(own[words], len(self.weights))[text[1:] == text[:-1]]
            second = text[1:][text[1:] == text[:-1]]
            weight = np.bincount(text, total[words], len(rows)) + np.bincount(second, self.weights[pairs], len(rows))
            features = np.bincount(text, number[words], len(rows)) + np.bincount(second, minlength=len(rows))
            out.append(1 / (1 + np.exp(-np.clip(weight / features, -500, 500))))
        return np.concatenate(out)

    def score(self, text: str) -> float:
        return float(self.scores(pa.array([text]))[0])


def fold(doc_id: Column, folds: int) -> Column:
    """A stable part from 0 of the rows: CRC-32 of the id as text, modulo ``folds``; 0 for a missing id."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds).cast("int")


def learn_quality(docs: DataFrame, labels: DataFrame, held_out: int = 5, settings: Settings = Settings()) -> np.ndarray:
    """Train on ``doc_id, text`` rows that ``labels`` (``doc_id, quality``) marks.

    Rows of fold 0 of ``held_out`` are never learned from. Labels without a
    value are left out; a document labelled twice counts by its mean label. The
    sample is the ``settings.sample`` labelled ids that come first by hash.
    """
    marked = labels.filter(F.col("quality").isNotNull() & (fold(F.col("doc_id"), held_out) != 0))
    marked = marked.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("_label"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).join(F.broadcast(sample), "doc_id")
    # Repeated documents could exceed the bound again, hence the second limit.
    rows = texts.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("_text")).limit(settings.sample).collect()
    return train([r["_text"] for r in rows], [r["_label"] for r in rows], settings)


def score_quality(docs: DataFrame, weights: np.ndarray, min_score: float = 0.3) -> DataFrame:
    """All rows of ``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``min_score`` on).

    Only ``text`` is looked at, whole; a missing text scores as an empty one.
    Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pa.array(scorer.scores(texts))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= min_score).cast("int"))
