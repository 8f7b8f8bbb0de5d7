"""Repeats, collocations and source differences against plain Python, on small tables made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from staywise.llm import collocations, divergence, repeats

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, kept STRING, removed STRING, term STRING, value STRING"


def rows_of(texts: list, seed: int = 5) -> list[tuple]:
    rng = np.random.default_rng(seed)
    langs, sources = ["en", "fr", "", None], ["a", "b", "é", "", None]
    rows = [(i, t, langs[rng.integers(4)], sources[rng.integers(5)], "x", "x", "x", "x") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, None, None, None, None, None, None, None), (None, texts[1], "en", "a", None, None, None, None)]


def made_up_texts(words: str, count: int, longest: int) -> list:
    rng = np.random.default_rng(4)
    weights = 1 / np.arange(1, len(words.split(" ")) + 1)
    texts = [" ".join(rng.choice(words.split(" "), n, p=weights / weights.sum())) for n in rng.integers(0, longest, count)]
    return [*texts, None, "", " \t\n", "  é", texts[3] * 40]


def table(spark, texts: list | None):
    return spark.createDataFrame(rows_of(texts) if texts else [], SCHEMA).repartition(3)


# Passages that repeat ---------------------------------------------------------------------


def passages() -> list:
    rng = np.random.default_rng(9)
    noise = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    shared, edge = noise(330), noise(200)
    texts = [noise(int(n)) + shared[int(a) :] + noise(40) for n, a in zip(rng.integers(0, 300, 25), rng.integers(0, 140, 25))]
    texts += [edge, noise(7) + edge + "é", edge[:199] + "~" + noise(90), edge[1:] + "!", "ab" * 150, "c" * 205, "d" * 200, noise(900), "é" * 300]
    same_text_twice = noise(260)
    return [*texts, same_text_twice + "-" + same_text_twice, noise(3000), None, "", "short", "short"]


def expected_removals(texts: list, width: int) -> Counter:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    out = Counter()
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        spans = tuple(m.span() for m in re.finditer(b"\1+", bytes(gone)))
        out[(bytes(b for b, g in zip(d, gone) if not g), spans)] += 1
    return out


@pytest.mark.parametrize("hot", [repeats.HOT, 3])
def test_repeated_passages_go_to_the_byte(spark, hot):
    texts = passages()
    cut = repeats.remove_repeats(table(spark, texts), hot=hot)
    found = Counter((bytes(r["kept"]), tuple((s["start"], s["end"]) for s in r["removed"])) for r in cut.collect())
    assert found == expected_removals([r[1] for r in rows_of(texts)], repeats.WIDTH)
    assert set(cut.columns) == set(SCHEMA.replace(" STRING", "").replace(" BIGINT", "").split(", "))


def test_no_rows_have_no_repeats(spark):
    assert repeats.remove_repeats(table(spark, None)).count() == 0


def test_index_reaches_as_far_as_the_longest_match():
    rng = np.random.default_rng(2)
    texts = sorted({bytes(rng.choice([97, 98], n).astype(np.uint8)) for n in rng.integers(1, 60, 30)} | {b"ab" * 40, b"\0" * 30})
    starts, reach = repeats.match_ends(texts)
    suffixes = [(i, t[k:]) for i, t in enumerate(texts) for k in range(len(t))]
    for i, t in enumerate(texts):
        for k in range(len(t)):
            others = list(suffixes)
            others.remove((i, t[k:]))
            longest = max(next((n for n, (a, b) in enumerate(zip(t[k:], s)) if a != b), min(len(t) - k, len(s))) for _, s in others)
            assert reach[starts[i] + k] - starts[i] - k == longest


# Phrases ------------------------------------------------------------------------------------


def expected_collocations(rows: list[tuple], least: int, top: int) -> set:
    times, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            times[lang].update(tuple(found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    out = set()
    for lang, f in times.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in common.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        best = []
        for p, a in common.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, le, r, words[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(best)[:top], 1)}
    return out


@pytest.mark.parametrize("most_phrases", [collocations.MOST_PHRASES, 40])
def test_collocations_are_those_of_a_full_count(spark, monkeypatch, most_phrases):
    monkeypatch.setattr(collocations, "MOST_PHRASES", most_phrases)
    texts = made_up_texts("the of sea ship, Wind . harbour ñu night x\ty don't to\r light", 80, 60)
    found = {tuple(r) for r in collocations.collocations(table(spark, texts), least=4, top=60).collect()}
    expected = expected_collocations(rows_of(texts), 4, 60)
    assert len(expected) > 100 and found == expected


def test_a_frequent_phrase_is_spelt_once_however_many_tasks_hold_it(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(collocations, "work_path", lambda spark, name: str(tmp_path / name))
    texts = [("en", f"the old ship number {i}") for i in range(40)]  # made up: the first four words are in every text
    counted = collocations.phrase_counts(spark.createDataFrame(texts, "lang STRING, text STRING").repartition(8), least=3)
    phrases = {r["phrase"]: r["times"] for r in counted.collect()}
    words = "the old ship number".split()
    assert phrases == {"": 200} | {" ".join(words[i:j]): 40 for i in range(4) for j in range(i + 1, 5)}
    assert spark.read.parquet(str(tmp_path / "phrases" / "spelt")).filter("phrase <> ''").count() == 10


def test_rare_phrases_and_no_rows_give_no_collocations(spark):
    assert collocations.collocations(table(spark, None)).count() == 0
    assert collocations.collocations(table(spark, ["one two", None])).count() == 0


# Sources --------------------------------------------------------------------------------------


def expected_divergences(rows: list[tuple], least: int, top: int) -> set:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        documents[lang or ""].update(set(found))
        counts[(lang or "", source or "")].update(found)
    out = set()
    for lang, of in documents.items():
        terms = [t for t, n in of.items() if n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in terms) + 5 * len(terms)) for t in terms}
        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in terms), o.encode()) for o in groups if o != s]
            marks = [(q[t] - p[s][t], t.encode()) for t in terms if groups[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("most_cells", [divergence.MOST_CELLS, 30])
def test_divergences_are_those_of_a_full_count(spark, monkeypatch, most_cells):
    monkeypatch.setattr(divergence, "MOST_CELLS", most_cells)
    texts = made_up_texts("the OF sea ship, Wind . harbour ñu night x\ty don't to\r light 12 É", 90, 30)
    for least in (3, 10_000):
        found = {tuple(r) for r in divergence.source_divergences(table(spark, texts), least=least, top=5).collect()}
        assert found == expected_divergences(rows_of(texts), least, 5)
    assert divergence.source_divergences(table(spark, None)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    counts, total = np.array([0, 7, 10**13 + 1, 3 * 10**14]), 3 * 10**14 + 10**13 + 8
    assert divergence.shares(counts, total, 4).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 20) for c in counts]
