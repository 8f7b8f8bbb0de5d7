"""Corpus operators against plain Python on small tables made up for the test, with missing, empty, long and repeated rows."""

from __future__ import annotations

import os
import pickle
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staywise.llm import hash_forest, host_rules, jaccard_join, katz, mixing, packing, sharding, text_quality, token_cache, token_files, words
from staywise.llm.components import connected_components
from staywise.llm.pieces import PieceEncoder

SCHEMA = "doc_id BIGINT, text STRING, source STRING, size STRING, shard STRING"
WORDS = "the a of to sea ship wind, sails. Harbour night\n LIGHT über ñu 12 don't".split(" ")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, n)) for n in rng.integers(1, 80, 60)]
    texts += [None, None, "", " \n\t", "one", "x" * 5000, " ".join(rng.choice(WORDS, 9000)), texts[0], texts[0], texts[1] + " more"]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "no id here", "s1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    rng = np.random.default_rng(1)
    parts = ["a", "B", "'s", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "<|endoftext|>", "é", "é", "Σ", "12", "!", ".", ",", "中", "\r\n"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    encoder = PieceEncoder(tokenizer(name))
    expected = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == expected


def test_token_counts_are_cached(docs, empty, tmp_path):
    name, cache = tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")
    library = PieceEncoder(name).tokenizer
    expected = Counter((r[0], len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in made_up_rows())
    for _ in range(2):
        assert Counter(map(tuple, token_cache.count_tokens(docs, name, cache).select("doc_id", "n_tokens").collect())) == expected
    stored = docs.sparkSession.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()
    assert token_cache.count_tokens(empty, name, cache).count() == 0


def test_token_files_hold_the_corpus_in_order(docs, tmp_path):
    name, path = tokenizer("byte_bpe_50k.json"), str(tmp_path / "ids")
    token_files.write_token_files(docs, name, path)
    got = sorted(map(tuple, token_files.stored_documents(docs.sparkSession, path).collect()), key=lambda r: r[1])
    library, start, expected = PieceEncoder(name).tokenizer, 0, []
    for doc_id, text, *_ in sorted(made_up_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    one = token_files.read_token_files(docs.sparkSession, path).filter("doc_id = 7")
    assert one.count() == 1


def test_packing_places_every_id_once_without_gaps(docs, empty):
    name = tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, name, capacity=256).collect()
    library = PieceEncoder(name).tokenizer
    expected = Counter(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in made_up_rows())
    assert Counter(p["doc_tokens"] for p in pieces if p["start"] == 0) == expected
    assert sum(p["length"] for p in pieces) == sum(n * times for n, times in expected.items())
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]]
        assert ends[-1] == 256 or ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(empty, name).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(docs, empty):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    rows = sharding.shard_by_size(docs, size, shards=3).withColumn("n", size).collect()
    assert len(rows) == len(made_up_rows())
    by = defaultdict(list)
    for r in rows:
        by[r["shard"]].append(r)
    total, largest = sum(r["n"] for r in rows), max(r["n"] for r in rows)
    for shard in by.values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))
        assert abs(sum(r["n"] for r in shard) - total / 3) <= largest
    assert sharding.shard_by_size(empty, size).count() == 0


def test_mix_takes_whole_copies_near_the_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(made_up_rows()) and all(0 <= r["copies"] <= 3 for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1e-6
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert target <= 3 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 2 * max(r["size"] for r in own)
    assert mixing.take_copies(mixing.mix_sources(docs.drop("size"))).count() == sum(r["copies"] for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_mix_comes_near_the_targets_that_follow_from_the_weights(spark):
    """Sources a to d of made-up texts: c has one text of half its words, d can give only three times its size."""
    rng = np.random.default_rng(8)
    sizes = {"a": rng.integers(1, 400, 300), "b": rng.integers(1, 400, 100), "c": [9000, *rng.integers(1, 300, 60)], "d": rng.integers(1, 40, 50)}
    rows = [(i, "w " * int(n), s) for i, (s, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING").repartition(5)).collect()
    total, full = {s: int(sum(own)) for s, own in sizes.items()}, {}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    while True:
        level = (sum(total.values()) - sum(full.values())) / sum(w for s, w in weights.items() if s not in full)
        over = {s: 3.0 * total[s] for s, w in weights.items() if s not in full and level * w > 3 * total[s]}
        if not over:
            break
        full |= over
    for source, weight in weights.items():
        own = [r for r in mixed if r["source"] == source]
        assert own[0]["target"] == pytest.approx(full.get(source, level * weight))
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert "d" in full and all(0 <= r["copies"] <= 3 for r in mixed)


def repeated_words(text: str | None) -> tuple[int, int]:
    words, seen = WORD.findall(text or ""), defaultdict(list)
    for i in range(len(words) - 4):
        seen[tuple(words[i : i + 5])].append(i)
    return len(words), len({j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 5)})


def test_rules_count_repeats_and_judge_hosts(docs, empty):
    measured = host_rules.measure_rules(docs).checkpoint()
    got = Counter((r["doc_id"], r["n_words"], r["n_repeat_words"]) for r in measured.collect())
    assert got == Counter((r[0], *repeated_words(r[1])) for r in made_up_rows())
    judged = host_rules.judge_hosts(measured)
    assert judged.filter("kept and base_failed").count() == 0 and judged.count() == len(made_up_rows())
    assert host_rules.judge_hosts(host_rules.measure_rules(empty)).count() == 0


def test_a_bad_host_takes_its_documents_with_it(spark):
    rows = [(f"h{h}", h == 0 and i < 95) for h in range(20) for i in range(100)]
    judged = host_rules.judge_hosts(spark.createDataFrame(rows, "source STRING, base_failed BOOLEAN"))
    assert {r["source"] for r in judged.filter("not kept and not base_failed").collect()} == {"h0"}


def test_classifier_tells_garbled_text_apart():
    rng = np.random.default_rng(5)
    good = [" ".join(rng.choice(WORDS, 40)) for _ in range(120)]
    bad = [t.replace(" ", "### ") for t in good]
    weights = text_quality.train(good[:80] + bad[:80], [1] * 80 + [0] * 80)
    scorer = text_quality.Scorer(weights)
    assert min(map(scorer.score, good[80:])) > 0.5 > max(map(scorer.score, bad[80:]))
    assert 0 <= scorer.score("") <= 1
    assert text_quality.Scorer(text_quality.train([], [])).score("any") == 0.5


def test_scoring_keeps_no_words_and_does_not_depend_on_chunks(monkeypatch):
    weights = np.random.default_rng(5).normal(0, 3, 1 << 10).astype(np.float32)
    texts = [None, "", " \n", "a", "a a <b> >x<", "É ñu 漢字 𝄞𝄞𝄞 Sea sea", *(f"w{i} x{i * i}" for i in range(500))]  # made up
    expected = []
    for text in texts:
        buckets, counts = text_quality.document_features(text or "", len(weights), {})
        expected.append(1 / (1 + np.exp(-(weights[buckets].astype(float) @ counts) / counts.sum())))
    scorer = text_quality.Scorer(weights)
    size = len(pickle.dumps(scorer))
    assert [scorer.score(t or "") for t in texts] == pytest.approx(expected, abs=1e-6)
    assert len(pickle.dumps(scorer)) == size
    monkeypatch.setattr(words, "CHUNK", 12)
    assert scorer.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-6)


def test_texts_stay_where_they_are_while_hosts_are_judged(spark, docs, tmp_path):
    host_rules.measure_rules(docs).write.parquet(str(tmp_path / "measured"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        judged = host_rules.judge_hosts(spark.read.parquet(str(tmp_path / "measured")))
        plan = judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_encoder_forgets_beyond_its_bound():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(50)]  # made up
    small = PieceEncoder(path, most=30)
    assert small.encode(texts) == PieceEncoder(path).encode(texts)
    assert len(small.memo) <= 30 + 20


def test_similarity_join_equals_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice([f"w{i}" for i in range(500)], 120)) for _ in range(20)]
    for base in range(5):  # chains of edits: ends of a chain may be far apart
        words = texts[base].split()
        for step in range(12):
            words[int(rng.integers(120))] = f"new{step}"
            texts.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(texts)]
    got = dict(jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).select("doc_id", "component_id").collect())
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    low = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            low[i] = min(low[j] for j in sets if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    assert got == low
    assert jaccard_join.near_copies(docs).count() == len(made_up_rows())
    assert jaccard_join.near_copies(empty).count() == jaccard_join.drop_near_copies(empty).count() == 0


def test_large_regions_are_divided_without_losing_links(monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL", 16)
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 60, 50).astype(np.uint64) + np.uint64(g)) for g in range(40) for _ in range(1)]
    sets += [np.unique(np.concatenate([s[:-2], s[-1:]])) for s in sets for _ in range(2)]
    linked = {frozenset(p) for p in jaccard_join.close_links(sets, 0.8)}
    roots = {i: i % 40 if i < 40 else (i - 40) // 2 for i in range(len(sets))}
    assert all(roots[a] == roots[b] for a, b in map(tuple, linked)) and {i for p in linked for i in p} == set(roots)


def lowest_linked(texts: list[str], words: int, percent: int) -> dict[int, int]:
    sets = [{tuple(t.split()[k : k + words]) for k in range(len(t.split()) - words + 1)} for t in texts]
    linked = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    low = list(range(len(sets)))
    while (new := [min(low[j] for j in js) for js in linked]) != low:
        low = new
    return dict(enumerate(low))


def test_large_families_are_joined_in_bounded_meetings(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL", 10)
    largest, meet = [], jaccard_join._meet

    def watched(*args):
        met = meet(*args)
        largest.append(met.groupBy("meeting").count().agg(F.max("count")).first()[0])
        return met

    monkeypatch.setattr(jaccard_join, "_meet", watched)
    rng = np.random.default_rng(12)
    base, texts = [f"w{i}" for i in range(150)], []
    for i in range(150):  # some copies are linked with the base only through others, some with none
        words = list(base)
        for at in rng.choice(150, int(rng.integers(0, 7)), replace=False):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = dict(jaccard_join.near_copies(rows).select("doc_id", "component_id").collect())
    expected = lowest_linked(texts, 5, 80)
    assert got == expected and 1 < len(set(expected.values())) < 100
    assert len(largest) == 2 and max(largest) < 50  # two blocks of about 10 sets each


def test_long_unrelated_texts_with_a_common_passage_are_told_apart(spark):
    rng = np.random.default_rng(13)
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 1 << 40, 8000)) + " " + passage for _ in range(12)]
    docs = jaccard_join._keyed(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"))
    sets = jaccard_join._sketch(docs, 4, 0.85)
    no_roots = spark.createDataFrame([], "_set BIGINT, _root BIGINT")
    assert jaccard_join._candidates(jaccard_join._shared(sets), sets, no_roots, 0.85).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (5, 5)]
    rows = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    for at_once in (0, 1000):
        got = dict(connected_components(rows, at_once).collect())
        assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
    assert connected_components(rows.limit(0)).count() == 0


def test_one_task_connects_like_many(spark):
    edges = np.random.default_rng(6).integers(-500, 500, (450, 2)).tolist()
    rows = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    assert sorted(connected_components(rows).collect()) == sorted(connected_components(rows, 0).collect())


def test_forest_finds_the_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (None, [1.0] * 16)]
    rows += [(4000 + i, vectors[0].tolist()) for i in range(15)]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = defaultdict(list)
    for r in hash_forest.nearest(table, F.col("vec_id") % 100 == 0, block_rows=1500).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert found[0] == list(range(4000, 4010)) and not {5000, 5100, 5200} & set(found)
    usable = {i: np.array(v, float) for i, v in rows if i is not None and i < 5000}
    hits = 0
    for q in range(100, 3000, 100):
        near = sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items() if i != q)[:10]
        hits += len({i for _, i in near} & set(found[q]))
    assert hits >= 0.9 * 290


def test_language_model_chances_sum_to_one(spark, docs, empty, tmp_path):
    model = katz.fit(docs, str(tmp_path / "model"))
    words = sorted({w.lower() if w.isascii() else w for r in made_up_rows() for w in WORD.findall(r[1] or "")})
    context = "the"
    texts = [(i, f"{context} {w}") for i, w in enumerate([*words, "neverseen"])]
    table = spark.createDataFrame([*texts, (-1, context)], "doc_id BIGINT, text STRING")
    grams = katz.token_grams(table, 2)
    probabilities = spark.read.parquet(f"{model.path}/grams/n=2").select(F.col("gram").alias("g2"), "log_p")
    single = spark.read.parquet(f"{model.path}/grams/n=1").select(F.col("gram").alias("g1"), F.col("log_p").alias("lower"))
    backoff = spark.read.parquet(f"{model.path}/contexts/n=2").select(F.col("context").alias("c2"), "log_backoff")
    after = grams.join(grams.filter("doc_id = -1").select(F.col("c2").alias("start")).distinct(), F.col("c2") == F.col("start"), "left")
    after = after.join(probabilities, "g2", "left").join(single, "g1", "left").join(backoff, "c2", "left")
    lower = F.coalesce("lower", F.lit(model.log_unknown))
    chance = F.pow(F.lit(10.0), F.coalesce("log_p", F.coalesce("log_backoff", F.lit(0.0)) + lower))
    the = grams.filter("doc_id = -1").select("g1", "c2").collect()
    context_hash = next(r["c2"] for r in the if r["g1"] != the[0]["g1"] or len(the) == 1)
    total = after.filter(F.col("c2") == context_hash).select("g1", chance.alias("p")).distinct().agg(F.sum("p")).first()[0]
    assert total == pytest.approx(1, abs=1e-9)
    scored = katz.score(docs, model).collect()
    assert len(scored) == len(made_up_rows()) and all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in scored)
    assert katz.score(docs, katz.fit(empty, str(tmp_path / "none"))).count() == len(made_up_rows())


def test_shingles_do_not_depend_on_how_texts_are_cut_into_chunks(monkeypatch):
    texts = [None, "", " \n", "One two\tTHREE four five", "É x", "one two three FOUR five one two three four"]  # made up
    whole = [s.tolist() for s in jaccard_join.shingle_sets(pa.array(texts), 4)]
    monkeypatch.setattr(words, "CHUNK", 12)
    assert [s.tolist() for s in jaccard_join.shingle_sets(pa.array(texts), 4)] == whole
    assert [len(s) for s in whole] == [0, 0, 0, 2, 1, 5]
    assert set(whole[3]) < set(whole[5])


def test_regions_of_a_family_grow_with_its_size(spark):
    rng, rows_per_set = np.random.default_rng(4), []
    for size in (400, 1600):
        texts = []
        for _ in range(size):  # copies of one made-up text with a few words changed
            text = [f"w{i}" for i in range(150)]
            for at in rng.integers(0, 150, rng.integers(1, 5)):
                text[at] = f"x{rng.integers(1 << 40)}"
            texts.append(" ".join(text))
        docs = jaccard_join._keyed(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"))
        sets = jaccard_join._sketch(docs, 4, 0.85)
        no_roots = spark.createDataFrame([], "_set BIGINT, _root BIGINT")
        rows_per_set.append(jaccard_join._candidates(jaccard_join._shared(sets), sets, no_roots, 0.85).count() / size)
    assert rows_per_set[1] < 1.5 * rows_per_set[0], rows_per_set


def test_one_row_of_each_group_of_near_copies_stays(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(3, long), (3, long), (1, long + " more"), (1, long + " more"), (7, "a text of its own"), (7, "a text of its own")]
    rows += [(None, long), (None, "only without an id"), (8, None), (8, None), (9, " "), (10, "another text by itself here")]
    kept = jaccard_join.drop_near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    expected = [(1, long + " more"), (7, "a text of its own"), (None, "only without an id"), (8, None), (8, None), (9, " "), rows[-1]]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))
