"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import (
    collocations,
    divergence,
    hash_forest,
    host_rules,
    jaccard_join,
    katz,
    mixing,
    packing,
    repeats,
    sharding,
    text_quality,
    token_cache,
    token_files,
)
from staywise.session import ensure_checkpoint_dir, work_path

MAX_CONTEXT = 2048


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and whether it is too long for the context.

    Starts from an empty cache; jobs that run again pass ``count_tokens`` a lasting folder.
    """
    docs = _documents(spark, tables).select("doc_id", "text")
    counted = token_cache.count_tokens(
        docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")),
        tokenizer_path("word_bpe_49k.json"),
        work_path(spark, "token-counts"),
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_CONTEXT).alias("over_limit"))


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as ORC files of token ids and report what the files hold per document."""
    path = work_path(spark, "token-ids")
    token_files.write_token_files(_documents(spark, tables), tokenizer_path("byte_bpe_50k.json"), path)
    return token_files.stored_documents(spark, path)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document and its place in a sequence of at most 4,096 tokens."""
    return packing.with_checksum(packing.pack_documents(_documents(spark, tables), tokenizer_path("word_bpe_49k.json")))


def byte_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, with nearly equal bytes in each of 24 shards."""
    docs = _documents(spark, tables).select("doc_id", "text")
    docs = docs.withColumns(
        {
            "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint"),
            "text_crc32": F.crc32(F.coalesce("text", F.lit(""))),
        }
    )
    placed = sharding.shard_by_size(docs, F.col("size"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix_sources(_documents(spark, tables).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts of every document and whether it and its host pass."""
    measured = host_rules.measure_rules(_documents(spark, tables).select("doc_id", "text", "source")).drop("text")
    ensure_checkpoint_dir(spark)
    return host_rules.judge_hosts(measured.checkpoint()).select("doc_id", *host_rules.MEASURES, "kept", "source", "host_rate")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document from the classifier trained on its labelled ones."""
    docs = _documents(spark, tables).select("doc_id", "text")
    weights = text_quality.learn_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = text_quality.score_quality(docs, weights)
    return scored.select("doc_id", (text_quality.fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of every document that shares 85% of its four-word shingles with another."""
    joined = jaccard_join.near_copies(_documents(spark, tables).select("doc_id", "text"), words=4, least=0.85)
    return joined.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return hash_forest.nearest(vectors, F.col("vec_id") % 100 == 0)


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = _documents(spark, tables).select("doc_id", "text")
    held_out = text_quality.fold(F.col("doc_id"), 10) == 0
    model = katz.fit(docs.filter(~held_out), work_path(spark, "language-model"))
    scored = katz.score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("bigint")})
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere too."""
    docs = _documents(spark, tables).select("doc_id", "text")
    cut = repeats.remove_repeats(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, tables))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that mark each source."""
    return divergence.source_divergences(_documents(spark, tables))
