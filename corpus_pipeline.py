"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents the one before it kept and writes Parquet, so a
lost run resumes from the last finished stage and no stage repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import host_rules, jaccard_join, mixing, packing, text_quality
from staywise.llm.queries import tokenizer_path
from staywise.session import work_path

REMEMBERED = 150_000  # pieces of text: few, as the stages before leave a worker less memory than packing alone has


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the trained classifier rejects."""
    weights = text_quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return text_quality.score_quality(docs, weights).filter("predicted = 1").select(docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules or come from a host that mostly does."""
    path = work_path(spark, "rules")
    host_rules.measure_rules(docs).write.parquet(path)
    return host_rules.judge_hosts(spark.read.parquet(path)).filter("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of documents linked by similarity, keep the one with the smallest id."""
    return jaccard_join.drop_near_copies(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.take_copies(mixing.mix_sources(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), remembered=REMEMBERED)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "stage-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
