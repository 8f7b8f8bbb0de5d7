"""Token counts kept in a cache keyed by content and tokenizer version.

Counting tokens is the costly part of planning a training run and most of a
corpus was counted before. Each text gets a digest of its normalised content;
counts stored under that digest and the tokenizer's own digest are joined back,
only distinct texts without one are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.pieces import ID_TYPE, TEXTS_AT_ONCE, encoder

CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT, version STRING"


def tokenizer_version(tokenizer_file: str) -> str:
    """A digest of the tokenizer file: an edited vocabulary starts a new set of counts."""
    with open(tokenizer_file, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()[:32]


def squeeze_blanks(text: Column) -> Column:
    """Runs of blanks and line breaks as one blank, for tokenizers that drop white space."""
    return F.trim(F.regexp_replace(text, r"[ \t\n\r]+", " "))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    normalise=squeeze_blanks,
    text_col: str = "text",
) -> DataFrame:
    """All rows of ``docs`` with ``n_tokens`` (BIGINT), counting only texts the cache lacks.

    ``normalise`` maps a text column to one with the same token count; pass the
    identity for a tokenizer that keeps white space. A missing text counts as
    empty, with 0 tokens. Equal texts are encoded once, whatever their number.
    An existing ``n_tokens`` column is replaced. The cache in ``cache_dir`` is a
    Parquet table partitioned by tokenizer version and made if absent; counts
    appended twice by jobs that ran at once do no harm.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_file)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir + "/version=none")

    def cached() -> DataFrame:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).filter(F.col("version") == version)
        return table.groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))

    content = normalise(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.drop("n_tokens").withColumn("_digest", F.unhex(F.sha2(content, 256)))
    misses = (
        keyed.select("_digest", F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .join(cached(), "_digest", "left_anti")
        .dropDuplicates(["_digest"])
    )

    def encode(batches):
        ids = encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at : at + TEXTS_AT_ONCE]
                counts = [len(x) // ID_TYPE.itemsize for x in ids.encode(list(rows["_text"]))]
                yield pd.DataFrame({"digest": rows["_digest"], "n_tokens": counts})

    new = misses.mapInPandas(encode, "digest BINARY, n_tokens BIGINT")
    new.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(cache_dir)
    return keyed.join(cached(), "_digest", "left").drop("_digest")
