"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns they came with; the last adds token ids.  ``run`` stores each
stage's result on shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import bpe, contamination, near_copies, secrets, toxicity
from marquee.llm.storage import saved


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_copies.drop_near_copies(docs, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return contamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secrets.remove_secrets(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encoded(docs, bpe.tokenizer_spec())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("secrets", without_secrets),
    ("token ids", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
