"""Prepare a corpus for training: five stages, each written as Parquet and read by the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.llm import bpe, crf, decontaminate, simhash, surrogates
from snapmart.llm.queries import SAMPLE_KEY
from snapmart.session import new_work_dir
from snapmart.sources.feed import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters or whose words have no clear language; those that switch languages stay."""
    return crf.with_known_language(docs, crf.fit(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, base, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return surrogates.masked(docs, SAMPLE_KEY)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the texts: (doc_id, token_ids)."""
    return bpe.encode(docs.select("doc_id", "text"), bpe.read_ranks()).select("doc_id", "token_ids")


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``. The stages' tables lie under spark.checkpoint.dir."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
