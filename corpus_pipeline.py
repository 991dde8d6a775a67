"""Prepares the documents table for language-model training, stage by stage.

Poor and toxic documents go first, then copies, near-copies and documents that
hold benchmark passages; what remains is packed into training sequences. Each
stage takes (spark, docs, tables_dir), where docs is what the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import benchmark_leaks, exact_duplicates, near_duplicates, packing, quality
from cadenza.session import scratch_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that are graded as poor or toxic."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_duplicates.drop_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return near_duplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that hold passages of benchmark items."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokens of all documents into training sequences, with their ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS), with_ids=True)


STAGES = [
    ("quality", good_quality),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("benchmark_leaks", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every stage to the documents table; each result is written and read again."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
