"""Exact duplicate removal by content hash, with a byte comparison inside each hash group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Text with A-Z lower-cased and all else unchanged; a null becomes an empty text."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are grouped by a 128-bit hash and, inside a hash group, by their bytes,
    so a hash collision never merges two texts. The row with the largest doc_id
    stays. Rows that repeat a doc_id share its answer; a null doc_id never wins
    against a number, and stays only where its whole group has none. An empty
    table gives an empty result.
    """
    text = normalised(F.col("text"))
    groups = (docs.select("doc_id", text.alias("_text"))
              .groupBy(F.md5("_text").alias("content_hash"), "_text")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
              .select("content_hash", F.sha2("_text", 256).alias("text_sha256"), "group_size", "keep_id")
              .checkpoint())
    rows = docs.select("doc_id", text.alias("_text")).select(
        "doc_id", F.md5("_text").alias("content_hash"), F.sha2("_text", 256).alias("text_sha256"))
    return rows.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One whole row per distinct text, that of the largest doc_id, in the input's columns.

    Of rows that repeat one doc_id and text, one stays.
    """
    text = normalised(F.col("text"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return (docs.select(text.alias("_text"), F.col("doc_id").alias("_id"), row.alias("_row"))
            .groupBy(F.md5("_text").alias("_hash"), "_text")
            .agg(F.max_by("_row", F.coalesce(F.col("_id"), F.lit(-(1 << 63)))).alias("_row"))
            .select("_row.*"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


DUPLICATE_GROUPS_SQL = r"""
WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
           FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)
"""
