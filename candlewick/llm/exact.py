"""Exact deduplication whose groups of copies may hold any share of the rows.

Copies are combined in three steps, each comparing the whole text: within each task before
anything is shuffled, then within salted parts of a digest, then across the salts of a digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import tables

SALTS = 16


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text that occurs more than once: digest, keep_id (largest key), group_size."""
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.pmod(F.xxhash64(key), F.lit(SALTS)).alias("salt"))
    salted = (rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
              .groupBy("digest", "salt", "text")
              .agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size")))
    return (salted.groupBy("digest", "text")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .where("group_size > 1")
            .drop("text"))


def mark_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: the key of the copy that stays, the number of copies, and its digest.

    A null text counts as an empty one. Of equal texts the row with the largest key stays; rows
    repeated with the same key are copies of each other and all count as kept if that key stays.
    Returns key, keep_id, group_size, kept and text_sha256, whatever other columns ``docs`` has.
    """
    groups = tables.settle(duplicate_groups(docs, key, text)).select(
        F.lower(F.hex("digest")).alias("copied_sha256"), "keep_id", "group_size")
    rows = docs.select(F.col(key).alias(key),
                       tables.text_digest(F.col(text)).alias("text_sha256"))
    marked = rows.join(groups, F.col("text_sha256") == F.col("copied_sha256"), "left")
    return marked.select(
        key,
        F.coalesce("keep_id", key).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", key).eqNullSafe(F.col(key)).alias("kept"),
        "text_sha256")


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one copy of each text, all their columns unchanged."""
    rows = tables.settle(mark_duplicates(docs, key, text).where("group_size > 1").select(
        F.col(key).alias("key"), F.col("text_sha256").alias("digest"),
        F.col("text_sha256").alias("group"), F.col("keep_id").alias("chosen_key")))
    return tables.one_of_each_group(docs, rows, key, text)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies of another, and which copy of each text stays."""
    return mark_duplicates(tables.read(spark, root, "documents"))


DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
