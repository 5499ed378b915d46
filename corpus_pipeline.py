"""Turns raw documents into token ids for training: language, copies, near copies, mixture, tokens.

Every stage takes the documents that the one before it kept. Stages but the last return the same
columns as they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, exact, langid, mixture, simhash, tables
from candlewick.session import fresh_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language; fill in missing language labels."""
    model = langid.fit(docs)
    found = docs.select(F.struct("*").alias("document"),
                        langid.detect(spark, model, F.col("text"))["language"].alias("found"))
    kept = found.where(F.col("found") != langid.UNDETERMINED)
    return kept.select(F.col("document").withField(
        "lang", F.coalesce("document.lang", "found")).alias("document")).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicate fingerprints."""
    return simhash.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2 and 1 in turn."""
    return mixture.mix(docs, weights=(5, 2, 1), share=1.5)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as four bytes each."""
    codec = bpe.Codec(spark, bpe.vocabulary_path())
    encoded = docs.select("doc_id", "source", "lang", codec.encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing the documents between stages."""
    docs = tables.read(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
