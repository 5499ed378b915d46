"""Shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's rank as a fraction of its
source's size says where in the whole order it belongs, which interleaves the sources in
proportion. The order is then cut into shards of equal row counts.

Ranks are counted in buckets: each row's place is its place in a small bucket plus the rows in the
buckets before it, so no task ever orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import tables

BUCKETS = 4096
SEED = 20_240_601


def _places(rows: DataFrame, group: list[str], bucket: Column, order: list[str],
            place: str) -> DataFrame:
    """Adds ``place`` (from 1) within ``group`` by ``bucket``, then ``order``, and ``total``."""
    rows = rows.withColumn("bucket", bucket)
    sizes = rows.groupBy(*group, "bucket").agg(F.count("*").alias("held"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = sizes.select(
        *[F.col(name).alias(f"{name}_of") for name in group], F.col("bucket").alias("bucket_of"),
        (F.sum("held").over(whole.orderBy("bucket")) - F.col("held")).alias("before"),
        F.sum("held").over(whole).alias("total"))
    same = F.col("bucket") == F.col("bucket_of")
    for name in group:
        same &= F.col(name).eqNullSafe(F.col(f"{name}_of"))
    within = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order))
    return (rows.withColumn("within", within).join(before, same)
            .withColumn(place, F.col("before") + F.col("within"))
            .drop("bucket", "within", "before", "bucket_of", *[f"{name}_of" for name in group]))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  source: str = "source", seed: int = SEED) -> DataFrame:
    """Shard (from 0) and slot in it (from 0) of every document, with its size and checksum.

    Shard row counts differ by at most one, and so does each source's count in a shard from its
    share, give or take rounding. Size is the text's UTF-8 bytes plus one. A null text has size 1
    and the checksum of an empty text; null sources form one source. Rows that tie in every column
    used are interchangeable. Returns key, size, text_crc32, shard and slot only.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = tables.settle(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("checksum"),
        F.xxhash64(F.lit(seed), key).alias("shuffled")))
    tied = ["shuffled", "key", "size", "checksum"]
    ranked = _places(rows, ["source"], F.shiftrightunsigned("shuffled", 52), tied, "rank")
    # Between 0 and 1, its own for each source, so that sources of a row or two are spread out.
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(999_983)) + 0.5) / 999_983
    ranked = tables.settle(
        ranked.withColumn("fraction", (F.col("rank") - offset) / F.col("total")).drop("total", "rank"))
    placed = _places(ranked, [], F.floor(F.col("fraction") * BUCKETS),
                     ["fraction", "source", *tied], "place")
    shard = F.floor((F.col("place") - 1) * shards / F.col("total"))
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    return (placed.withColumn("shard", shard.cast("int"))
            .select(F.col("key").alias(key), "size", F.col("checksum").alias("text_crc32"), "shard",
                    (F.col("place") - 1 - first).cast("long").alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal row counts and the same mixture of sources."""
    placed = assign_shards(tables.read(spark, root, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
