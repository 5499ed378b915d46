"""Removal of lines that many sites share, such as licence notes and menus.

How many distinct sites a line appears on is estimated with one HyperLogLog sketch per line hash.
Sketches merge by aggregation, so a line found everywhere costs no more than any other. Lines whose
estimate lies near the threshold are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import tables

MIN_SITES = 10
SKETCH_BITS = 12
MARGIN = 0.1  # six standard errors of a sketch with 2^12 registers


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash(line: Column) -> Column:
    return F.unhex(F.md5(F.trim(line)))


def shared_lines(docs: DataFrame, text: str = "text", site: str = "source",
                 min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the non-blank lines that stand on at least ``min_sites`` distinct sites."""
    found = (docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                         F.explode(F.array_distinct(_lines(F.col(text)))).alias("line"))
             .where(F.trim("line") != "")
             .select("site", _hash(F.col("line")).alias("line")))
    spread = tables.settle(
        found.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN)))
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    near = tables.hint_small(tables.settle(
        spread.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")))
    counted = (found.join(near, "line", "left_semi").distinct()
               .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return sure.unionByName(counted)


def copied_texts(docs: DataFrame, shared: DataFrame, text: str, site: str) -> DataFrame:
    """Hashes of the texts made of shared lines only that stand as a whole on more than one site."""
    own = F.array_distinct(F.transform(F.filter(_lines(F.col(text)), lambda line: F.trim(line) != ""),
                                       _hash))
    return (docs.select(F.unhex(F.md5(text)).alias("whole"), own.alias("own"),
                        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"))
            .select("whole", "site", F.size("own").alias("size"), F.explode("own").alias("line"))
            .join(shared, F.col("line") == F.col("shared"), "left_semi")
            .groupBy("whole").agg(F.min("site").alias("first"), F.max("site").alias("last"),
                                  F.max("size").alias("size"), F.collect_set("line").alias("lines"))
            .where((F.col("first") != F.col("last")) & (F.size("lines") == F.col("size")))
            .select("whole"))


def without_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Every document's text without the lines that many sites share.

    Lines are compared without spaces at their ends; blank lines stay. A document made of shared
    lines only stays whole if its whole text stands on several sites, as a copied article does.
    Null sites count as one site, and a null text stays null. Returns key, text and n_removed (lines) only; documents
    that repeat a key each keep their own text.
    """
    shared = tables.hint_small(tables.settle(
        shared_lines(docs, text, site, min_sites).withColumnRenamed("line", "shared")))
    copied = tables.hint_small(tables.settle(copied_texts(docs, shared, text, site)))
    held = (docs.select(F.col(key).alias("holder"),
                        F.explode(F.array_distinct(F.transform(_lines(F.col(text)), _hash)))
                        .alias("line"))
            .join(shared, F.col("line") == F.col("shared"), "left_semi")
            .groupBy("holder").agg(F.collect_set("line").alias("drop")))
    cleaned = (docs.select(F.col(key).alias("key"), F.col(text).alias("content"))
               .join(held, F.col("key").eqNullSafe(F.col("holder")), "left")
               .join(copied, F.unhex(F.md5("content")) == F.col("whole"), "left")
               .withColumn("kept", F.filter(_lines(F.col("content")), lambda line:
                                            ~F.array_contains("drop", _hash(line)))))
    changed = F.col("drop").isNotNull() & F.col("content").isNotNull() & F.col("whole").isNull()
    return cleaned.select(
        F.col("key").alias(key),
        F.when(changed, F.array_join("kept", "\n")).otherwise(F.col("content")).alias(text),
        F.when(changed, F.size(_lines(F.col("content"))) - F.size("kept")).otherwise(0)
        .alias("n_removed"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return without_shared_lines(tables.read(spark, root, "documents"))


SHARED_LINES_SQL = """
WITH lines AS (
    SELECT coalesce(source, '') AS site, trim(unnest(string_split(text, chr(10))), ' ') AS line
    FROM documents)
SELECT unhex(md5(line)) AS line FROM lines WHERE line <> ''
GROUP BY line HAVING count(DISTINCT site) >= 10
"""
