"""Reading corpus tables, cutting lineage, and broadcasting only what was measured to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import checkpoint_root

BROADCAST_ROWS = 100_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table stored as ``<root>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def settle(frame: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so later steps never recompute them."""
    checkpoint_root(frame.sparkSession)  # registers a folder where the session names none
    return frame.checkpoint()


def hint_small(settled: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A settled frame with a broadcast hint if it has at most ``limit`` rows, else unchanged."""
    return F.broadcast(settled) if settled.limit(limit + 1).count() <= limit else settled


def one_of_each_group(docs: DataFrame, rows: DataFrame, key: str, text: str) -> DataFrame:
    """One document of each group, and all that are in no group, with all their columns unchanged.

    ``rows`` is settled and has one row per document of each group of two or more: ``key``,
    ``digest`` (see ``text_digest``), ``group`` and ``chosen_key``. Of a group's rows, the one with the chosen key stays. Where
    several have it, one of those with the smallest digest does. Documents that share a key but
    not a group are told apart by their digest.
    """
    chosen = F.col("key").eqNullSafe(F.col("chosen_key"))
    tied = settle(rows.where(chosen).groupBy("group", "key")
                  .agg(F.count("*").alias("held"), F.min("digest").alias("digest"))
                  .where("held > 1"))
    ties = tied.select(F.col("group").alias("tied_group"), F.col("key").alias("tied_key"))
    in_tie = (F.col("group").eqNullSafe(F.col("tied_group"))
              & F.col("key").eqNullSafe(F.col("tied_key")))
    dropped = settle(rows.where(~chosen).unionByName(
        rows.where(chosen).join(hint_small(ties), in_tie, "left_semi"))
        .select(F.col("key").alias("other_key"), F.col("digest").alias("other_digest")).distinct())
    same = (docs[key].eqNullSafe(F.col("other_key"))
            & (text_digest(docs[text]) == F.col("other_digest")))
    kept = docs.join(hint_small(dropped), same, "left_anti")
    if tied.isEmpty():
        return kept
    one = hint_small(tied.select(F.col("key").alias("other_key"),
                                 F.col("digest").alias("other_digest")))
    again = (docs.join(one, same, "left_semi")
             .select(F.struct("*").alias("document"), docs[key].alias("key"),
                     text_digest(docs[text]).alias("digest"))
             .dropDuplicates(["key", "digest"]).select("document.*"))
    return kept.unionByName(again)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in lowercase hex; a null counts as an empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)
