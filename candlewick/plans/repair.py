"""Repairing the streamed store from landed exchange messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import outages as O
from candlewick.operators import trades as TR
from candlewick.plans import tables
from candlewick.session import fresh_dir
from candlewick.sources.store import bronze_ticks, table_path

# Partition number of repaired ticks. No topic partition has it, so their message numbers, which serve as
# arrival numbers, are never taken for those of streamed ticks.
REPAIRED = -1


def repair_outages(spark: SparkSession, stored: DataFrame, messages: DataFrame, configured: DataFrame,
                   append_path: str) -> DataFrame:
    """Append the landed trades that fall into outages of the store, and return them.

    ``append_path`` is a part of the bronze store. Stored ticks are only read. Once the trades are stored,
    a second run finds none.
    """
    landed = TR.first_of_each_trade(TR.classify(messages)).join(configured, "symbol", "left_semi")
    staged = fresh_dir(spark, "outage-trades")
    O.trades_in(O.outages(stored), landed).write.parquet(staged)
    found = spark.read.parquet(staged)
    if not found.isEmpty():
        (found.select("symbol", "price", "volume", "event_time", "timestamp", F.col("msg_id").alias("seq"),
                      F.lit(REPAIRED).alias("partition"))
         .hint("rebalance", "symbol").write.mode("append").partitionBy("symbol").parquet(append_path))
    return found


def outage_repair(spark: SparkSession, root: str) -> DataFrame:
    """Bring back the landed trades that the streamed store missed while it was silent."""
    stored = bronze_ticks(spark, table_path(root, "bronze_ticks"), skip_unreadable=False)
    return repair_outages(spark, stored, tables.trade_messages(spark, root),
                          tables.configured_symbols(spark, root), fresh_dir(spark, "repaired-bronze"))
