"""Reading the named tables of a store folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schemas import CHAT_REPLY_SCHEMA, CHAT_REQUEST_SCHEMA, GOLD_SCHEMA, WATCHLIST_SCHEMA
from candlewick.sources.messages import read_bar_pages, read_trade_messages
from candlewick.sources.store import read_parquet, stored_ticks, table_path
from candlewick.sources.topic import decode_ticks, read_landed_topic


def ticks(spark: SparkSession, root: str, symbols: Iterable[str] | None = None,
          skip_unreadable: bool = True) -> DataFrame:
    """bronze_ticks and backfill_ticks together as ticks."""
    return stored_ticks(spark, table_path(root, "bronze_ticks"), table_path(root, "backfill_ticks"),
                        symbols, skip_unreadable)


def topic_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records of the landed tick topic."""
    return decode_ticks(read_landed_topic(spark, table_path(root, "tick_topic")))


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "watchlist"), WATCHLIST_SCHEMA)


def configured_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Configured symbols, upper-cased, each once."""
    return watchlist(spark, root).select(F.upper("symbol").alias("symbol")).distinct()


def trade_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_trade_messages(spark, table_path(root, "trade_messages"))


def bar_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_bar_pages(spark, table_path(root, "bar_pages"))


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "daily_stats"), GOLD_SCHEMA)


def chat_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "chat_requests"), CHAT_REQUEST_SCHEMA)


def chat_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "chat_replies"), CHAT_REPLY_SCHEMA)
