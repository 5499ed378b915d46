"""Live-price endpoints over the tick topic: decoded records, latest ticks and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.latest import lateness, latest_ticks as latest_of, quotes
from candlewick.plans import tables


def topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record decoded into tick columns with its trade timestamp."""
    return tables.topic_ticks(spark, root).select(
        "partition", "offset", "symbol", "price", "volume", "event_time", "timestamp")


def latest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The live price cache: last-arrived tick per symbol."""
    return latest_of(tables.topic_ticks(spark, root))


def realtime_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote endpoint for all symbols."""
    return quotes(latest_of(tables.topic_ticks(spark, root)))


def symbol_realtime_quote(spark: SparkSession, root: str, symbol: str = "QVXUSDT") -> DataFrame:
    """Quote endpoint for one symbol; no row when it was never seen."""
    decoded = tables.topic_ticks(spark, root).where(F.col("symbol") == F.lit(symbol))
    return quotes(latest_of(decoded)).select("time", "close")


def topic_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Late-data monitor of the tick topic: per symbol, records, late records and largest lag."""
    return lateness(tables.topic_ticks(spark, root))
