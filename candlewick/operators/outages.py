"""Silences in stored ticks, and the landed trades that fall into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import bucket_of_timestamp

HOUR = 3600
OUTAGE_SECONDS = 300


def _hour(time: Column) -> Column:
    return bucket_of_timestamp(time, HOUR)


def outages(ticks: DataFrame, seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Neighbouring stored times of a symbol that lie more than ``seconds`` apart.

    Times are compared within each hour, and then the last of an hour with the first of the next one
    that has any. So no task holds all times of a symbol.
    """
    times = (ticks.where(F.col("timestamp").isNotNull())
             .select("symbol", F.col("timestamp").alias("outage_start")).distinct()
             .withColumn("hour", _hour(F.col("outage_start"))))
    within = times.withColumn("outage_end", F.lead("outage_start").over(
        Window.partitionBy("symbol", "hour").orderBy("outage_start")))
    hours = times.groupBy("symbol", "hour").agg(F.min("outage_start").alias("first"),
                                                F.max("outage_start").alias("outage_start"))
    between = hours.withColumn("outage_end", F.lead("first").over(
        Window.partitionBy("symbol").orderBy("hour")))
    columns = ["symbol", "outage_start", "outage_end"]
    apart = F.unix_micros("outage_end") - F.unix_micros("outage_start")
    return within.select(columns).unionByName(between.select(columns)).where(apart > seconds * 1_000_000)


def trades_in(silences: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades made strictly inside an outage of their symbol, with its two ends.

    Both sides meet by symbol and hour, so a trade is only compared with the outages of its hour.
    """
    hours = F.sequence(_hour(F.col("outage_start")), _hour(F.col("outage_end")), F.lit(HOUR).cast("bigint"))
    binned = silences.select("*", F.explode(hours).alias("hour"))
    inside = (F.col("timestamp") > F.col("outage_start")) & (F.col("timestamp") < F.col("outage_end"))
    return (trades.withColumn("hour", _hour(F.col("timestamp"))).join(binned, ["symbol", "hour"])
            .where(inside)
            .select("msg_id", "trade_id", "symbol", "price", "volume", "event_time", "timestamp",
                    "outage_start", "outage_end"))
