"""Latest tick per symbol from the tick topic: the live price cache behind quotes and overlays.

"Latest" means last to arrive (append time, then partition, then offset), not greatest event
time, so a late trade that arrives last wins. One partial aggregate per symbol: a hot symbol
is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import nan_to_null
from candlewick.functions.time import floor_seconds


def counting(ticks: DataFrame) -> DataFrame:
    """Decoded ticks that may update the cache: non-empty symbol and a trade time."""
    return ticks.where(F.col("symbol").isNotNull() & (F.col("symbol") != "")
                       & F.col("event_time").isNotNull())


def arrival_key():
    return F.struct("arrived_at", "partition", "offset")


def latest_ticks(decoded: DataFrame) -> DataFrame:
    """One row per symbol: price, event_time, partition and offset of its last-arrived tick."""
    last = F.max_by(F.struct("price", "event_time", "partition", "offset"), arrival_key())
    return (counting(decoded).groupBy("symbol").agg(last.alias("t"))
            .select("symbol", "t.price", "t.event_time", "t.partition", "t.offset"))


def quotes(latest: DataFrame) -> DataFrame:
    """Quote per symbol: trade time in epoch seconds and the price as close."""
    return latest.select("symbol", floor_seconds(F.col("event_time")).alias("time"),
                         F.col("price").alias("close"))


def lateness(decoded: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Per symbol: counting records, those that arrived more than ``late_after_ms`` after their
    trade time, and the largest such lag in ms. Late ticks still update the live cache and
    bronze, so this tells how far behind the candles built from them can be revised."""
    lag = F.unix_millis("arrived_at") - F.col("event_time")
    return (counting(decoded).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(lag > F.lit(late_after_ms), F.lit(1))).alias("late_records"),
                 F.max(lag).alias("max_lag_ms")))


def price_when_asked(requests: DataFrame, decoded: DataFrame, block: str = "hour") -> DataFrame:
    """For every request, its symbol's last tick that had arrived when the request came in.

    Ticks and requests are walked together in order of arrival, split by symbol and ``block`` of
    time so that a busy symbol spreads over many tasks. A small second pass over the blocks carries
    the last tick of earlier blocks forward. Returns request_id, symbol, price (0 when there is no
    such tick or it has no price), tick_time and arrived_at.
    """
    ticks = counting(decoded).select(
        F.lit(None).cast("bigint").alias("request_id"), "symbol", F.col("arrived_at").alias("at"),
        F.struct("arrived_at", "partition", "offset", "price", "event_time").alias("tick"))
    asked = requests.select("request_id", "symbol", F.col("received_at").alias("at"),
                            F.lit(None).cast(ticks.schema["tick"].dataType).alias("tick"))
    events = ticks.unionByName(asked).withColumn("block", F.date_trunc(block, "at"))
    order = [F.col("at"), F.col("tick").isNull(), F.col("tick.partition"), F.col("tick.offset")]
    so_far = Window.partitionBy("symbol", "block").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = (events.withColumn("seen", F.last("tick", ignorenulls=True).over(so_far))
              .where(F.col("request_id").isNotNull())
              .select("request_id", "symbol", "block", "seen"))
    before = Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("symbol", "block").agg(F.max("tick").alias("last"))
               .select("symbol", "block", F.last("last", ignorenulls=True).over(before)
                       .alias("earlier")))
    held = F.coalesce("seen", "earlier")
    return within.join(carried, ["symbol", "block"]).select(
        "request_id", "symbol", F.coalesce(nan_to_null(held["price"]), F.lit(0.0)).alias("price"),
        held["event_time"].alias("tick_time"), held["arrived_at"].alias("arrived_at"))
