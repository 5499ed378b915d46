"""Streaming latest-price state and running one-minute candles from the tick topic.

Both are update-mode aggregations with checkpointed state and no watermark, so late ticks
still update them. Each micro-batch's changed rows go to a changelog; the current state is
the last change of each key. The aggregates order by arrival (or trade time, then arrival)
rather than by micro-batch, so the final state is the same whatever the batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.time import bucket_of_ms, floor_seconds
from candlewick.operators.latest import arrival_key, counting
from candlewick.session import fresh_dir
from candlewick.sources.store import table_path
from candlewick.sources.topic import decode_ticks, read_landed_topic
from candlewick.streaming.common import changelog_sink, final_state, read_changelog, run

QUOTE_STATE_SCHEMA = "symbol STRING, price DOUBLE, event_time BIGINT"
CANDLE_STATE_SCHEMA = ("symbol STRING, time BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, "
                       "close DOUBLE")


def latest_state(records: DataFrame) -> DataFrame:
    """Per symbol, the last-arrived counting tick's price and trade time."""
    last = F.max_by(F.struct("price", "event_time"), arrival_key())
    return (counting(decode_ticks(records)).groupBy("symbol").agg(last.alias("t"))
            .select("symbol", "t.price", "t.event_time"))


def live_candle_state(records: DataFrame, sec: int = 60, watermark: str | None = None) -> DataFrame:
    """Running candles per symbol and bucket: first and last non-null price by trade time then
    arrival, highest and lowest price. With ``watermark`` the state of old buckets is dropped
    (and so are ticks later than it); without one every tick counts."""
    ticks = counting(decode_ticks(records))
    key = F.when(F.col("price").isNotNull(),
                 F.struct("event_time", "arrived_at", "partition", "offset"))
    ticks = ticks.withColumn("time", bucket_of_ms(F.col("event_time"), sec)).withColumn("k", key)
    group = [F.col("symbol"), F.col("time")]
    if watermark is not None:
        ticks = ticks.withWatermark("timestamp", watermark)
        group.append(F.window("timestamp", f"{sec} seconds"))
    return (ticks.groupBy(*group)
            .agg(F.min_by("price", "k").alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", "k").alias("close"))
            .select("symbol", "time", "open", "high", "low", "close"))


def start_latest(records: DataFrame, changes: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    return changelog_sink(latest_state(records), changes, checkpoint, "latest_quotes", available_now,
                          QUOTE_STATE_SCHEMA, ["symbol"])


def start_live_candles(records: DataFrame, changes: str, checkpoint: str,
                       available_now: bool = False, watermark: str | None = None) -> StreamingQuery:
    """Start the running candles; see ``live_candle_state`` for what ``watermark`` does."""
    return changelog_sink(live_candle_state(records, watermark=watermark), changes, checkpoint,
                          "live_candles", available_now, CANDLE_STATE_SCHEMA, ["symbol", "time"])


def current_quotes(spark: SparkSession, changes: str) -> DataFrame:
    state = final_state(read_changelog(spark, changes, QUOTE_STATE_SCHEMA), ["symbol"],
                        ["price", "event_time"])
    return state.select("symbol", floor_seconds(F.col("event_time")).alias("time"),
                        F.col("price").alias("close"))


def current_candles(spark: SparkSession, changes: str) -> DataFrame:
    return final_state(read_changelog(spark, changes, CANDLE_STATE_SCHEMA), ["symbol", "time"],
                       ["open", "high", "low", "close"])


def stream_latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Run the latest-price stream over the landed topic; return the final state as quotes."""
    out = fresh_dir(spark, "latest-stream")
    records = read_landed_topic(spark, table_path(root, "tick_topic"), streaming=True)
    run(start_latest(records, f"{out}/changes", f"{out}/checkpoint", available_now=True))
    return current_quotes(spark, f"{out}/changes")


def stream_live_candles_1m(spark: SparkSession, root: str) -> DataFrame:
    """Run the running-candle stream over the landed topic; return the final candles."""
    out = fresh_dir(spark, "candle-stream")
    records = read_landed_topic(spark, table_path(root, "tick_topic"), streaming=True)
    run(start_live_candles(records, f"{out}/changes", f"{out}/checkpoint", available_now=True))
    return current_candles(spark, f"{out}/changes")
