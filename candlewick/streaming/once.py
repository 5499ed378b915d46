"""The trade feed without messages that the exchange sends again after a reconnect.

A trade is known by its symbol and number. It is remembered for an hour after its last message, and
``lateness`` longer for messages that arrive out of order. Trades are dealt by hash into a fixed number of
slots that are remembered together. So a busy symbol spreads over tasks, and the number of calls in a
micro-batch grows neither with the trades nor with the symbols.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.operators import trades as TR
from candlewick.session import fresh_dir
from candlewick.sources.messages import read_trade_messages
from candlewick.sources.store import read_parquet, table_path
from candlewick.sources.topic import topic_layout, write_topic
from candlewick.streaming.common import run, with_trigger, write_batch

SLOTS = 200
REPEAT_US = 3_600_000_000
LATENESS = "1 hour"
TRADE_SCHEMA = ("msg_id BIGINT, trade_id BIGINT, symbol STRING, price DOUBLE, volume DOUBLE, "
                "event_time BIGINT")
# A message without a trade number has its own number instead, and ``numbered`` is false.
MESSAGE_SCHEMA = ("msg_id BIGINT, number BIGINT, numbered BOOLEAN, symbol STRING, price DOUBLE, "
                  "volume DOUBLE, event_time BIGINT")
MEMORY_SCHEMA = "symbols ARRAY<STRING>, numbers ARRAY<BIGINT>, received_us ARRAY<BIGINT>"


def _without_repeats(key: tuple, batches: Iterator[pd.DataFrame], memory: GroupState) -> Iterator[pd.DataFrame]:
    """The messages of one slot that repeat none before them.

    The memory holds the times at which messages of a trade were received, repeats included. Times that
    the next micro-batch's watermark leaves behind aren't stored.
    """
    if memory.hasTimedOut:
        memory.remove()
        return
    watermark = memory.getCurrentWatermarkMs() * 1000
    seen: dict[tuple[str, int], list[int]] = defaultdict(list)
    if memory.exists:
        for symbol, number, at in zip(*memory.get):
            if at >= watermark - REPEAT_US:
                seen[symbol, number].append(at)
    messages = pd.concat(batches).sort_values("msg_id")
    stays = []
    for symbol, number, numbered, at in zip(*[messages[name].tolist() for name in (
            "symbol", "number", "numbered", "received_us")]):
        if not numbered:
            stays.append(True)
            continue
        times = seen[symbol, number]
        stays.append(all(abs(at - earlier) > REPEAT_US for earlier in reversed(times)))
        times.append(at)
    oldest = max(watermark, int(messages["watermark_ms"].max()) * 1000) - REPEAT_US
    held = [(*trade, at) for trade, times in seen.items() for at in set(times) if at >= oldest]
    if held:
        memory.update(tuple(map(list, zip(*held))))
        last = max(at for _, _, at in held)
        memory.setTimeoutTimestamp(max(last + REPEAT_US, watermark) // 1000 + 1)
    elif memory.exists:
        memory.remove()
    yield messages[stays].drop(columns=["slot", "received_at", "received_us", "watermark_ms"])


def trades_once(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Accepted messages of a stream in order of ``msg_id``, each trade once within an hour.

    A message received more than ``lateness`` before the latest one of earlier micro-batches is dropped.
    """
    number = F.coalesce("trade_id", "msg_id")
    accepted = (TR.classify(messages, "received_at").where(F.col("reason").isNull())
                .withWatermark("received_at", lateness))
    rows = accepted.select(
        F.pmod(F.xxhash64("symbol", number), F.lit(SLOTS)).alias("slot"), "msg_id", "received_at",
        F.unix_micros("received_at").alias("received_us"),
        F.unix_millis(F.col("received_at") - F.lit(lateness).cast("interval")).alias("watermark_ms"),
        number.alias("number"), F.col("trade_id").isNotNull().alias("numbered"), "symbol", "price", "volume",
        "event_time")
    kept = rows.groupBy("slot").applyInPandasWithState(
        _without_repeats, MESSAGE_SCHEMA, MEMORY_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return kept.select("msg_id", F.when(F.col("numbered"), F.col("number")).alias("trade_id"), "symbol",
                       "price", "volume", "event_time")


def start(messages: DataFrame, out: str, checkpoint: str, bootstrap_servers: str | None = None,
          available_now: bool = False, lateness: str = LATENESS) -> StreamingQuery:
    """Start the feed: trades go to ``out``/trades and their ticks to the topic, which is ``out``/topic
    when no broker is named."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        written = write_batch(batch, f"{out}/trades", batch_id)
        records = TR.topic_records(batch.sparkSession.read.schema(TRADE_SCHEMA).parquet(written))
        if bootstrap_servers:
            write_topic(records, bootstrap_servers)
        else:
            write_batch(topic_layout(records), f"{out}/topic", batch_id)

    writer = (trades_once(messages, lateness).writeStream.queryName("trades_once").outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return with_trigger(writer, available_now).start()


def read_trades(spark: SparkSession, out: str) -> DataFrame:
    return read_parquet(spark, f"{out}/trades", f"{TRADE_SCHEMA}, batch_id BIGINT", absent_ok=True).drop("batch_id")


def stream_trades_once(spark: SparkSession, root: str) -> DataFrame:
    """Run the feed over the landed messages to their end; return the trades it published."""
    out = fresh_dir(spark, "once-stream")
    messages = read_trade_messages(spark, table_path(root, "trade_messages"), streaming=True)
    run(start(messages, out, f"{out}/checkpoint", available_now=True))
    return read_trades(spark, out)
