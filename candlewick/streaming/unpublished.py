"""Accepted trades whose tick never reached the tick topic.

Messages and topic records are joined as streams. Both sides are kept only as long as a partner can
still come: an hour, and ``lateness`` for those that arrive out of order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import trades as TR
from candlewick.session import fresh_dir
from candlewick.sources.messages import read_trade_messages
from candlewick.sources.store import read_parquet, stream_parquet, table_path
from candlewick.sources.topic import decode_ticks, read_landed_topic
from candlewick.streaming.common import run, with_trigger

NEAR = "INTERVAL 1 HOUR"
LATENESS = "1 hour"
PAYLOAD = ["symbol", "price", "volume", "event_time"]
UNPUBLISHED_SCHEMA = ("msg_id BIGINT, received_at TIMESTAMP, symbol STRING, price DOUBLE, "
                      "volume DOUBLE, event_time BIGINT")
END_SCHEMA = "at TIMESTAMP"
END = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


def unpublished(messages: DataFrame, records: DataFrame, ends: DataFrame,
                lateness: str = LATENESS) -> DataFrame:
    """Accepted messages without an equal topic record within an hour of them.

    ``ends`` is a stream of times that both sides are known to have reached. They match each other.
    """
    accepted = TR.classify(messages, "received_at").where(F.col("reason").isNull())
    trades = (accepted.select("msg_id", "received_at", *PAYLOAD)
              .unionByName(ends.select(F.col("at").alias("received_at")), allowMissingColumns=True)
              .withWatermark("received_at", lateness))
    sent = (decode_ticks(records).select("arrived_at", *[F.col(name).alias(f"sent_{name}") for name in PAYLOAD])
            .unionByName(ends.select(F.col("at").alias("arrived_at")), allowMissingColumns=True)
            .withWatermark("arrived_at", lateness))
    near = F.expr(f"arrived_at BETWEEN received_at - {NEAR} AND received_at + {NEAR}")
    for name in PAYLOAD:
        near = near & F.col(name).eqNullSafe(F.col(f"sent_{name}"))
    return (trades.join(sent, near, "left_outer")
            .where(F.col("arrived_at").isNull())
            .select("msg_id", "received_at", *PAYLOAD))


def start(messages: DataFrame, records: DataFrame, out: str, checkpoint: str,
          available_now: bool = False, lateness: str = LATENESS) -> StreamingQuery:
    """Start the watch, which appends a lost trade to ``out``/lost once no record can match it."""
    spark = messages.sparkSession
    spark.createDataFrame([], END_SCHEMA).write.mode("ignore").parquet(f"{out}/ends")
    ends = stream_parquet(spark, f"{out}/ends", END_SCHEMA)
    writer = (unpublished(messages, records, ends, lateness).writeStream.queryName("unpublished_trades")
              .format("parquet").outputMode("append").option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start(f"{out}/lost")


def close(spark: SparkSession, out: str) -> None:
    """Say that both feeds have ended, so that the next run also settles the messages of the last hour.

    That run settles everything; messages that come after it are ignored.
    """
    spark.createDataFrame([(END,)], END_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/ends")


def read_unpublished(spark: SparkSession, out: str) -> DataFrame:
    return read_parquet(spark, f"{out}/lost", UNPUBLISHED_SCHEMA, absent_ok=True)


def stream_unpublished_trades(spark: SparkSession, root: str) -> DataFrame:
    """Watch the landed messages and topic records to their end; return the trades that were lost."""
    out = fresh_dir(spark, "unpublished-stream")
    messages = read_trade_messages(spark, table_path(root, "trade_messages"), streaming=True)
    records = read_landed_topic(spark, table_path(root, "published_ticks"), streaming=True)
    run(start(messages, records, out, f"{out}/checkpoint", available_now=True))
    close(spark, out)
    run(start(messages, records, out, f"{out}/checkpoint", available_now=True))
    return read_unpublished(spark, out)
