"""Streaming ingestion of trade messages: validate, publish, quarantine, per micro-batch.

Each micro-batch is classified once and written to per-batch folders (accepted ticks, topic
records, rejects) that a replay of the same batch replaces, so progress checkpointed in the
query survives restarts with no loss and no duplicates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import trades as TR
from candlewick.session import fresh_dir
from candlewick.sources.messages import read_trade_messages
from candlewick.sources.store import read_parquet, table_path
from candlewick.sources.topic import topic_layout, write_topic
from candlewick.streaming.common import run, with_trigger, write_batch

ACCEPTED_SCHEMA = "msg_id BIGINT, symbol STRING, price DOUBLE, volume DOUBLE, event_time BIGINT"


def start(messages: DataFrame, out: str, checkpoint: str, bootstrap_servers: str | None = None,
          available_now: bool = False) -> StreamingQuery:
    """Start the feed: ``out``/accepted, ``out``/topic (when no broker), ``out``/quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = TR.classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ticks = TR.accepted(classified)
            write_batch(ticks, f"{out}/accepted", batch_id)
            records = TR.topic_records(ticks)
            if bootstrap_servers:
                write_topic(records, bootstrap_servers)
            else:
                write_batch(topic_layout(records), f"{out}/topic", batch_id)
            write_batch(TR.rejected(classified), f"{out}/quarantine", batch_id)
        finally:
            classified.unpersist()

    writer = (messages.writeStream.queryName("trade_feed")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    return with_trigger(writer, available_now).start()


def read_accepted(spark: SparkSession, out: str) -> DataFrame:
    return read_parquet(spark, f"{out}/accepted", ACCEPTED_SCHEMA + ", batch_id BIGINT", absent_ok=True) \
        .drop("batch_id")


def stream_trade_feed(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Run the feed over the landed messages until drained; return all accepted ticks."""
    out = fresh_dir(spark, "trade-stream")
    messages = read_trade_messages(spark, table_path(root, "trade_messages"), streaming=True,
                                   max_files_per_trigger=max_files_per_trigger)
    run(start(messages, out, f"{out}/checkpoint", available_now=True))
    return read_accepted(spark, out)
