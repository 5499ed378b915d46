"""Tick topic to bronze: decode, keep configured symbols, append Parquet per symbol.

Stateless micro-batches with a checkpoint of source offsets and a file sink that commits each
batch once, so a restart resumes where it stopped, adds nothing when there is no new input
and never writes a record twice. No watermark: late ticks are stored like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.plans import tables
from candlewick.session import fresh_dir
from candlewick.sources.store import read_parquet, table_path
from candlewick.sources.topic import decode_ticks, read_landed_topic
from candlewick.streaming.common import run, with_trigger

BRONZE_COLUMNS = ["partition", "offset", "symbol", "price", "volume", "event_time", "timestamp"]
BRONZE_STREAM_SCHEMA = ("partition INT, offset BIGINT, price DOUBLE, volume DOUBLE, "
                        "event_time BIGINT, timestamp TIMESTAMP, symbol STRING")


def stored_rows(records: DataFrame, configured: DataFrame) -> DataFrame:
    """Decoded records whose symbol equals a configured symbol exactly; nothing else dropped.

    ``configured`` is a static table of symbols; the stream-static semi join keeps the
    filter on the executors. One symbol's records may lie in several partitions of the topic, so
    the append time is stored beside partition and offset; together they order ticks by arrival.
    """
    decoded = decode_ticks(records)
    return decoded.join(configured.select("symbol").distinct(), "symbol", "left_semi") \
                  .select(*BRONZE_COLUMNS, "arrived_at", F.col("offset").alias("seq"))


def start(records: DataFrame, configured: DataFrame, path: str, checkpoint: str,
          available_now: bool = False) -> StreamingQuery:
    """Start the bronze stream: append to ``path`` partitioned by symbol."""
    writer = (stored_rows(records, configured).writeStream.queryName("bronze")
              .format("parquet").outputMode("append").partitionBy("symbol")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start(path)


def read_bronze_output(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, BRONZE_STREAM_SCHEMA, absent_ok=True).select(BRONZE_COLUMNS)


def stream_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Run the bronze stream over the landed topic until drained; return the bronze rows."""
    out = fresh_dir(spark, "bronze-stream")
    records = read_landed_topic(spark, table_path(root, "tick_topic"), streaming=True)
    run(start(records, tables.configured_symbols(spark, root), f"{out}/bronze",
              f"{out}/checkpoint", available_now=True))
    return read_bronze_output(spark, f"{out}/bronze")
