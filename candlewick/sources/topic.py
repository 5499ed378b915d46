"""The normalised tick topic: Kafka records in and out, and landed record tables for replay.

A record's value is UTF-8 JSON ``{"symbol", "price", "volume", "event_time"}``; the key is the
symbol, so one symbol's ticks keep their order within a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import TICK_TOPIC
from candlewick.functions.json import enclosed, lone
from candlewick.schemas import TOPIC_RECORD_SCHEMA

# A variant keeps its JSON type, which tells a symbol from a number.
TOPIC_JSON_TYPES = "symbol: variant, price: double, volume: double, event_time: bigint"


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TICK_TOPIC,
               streaming: bool = True, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to the tick topic on Kafka, tolerating lost offsets.

    ``starting_offsets`` applies only to the first start of a checkpointed stream.
    """
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
            .load())


def read_landed_topic(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet, with the Kafka source schema; batch or stream."""
    if not streaming:
        from candlewick.sources.store import read_parquet
        return read_parquet(spark, path, TOPIC_RECORD_SCHEMA)
    from candlewick.sources.store import stream_parquet
    return stream_parquet(spark, path, TOPIC_RECORD_SCHEMA, max_files_per_trigger)


def _finite(number: Column) -> Column:
    """NaN and infinity, which the parser also accepts as quoted words, become null."""
    return F.when(F.abs(number) < float("inf"), number)


def decode_ticks(records: DataFrame) -> DataFrame:
    """Topic records to ticks with a fixed schema; works on batch and streaming frames.

    JSON numbers become doubles; a quoted number, another type, a missing key, NaN or infinity
    gives null. The symbol must be a JSON string. event_time must be a JSON integer. A value that is not
    one JSON object alone gives nulls.
    """
    ticks = F.from_json(enclosed(F.col("value").cast("string")), f"array<struct<{TOPIC_JSON_TYPES}>>",
                        {"allowSingleQuotes": "false"})
    parsed = records.select("partition", "offset", F.col("timestamp").alias("arrived_at"),
                            lone(ticks).alias("t"))
    t = F.col("t")
    symbol = t.getField("symbol")
    row = F.struct(F.when(F.schema_of_variant(symbol) == "STRING",
                          F.try_variant_get(symbol, "$", "string")).alias("symbol"),
                   _finite(t.getField("price")).alias("price"),
                   _finite(t.getField("volume")).alias("volume"),
                   t.getField("event_time").alias("event_time"))
    # A one-row generator keeps filters on the decoded fields above the parse, which then
    # runs once per record.
    return (parsed.select("partition", "offset", "arrived_at", F.inline(F.array(row)))
            .withColumn("timestamp", F.timestamp_millis("event_time")))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks (symbol, price, volume, event_time) to topic records keyed by symbol.

    Null prices and volumes are written as JSON null, not dropped.
    """
    value = F.to_json(F.struct("symbol", "price", "volume", "event_time"),
                      {"ignoreNullFields": "false"})
    return ticks.withColumn("key", F.encode(F.col("symbol"), "UTF-8")) \
                .withColumn("value", F.encode(value, "UTF-8"))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str = TICK_TOPIC,
                linger_ms: int = 10) -> None:
    """Publish records (key, value) to Kafka."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.linger.ms", str(linger_ms))
     .option("topic", topic).save())


# Records landed where no broker runs: the Kafka record fields plus the source message id.
LANDED_RECORD_SCHEMA = "msg_id BIGINT, key BINARY, value BINARY, topic STRING"
LANDED_PARTITIONS = 6


def topic_layout(records: DataFrame, topic: str = TICK_TOPIC,
                 partitions: int = LANDED_PARTITIONS) -> DataFrame:
    """Records in the Kafka record layout, assigned as a broker would: a partition by hash of
    the key (one symbol stays in one partition), ``msg_id`` (rising in order of receipt) as
    offset, and the landing time as append time."""
    cols = [c for c in ("msg_id",) if c in records.columns]
    offset = F.col("msg_id") if "msg_id" in records.columns else F.monotonically_increasing_id()
    return records.select(*cols, "key", "value", F.lit(topic).alias("topic"),
                          F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
                          offset.cast("bigint").alias("offset"),
                          F.current_timestamp().alias("timestamp"),
                          F.lit(0).alias("timestampType"))


def land_topic(records: DataFrame, path: str, topic: str = TICK_TOPIC,
               partitions: int = LANDED_PARTITIONS) -> None:
    """Land records as Parquet in the Kafka record layout, for replay where no broker runs;
    the stream jobs read the result as the topic."""
    topic_layout(records, topic, partitions).write.mode("append").parquet(path)
