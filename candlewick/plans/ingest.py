"""Ingestion: landed trade messages to tick-topic records, with rejects quarantined."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import trades as TR
from candlewick.plans import tables
from candlewick.schemas import TOPIC_VALUE_SCHEMA
from candlewick.session import fresh_dir
from candlewick.sources.store import read_parquet
from candlewick.sources.topic import LANDED_RECORD_SCHEMA, land_topic, write_topic

REBUILT_SCHEMA = ("msg_id BIGINT, trade_id BIGINT, price DOUBLE, volume DOUBLE, event_time BIGINT, "
                  "timestamp TIMESTAMP, version INT, symbol STRING")


def trades_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Every valid trade message as a tick."""
    return TR.accepted(TR.classify(tables.trade_messages(spark, root)))


def trades_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Every message that cannot become a tick, with its reason."""
    return TR.rejected(TR.classify(tables.trade_messages(spark, root)))


def ticks_to_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Accepted trades serialised as tick-topic records keyed by symbol."""
    return TR.topic_records(trades_normalized(spark, root))


def ingest(spark: SparkSession, messages: DataFrame, quarantine_path: str,
           topic_path: str | None = None, bootstrap_servers: str | None = None) -> None:
    """Validate every message once, publish accepted ticks and quarantine rejects.

    Accepted ticks go to Kafka when ``bootstrap_servers`` is given, else they are landed as
    topic records (with their ``msg_id`` for lineage) under ``topic_path``. Rejects are
    appended with their reason under ``quarantine_path``. Messages landed before are left out, so
    a run can be repeated; only Kafka receives its ticks again. The classified frame is persisted
    so both writes share one parse; lost blocks are recomputed from the messages.
    """
    span = messages.agg(F.min("msg_id"), F.max("msg_id")).first()

    def fresh(rows: DataFrame, path: str) -> DataFrame:
        landed = read_parquet(spark, path, "msg_id BIGINT", absent_ok=True)
        return rows.join(landed.where(F.col("msg_id").between(*span)), "msg_id", "left_anti")

    classified = TR.classify(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = TR.topic_records(TR.accepted(classified))
        if bootstrap_servers:
            write_topic(records, bootstrap_servers)
        elif topic_path:
            land_topic(fresh(records, topic_path), topic_path)
        fresh(TR.rejected(classified), quarantine_path).write.mode("append").parquet(quarantine_path)
    finally:
        classified.unpersist()


def published_ticks(spark: SparkSession, topic_path: str) -> DataFrame:
    """Landed topic records decoded back into ticks with their message ids."""
    records = read_parquet(spark, topic_path, LANDED_RECORD_SCHEMA)
    tick = F.from_json(F.col("value").cast("string"), TOPIC_VALUE_SCHEMA)
    return records.select("msg_id", tick.getField("symbol").alias("symbol"),
                          tick.getField("price").alias("price"),
                          tick.getField("volume").alias("volume"),
                          tick.getField("event_time").alias("event_time"))


def trade_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingestion job over landed messages; returns the published ticks read back."""
    out = fresh_dir(spark, "trade-feed")
    ingest(spark, tables.trade_messages(spark, root), f"{out}/quarantine",
           topic_path=f"{out}/topic")
    return published_ticks(spark, f"{out}/topic")


def rebuild_bronze(spark: SparkSession, messages: DataFrame, configured: DataFrame,
                   path: str) -> DataFrame:
    """Write the bronze store anew from landed messages, each trade of a configured symbol once.

    Every rebuild is a complete version of its own under ``path``, partitioned by symbol, and
    readers take the newest. Nothing is added to an earlier version and the messages are only read.
    """
    trades = TR.first_of_each_trade(TR.classify(messages)).join(configured, "symbol", "left_semi")
    versions = read_parquet(spark, path, REBUILT_SCHEMA, absent_ok=True)
    last = versions.agg(F.max("version")).first()[0]
    version = f"{path}/version={(last or 0) + 1}"
    trades.hint("rebalance", "symbol").write.partitionBy("symbol").parquet(version)
    return rebuilt_bronze(spark, path)


def rebuilt_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a rebuilt bronze store."""
    versions = read_parquet(spark, path, REBUILT_SCHEMA)
    last = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(last)).select(
        "msg_id", "trade_id", "symbol", "price", "volume", "event_time", "timestamp")


def bronze_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the streamed bronze store from the landed exchange messages."""
    return rebuild_bronze(spark, tables.trade_messages(spark, root),
                          tables.configured_symbols(spark, root), fresh_dir(spark, "rebuilt-bronze"))
