"""The bronze store as one tick table, and importing single-file history into its layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans import tables
from candlewick.schemas import BACKFILL_SCHEMA
from candlewick.session import fresh_dir
from candlewick.sources.store import backfill_ticks, read_parquet, table_path

HISTORY_COLUMNS = ["symbol", "price", "volume", "event_time", "timestamp", "seq"]


def bronze_scan(spark: SparkSession, root: str) -> DataFrame:
    """Streamed and backfilled parts together, tagged with their source."""
    return tables.ticks(spark, root).drop("arrived_at", "partition")


def write_history(ticks: DataFrame, path: str) -> None:
    """Append history rows in the bronze layout, partitioned by symbol, in their own folder
    (the stream's output folder lists only the files its own log committed). The rebalance
    hint lets a hot symbol's rows spread over several writing tasks."""
    (ticks.select(HISTORY_COLUMNS).hint("rebalance", "symbol")
     .write.mode("append").partitionBy("symbol").parquet(path))


NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def _nanosecond_timestamps(spark: SparkSession, source: str) -> bool:
    """Whether the file stores nanosecond timestamps, which Spark cannot read as TIMESTAMP."""
    try:
        spark.read.parquet(source).schema
    except Exception as exc:
        if "TIMESTAMP(NANOS" in str(exc):
            return True
        raise
    return False


def import_history_file(spark: SparkSession, source: str, target: str) -> None:
    """Convert a history file with zone-less timestamps into the bronze layout: timestamps
    read as UTC, event_time derived, seq = -1, nothing dropped.

    Files written with nanosecond timestamps are read as epoch nanoseconds and truncated to
    microseconds; the setting that allows it applies only while this import runs.
    """
    if not _nanosecond_timestamps(spark, source):
        history = backfill_ticks(spark, source).withColumn("seq", F.lit(-1).cast("bigint"))
        write_history(history, target)
        return
    previous = spark.conf.get(NANOS_AS_LONG, "false")
    spark.conf.set(NANOS_AS_LONG, "true")
    try:
        raw = read_parquet(spark, source, "symbol STRING, price DOUBLE, volume DOUBLE, "
                                          "timestamp BIGINT")
        nanos = F.col("timestamp")
        micros = ((nanos - F.pmod(nanos, F.lit(1000))) / F.lit(1000)).cast("bigint")
        ts = F.timestamp_micros(micros)
        history = raw.select(
            "symbol", F.when(F.isnan("price"), None).otherwise(F.col("price")).alias("price"),
            "volume", F.unix_millis(ts).alias("event_time"), ts.alias("timestamp"),
            F.lit(-1).cast("bigint").alias("seq"))
        write_history(history, target)
    finally:
        spark.conf.set(NANOS_AS_LONG, previous)


def import_history(spark: SparkSession, root: str) -> DataFrame:
    """Import the stored history file and return the imported rows, read back."""
    target = fresh_dir(spark, "history")
    import_history_file(spark, table_path(root, "backfill_ticks"), target)
    return read_parquet(spark, target, BACKFILL_SCHEMA).select(HISTORY_COLUMNS)
