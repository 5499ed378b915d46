"""Stored candles that stay up to date as new and late ticks arrive.

The store has two tables, both partitioned by UTC day: the bars of traded buckets, and the gap-filled
candles chained from them. New ticks change the bars of their buckets. Only these are worked out from ticks
again; the candles of the symbols concerned follow from stored bars. Days without a changed candle are not
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import SOURCE_STREAM
from candlewick.functions.time import bucket_of_timestamp, interval_seconds
from candlewick.operators import candles as C
from candlewick.plans import tables
from candlewick.session import fresh_dir
from candlewick.sources.store import read_parquet, table_path
from candlewick.sources.topic import read_landed_topic
from candlewick.streaming.bronze import stored_rows

STORE_SCHEMA = ("symbol STRING, time BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                "day DATE")
KEY = ["symbol", "time"]


def _day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(time / 86400).cast("int"))


def _write(rows: DataFrame, path: str) -> None:
    """Replace the days that the rows belong to."""
    (rows.select(C.CANDLE_COLUMNS).withColumn("day", _day(F.col("time"))).repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def _merge(spark: SparkSession, changed: DataFrame, path: str) -> None:
    """Put changed rows in the place of stored ones, rewriting only their days.

    The merged days are written apart first, so the table is never read while it is replaced.
    """
    days = changed.select(_day(F.col("time")).alias("day")).distinct()
    kept = (read_parquet(spark, path, STORE_SCHEMA).join(days, "day", "left_semi")
            .join(changed.select(KEY), KEY, "left_anti"))
    staged = fresh_dir(spark, "merged-days")
    kept.select(C.CANDLE_COLUMNS).unionByName(changed.select(C.CANDLE_COLUMNS)).write.parquet(staged)
    _write(spark.read.parquet(staged), path)


def create_candle_store(spark: SparkSession, ticks: DataFrame, path: str, sec: int) -> None:
    """Fill a new store with the bars and candles of all ticks."""
    _write(C.ohlc(ticks, sec), f"{path}/bars")
    _write(C.expand(C.chain(read_parquet(spark, f"{path}/bars", STORE_SCHEMA)), sec), f"{path}/candles")


def refresh_candle_store(spark: SparkSession, ticks: DataFrame, new: DataFrame, path: str,
                         sec: int) -> DataFrame:
    """Bring the store up to date and return the candles that were added or changed.

    ``ticks`` is every tick, ``new`` those that arrived since the last refresh. A run that was
    interrupted can be repeated with the same ticks; one without new ticks writes nothing.
    """
    bucket = bucket_of_timestamp(F.col("timestamp"), sec)
    touched = new.where(F.col("timestamp").isNotNull()).select("symbol", bucket.alias("time")).distinct()
    first, last = touched.agg(F.min("time"), F.max("time")).first()
    if first is None:
        return spark.createDataFrame([], STORE_SCHEMA).select(C.CANDLE_COLUMNS)
    near = ticks.where((F.col("timestamp") >= F.timestamp_seconds(F.lit(first)))
                       & (F.col("timestamp") < F.timestamp_seconds(F.lit(last + sec))))
    bars = C.ohlc(near.withColumn("time", bucket).join(touched, KEY, "left_semi").drop("time"), sec)
    staged = fresh_dir(spark, "changed-bars")
    bars.write.parquet(staged)
    _merge(spark, spark.read.parquet(staged), f"{path}/bars")
    symbols = touched.select("symbol").distinct()
    chained = C.chain(read_parquet(spark, f"{path}/bars", STORE_SCHEMA).join(symbols, "symbol", "left_semi"))
    stored = read_parquet(spark, f"{path}/candles", STORE_SCHEMA)
    changed_path = fresh_dir(spark, "changed-candles")
    C.expand(chained, sec).join(stored, C.CANDLE_COLUMNS, "left_anti").write.parquet(changed_path)
    changed = spark.read.parquet(changed_path)
    if not changed.isEmpty():
        _merge(spark, changed, f"{path}/candles")
    return changed


def arrived_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The landed topic's ticks of configured symbols, as the bronze stream stores them."""
    rows = stored_rows(read_landed_topic(spark, table_path(root, "tick_topic")),
                       tables.configured_symbols(spark, root))
    return rows.select(F.lit(SOURCE_STREAM).alias("source"), "seq", "symbol", "price", "volume", "event_time",
                       "timestamp", "arrived_at", "partition")


def candle_store_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the 15-minute candles of all stored ticks, then bring them up to date with the topic's."""
    sec, path = interval_seconds("15m"), fresh_dir(spark, "candle-store")
    stored, new = tables.ticks(spark, root, skip_unreadable=False), arrived_ticks(spark, root)
    create_candle_store(spark, stored, path, sec)
    return refresh_candle_store(spark, stored.unionByName(new), new, path, sec)
