"""Market reports over the streamed store and the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.time import interval_seconds
from candlewick.operators import backtest
from candlewick.operators import candles as C
from candlewick.operators import quality as Q
from candlewick.operators import trends as T
from candlewick.operators.market import volume_by_symbol_and_time
from candlewick.plans import history, tables
from candlewick.session import fresh_dir
from candlewick.sources.store import bronze_ticks, table_path

BAND = {"low": 0.05, "mid": 0.5, "high": 0.95}


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """Streamed ticks, each arrival number once."""
    ticks = bronze_ticks(spark, table_path(root, "bronze_ticks"))
    return ticks.dropDuplicates(["symbol", "partition", "seq"])


def _trades(spark: SparkSession, root: str) -> DataFrame:
    """Streamed ticks with a time and a price above 0, each once."""
    return _stored(spark, root).where(F.col("timestamp").isNotNull() & (F.col("price") > 0))


def volume_report(spark: SparkSession, root: str) -> DataFrame:
    """Trading volume by symbol, day and hour with subtotals."""
    return volume_by_symbol_and_time(_trades(spark, root))


def trade_vwap_1h(spark: SparkSession, root: str) -> DataFrame:
    """Every trade beside the volume-weighted price of its symbol over the hour up to it."""
    return T.market_price_beside(_trades(spark, root))


def largest_fall(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's largest fall from an earlier high, without faulty ticks."""
    return T.largest_falls(Q.sound(_stored(spark, root))).select(
        "symbol", "fall", "high_price", "high_at", "low_price", "low_at")


def price_trend_15m(spark: SparkSession, root: str) -> DataFrame:
    """A fast and a slow exponential moving average of each symbol's 15-minute closes."""
    path = fresh_dir(spark, "closes")
    history.candles_15m(spark, root).select("symbol", "time", "close").write.parquet(path)
    return T.moving_averages(spark.read.parquet(path), interval_seconds("15m"), (12, 26))


def price_band_7d(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Usual price range over the last seven days for every day, from stored daily sketches.

    The sketches are written to ``path``, by default a new folder, and answer any other period too.
    """
    path = path or fresh_dir(spark, "price-sketches")
    prices = _stored(spark, root).unionByName(
        tables.ticks(spark, root).where(F.col("source") == "backfill"))
    T.price_sketches(prices).write.parquet(path)
    return T.price_bands(spark.read.parquet(path), 7, BAND)


def breakout_backtest(spark: SparkSession, root: str) -> DataFrame:
    """A breakout rule on every symbol's 15-minute candles, for a short and a long look-back.

    Prices that aren't above 0 and spikes of the streamed store would trigger trades and are left out.
    """
    faulty = F.arrays_overlap("reasons", F.array(F.lit("not_positive"), F.lit("spike")))
    streamed = Q.judged(_stored(spark, root)).where(~faulty).drop("reasons")
    fetched = tables.ticks(spark, root).where(
        (F.col("source") == "backfill") & (F.col("price").isNull() | (F.col("price") > 0)))
    candles = C.candles(streamed.unionByName(fetched), interval_seconds("15m"))
    return backtest.breakouts(candles, (16, 96))
