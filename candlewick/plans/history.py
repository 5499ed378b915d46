"""History endpoint: candles over the whole store, with the live tick folded in.

Stored ticks are bronze plus backfilled history. The live tick of each symbol is its
last-arrived record on the tick topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.time import instant, interval_seconds
from candlewick.operators import candles as C
from candlewick.operators.latest import latest_ticks
from candlewick.operators.market import market_summary, return_correlation, returns
from candlewick.plans import tables
from candlewick.session import checkpoint_root
from candlewick.sources.store import bronze_ticks, table_path

# Default range of the time-filtered endpoint: 2026-03-03T06:00Z to 2026-03-05T06:00Z.
RANGE_START, RANGE_END = 1772517600, 1772690400
# End of the market overview's 24 hours: the end of the stored week.
SUMMARY_END = "2026-03-09T00:00:00Z"


def history(spark: SparkSession, root: str, interval: str = "15m", symbol: str | None = None,
            overlay: str = C.OVERLAY_ROLLOVER, sort: bool = False,
            segmented: bool = False) -> DataFrame:
    """Candles of every symbol (or of one, reading only its stored ticks) at ``interval``.

    ``segmented`` chains bars block by block instead of per symbol; the bars are then
    checkpointed once (a reliable checkpoint in the session's checkpoint folder) so the scan
    behind them runs once.
    """
    sec = interval_seconds(interval)
    symbols = [symbol] if symbol is not None else None
    bars = C.ohlc(tables.ticks(spark, root, symbols), sec)
    if segmented:
        checkpoint_root(spark)
        chained = C.chain_segmented(bars.checkpoint(eager=True), sec)
    else:
        chained = C.chain(bars)
    live = None
    if overlay != C.OVERLAY_NONE:
        decoded = tables.topic_ticks(spark, root)
        if symbol is not None:
            decoded = decoded.where(F.col("symbol") == F.lit(symbol))
        live = latest_ticks(decoded)
    out = C.expand(chained, sec, live, overlay)
    return out.orderBy("symbol", "time") if sort else out


def raw_bars(spark: SparkSession, root: str, interval: str) -> DataFrame:
    return C.ohlc(tables.ticks(spark, root), interval_seconds(interval)).select(C.CANDLE_COLUMNS)


def ohlc_raw_1m(spark: SparkSession, root: str) -> DataFrame:
    """Conventional one-minute bars, traded buckets only."""
    return raw_bars(spark, root, "1m")


def ohlc_raw_15m(spark: SparkSession, root: str) -> DataFrame:
    """Conventional 15-minute bars, traded buckets only."""
    return raw_bars(spark, root, "15m")


def ohlc_raw_1h(spark: SparkSession, root: str) -> DataFrame:
    """Conventional hourly bars, traded buckets only."""
    return raw_bars(spark, root, "1h")


def candles_1m(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled, chained one-minute candles before the live overlay."""
    return history(spark, root, "1m", overlay=C.OVERLAY_NONE)


def candles_15m(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled, chained 15-minute candles before the live overlay."""
    return history(spark, root, "15m", overlay=C.OVERLAY_NONE)


def candles_1h(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled, chained hourly candles before the live overlay."""
    return history(spark, root, "1h", overlay=C.OVERLAY_NONE)


def candles_4h(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled, chained four-hour candles before the live overlay."""
    return history(spark, root, "4h", overlay=C.OVERLAY_NONE)


def candles_1d(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled, chained daily candles before the live overlay."""
    return history(spark, root, "1d", overlay=C.OVERLAY_NONE)


def last_candle_15m(spark: SparkSession, root: str) -> DataFrame:
    """The most recent 15-minute candle of each symbol."""
    sec = interval_seconds("15m")
    return C.last_candles(C.chain(C.ohlc(tables.ticks(spark, root), sec)))


def candles_live_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles with the live tick folded in."""
    return history(spark, root, "1m")


def candles_live_4h(spark: SparkSession, root: str) -> DataFrame:
    """Four-hour candles with the live tick folded in."""
    return history(spark, root, "4h")


def candles_live_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles with the live tick folded in."""
    return history(spark, root, "1d")


def history_candles_live_15m(spark: SparkSession, root: str) -> DataFrame:
    """The history endpoint at its default interval, sorted by symbol and time."""
    return history(spark, root, "15m", sort=True)


def candles_live_1h(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles with the live tick folded in."""
    return history(spark, root, "1h")


def symbol_history_15m(spark: SparkSession, root: str, symbol: str = "QVXUSDT") -> DataFrame:
    """One symbol's 15-minute candles with the live overlay, scanning only its stored ticks."""
    return history(spark, root, "15m", symbol=symbol)


def dashboard_candle_15m(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard overlay: the live tick only moves a last candle in its own bucket."""
    return history(spark, root, "15m", overlay=C.OVERLAY_SAME_BUCKET)


def price_direction_15m(spark: SparkSession, root: str) -> DataFrame:
    """Shown price and up/down label against the last 15-minute candle's open."""
    sec = interval_seconds("15m")
    chained = C.chain(C.ohlc(tables.ticks(spark, root), sec))
    return C.price_direction(chained, latest_ticks(tables.topic_ticks(spark, root)))


def candles_range_15m(spark: SparkSession, root: str, start: int = RANGE_START,
                      end: int = RANGE_END) -> DataFrame:
    """15-minute candles between two times, chained from the close before the range."""
    sec = interval_seconds("15m")
    chained = C.chain(C.ohlc(tables.ticks(spark, root), sec, (start, end)))
    return C.expand(C.between(chained, sec, start, end), sec)


def return_correlation_1h(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of hourly returns between every two symbols over the whole history."""
    return return_correlation(returns(candles_1h(spark, root)))


def market_summary_24h(spark: SparkSession, root: str, end: str = SUMMARY_END) -> DataFrame:
    """Per symbol, price change, range, volume and turnover of the 24 hours before ``end``."""
    trades = bronze_ticks(spark, table_path(root, "bronze_ticks"))
    return market_summary(trades, instant(end), hours=24)
