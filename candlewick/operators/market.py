"""Market overviews: trading of the last hours per symbol, and how symbols move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import bucket_of_timestamp, utc_date_text
from candlewick.sources.store import arrival_order


def market_summary(trades: DataFrame, end: Column, hours: int) -> DataFrame:
    """Per symbol, the trades of the ``hours`` before ``end``: first and last price, range, change in
    percent, volume, turnover and volume-weighted price.

    Trades without a price above 0 are left out, and rows with one arrival number are one trade.
    A missing volume counts as 0. The time range reaches the Parquet scan.
    """
    volume = F.coalesce(F.when(~F.isnan("volume"), F.col("volume")), F.lit(0.0))
    counted = (trades.where((F.col("timestamp") >= end - F.expr(f"INTERVAL {hours} HOURS"))
                            & (F.col("timestamp") < end) & (F.col("price") > 0))
               .select("symbol", *arrival_order(), "timestamp", "price", volume.alias("volume"))
               .dropDuplicates(["symbol", "partition", "seq"]))
    order = F.struct("timestamp", *arrival_order())
    totals = counted.groupBy("symbol").agg(
        F.count("*").alias("trades"), F.min_by("price", order).alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("last"), F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"))
    return totals.select(
        "symbol", "trades", "open", "high", "low", "last",
        (100 * (F.col("last") - F.col("open")) / F.col("open")).alias("change_pct"),
        "volume", "turnover",
        F.when(F.col("volume") != 0, F.col("turnover") / F.col("volume")).alias("vwap"))


def volume_by_symbol_and_time(trades: DataFrame) -> DataFrame:
    """Trades, volume and turnover by symbol, date and hour, with subtotals in the same scan.

    Null names what a row covers all of. Volumes of different symbols have different units, so rows over
    all symbols have none.
    """
    volume = F.coalesce(F.when(~F.isnan("volume"), F.col("volume")), F.lit(0.0))
    hour = bucket_of_timestamp(F.col("timestamp"), 3600)
    rows = trades.select("symbol", utc_date_text(F.col("timestamp")).alias("date"),
                         (F.pmod(hour, F.lit(86400)) / 3600).cast("int").alias("hour"),
                         volume.alias("volume"), (F.col("price") * volume).alias("turnover"))
    symbol, date, hour = F.col("symbol"), F.col("date"), F.col("hour")
    return rows.groupingSets(
        [[symbol, date, hour], [symbol, date], [symbol], [date], []], symbol, date, hour).agg(
        F.count("*").alias("trades"),
        F.when(F.grouping("symbol") == 0, F.sum("volume")).alias("volume"),
        F.sum("turnover").alias("turnover"))


def returns(candles: DataFrame) -> DataFrame:
    """Logarithmic return of each candle's close over the symbol's previous close, both above 0."""
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("time"))
    return (candles.select("symbol", "time", "close", previous.alias("previous"))
            .where((F.col("close") > 0) & (F.col("previous") > 0))
            .select("symbol", "time", F.log(F.col("close") / F.col("previous")).alias("change")))


def return_correlation(changes: DataFrame) -> DataFrame:
    """Pearson correlation of returns for every two symbols, over the times that both have.

    Pairs meet by time and are summed up before they are shuffled, so what moves grows with the
    pairs of symbols and not with the length of the history. Null where one side never varies.
    """
    a = changes.select("time", F.col("symbol").alias("symbol_a"), F.col("change").alias("a"))
    b = changes.select("time", F.col("symbol").alias("symbol_b"), F.col("change").alias("b"))
    pairs = a.join(b, "time").where(F.col("symbol_a") < F.col("symbol_b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    return pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("hours"),
        F.when(varies, F.try_divide(F.covar_pop("a", "b"), spread)).alias("correlation"))
