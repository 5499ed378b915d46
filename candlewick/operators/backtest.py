"""Trading rules tried out on stored candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def breakouts(candles: DataFrame, lookbacks: tuple[int, ...]) -> DataFrame:
    """Result per symbol and look-back of buying new highs and selling new lows.

    A candle is compared with the ``lookback`` candles before it. A close above their highest high buys
    if nothing is held; one below their lowest low sells what is held. ``growth`` is the product of
    selling price over buying price, where a holding never sold counts at the last close;
    ``hold_growth`` is the last close over the first. Symbols with too few candles have no row.

    What is held follows from the last signal, so all look-backs share one sort of a symbol's candles.
    """
    order = Window.partitionBy("symbol").orderBy("time")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = F.col("close")

    def signal(n: int) -> Column:
        """True for a new high, false for a new low."""
        before = order.rowsBetween(-n, -1)
        return F.when(F.col("place") > n, F.when(close > F.max("high").over(before), True)
                      .when(close < F.min("low").over(before), False))

    def trade(n: int) -> Column:
        """True for a purchase, false for a sale."""
        held = F.coalesce(F.last(f"signal_{n}", ignorenulls=True).over(earlier), F.lit(False))
        return F.when(F.col(f"signal_{n}") != held, F.col(f"signal_{n}"))

    def gain(n: int) -> Column:
        """What a holding has gained when it is sold, or at the last candle."""
        bought = F.last(F.when(F.col(f"trade_{n}"), close), ignorenulls=True).over(so_far)
        kept = F.col("is_last") & F.last(f"trade_{n}", ignorenulls=True).over(so_far)
        return F.when(~F.col(f"trade_{n}") | kept, close / bought)

    rows = candles.select("symbol", "time", "high", "low", "close",
                          F.row_number().over(order).alias("place"),
                          F.lead("time").over(order).isNull().alias("is_last"))
    for name, column in (("signal", signal), ("trade", trade), ("gain", gain)):
        rows = rows.select("*", *[column(n).alias(f"{name}_{n}") for n in lookbacks])
    results = rows.groupBy("symbol").agg(
        F.count("*").alias("candles"),
        (F.max_by("close", "time") / F.min_by("close", "time")).alias("hold_growth"),
        F.array(*[F.struct(
            F.lit(n).alias("lookback"), F.count_if(F.col(f"trade_{n}")).alias("buys"),
            F.count_if(~F.col(f"trade_{n}")).alias("sells"),
            F.coalesce(F.product(f"gain_{n}"), F.lit(1.0)).alias("growth")) for n in lookbacks]).alias("tried"))
    return (results.select("symbol", "candles", "hold_growth", F.inline("tried"))
            .where(F.col("candles") > F.col("lookback"))
            .select("symbol", "lookback", "buys", "sells", "growth", "hold_growth"))
