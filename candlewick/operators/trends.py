"""Running values over a symbol's ticks and candles, worked out for blocks of time and then joined.

A block of one symbol fits into a task however long the symbol has traded. What a block needs to know of
earlier ones is small: an average, a highest price, the trades of the last hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import bucket_of_timestamp, utc_day
from candlewick.sources.store import arrival_order

BLOCK_CANDLES = 480
HOUR = 3600
# Of 1,600 items kept by a sketch, a quantile is off by less than a quarter of a percent of the rows.
SKETCH_SIZE = 1600


def counted_volume() -> Column:
    """The volume of a trade; a missing, NaN or negative one is 0."""
    volume = F.col("volume")
    return F.when(~F.isnan(volume) & (volume > 0), volume).otherwise(F.lit(0.0))


def moving_averages(candles: DataFrame, sec: int, periods: tuple[int, ...],
                    block: int = BLOCK_CANDLES) -> DataFrame:
    """Exponential moving averages of gap-filled closes, one column ``ema_<n>`` per period.

    The average starts at a symbol's first close and moves by 2 / (n + 1) of the way to each later one.
    Over a block of candles it is a weighted sum of their closes plus a share of the average before the
    block. So blocks are summed side by side, and only their last values are followed in order.
    ``candles`` is read twice and should be written already.
    """
    number = F.col("time") / F.lit(sec)
    placed = candles.select("symbol", "time", "close", F.floor(number / block).alias("block"),
                            F.pmod(number, F.lit(block)).alias("place"))
    keep = {n: (n - 1) / (n + 1) for n in periods}  # share of the average that a candle leaves
    added = {n: (1 - keep[n]) * F.col("close") for n in periods}

    def power(n: int, exponent: Column) -> Column:
        return F.pow(F.lit(keep[n]), exponent)

    ends = placed.groupBy("symbol", "block").agg(
        F.count("*").alias("candles"), F.min_by("close", "place").alias("first"),
        F.max("place").alias("last"),
        *[F.sum(added[n] * power(n, block - 1 - F.col("place"))).alias(f"sum_{n}") for n in periods])
    steps = ends.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct(
        "block", "first", *[(F.col(f"sum_{n}") / power(n, block - 1 - F.col("last"))).alias(f"sum_{n}")
                            for n in periods],
        *[power(n, F.col("candles")).alias(f"left_{n}") for n in periods]))).alias("steps"))

    def follow(seen: Column, step: Column) -> Column:
        """Append a block with the averages before it, which follow from those of the last block."""
        last = F.element_at(seen, -1)
        return F.concat(seen, F.array(F.struct(
            step["block"].alias("block"),
            *[last[f"after_{n}"].alias(f"before_{n}") for n in periods],
            *[(step[f"sum_{n}"] + step[f"left_{n}"] * last[f"after_{n}"]).alias(f"after_{n}")
              for n in periods])))

    start = F.get("steps", 0)
    opening = F.array(F.struct(
        start["block"].alias("block"), *[start["first"].alias(f"before_{n}") for n in periods],
        *[(start[f"sum_{n}"] + start[f"left_{n}"] * start["first"]).alias(f"after_{n}") for n in periods]))
    edges = steps.select("symbol", F.inline(F.aggregate(
        F.slice("steps", F.lit(2), F.size("steps")), opening, follow)))
    so_far = (Window.partitionBy("symbol", "block").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = placed.select("*", F.row_number().over(so_far).alias("nth"), *[
        (F.sum(added[n] / power(n, F.col("place"))).over(so_far) * power(n, F.col("place"))).alias(f"sum_{n}")
        for n in periods])
    return sums.join(edges, ["symbol", "block"]).select("symbol", "time", "close", *[
        (F.col(f"sum_{n}") + power(n, F.col("nth")) * F.col(f"before_{n}")).alias(f"ema_{n}")
        for n in periods])


def market_price_beside(trades: DataFrame) -> DataFrame:
    """Every trade with ``vwap_1h``, the volume-weighted price of its symbol over the hour up to it.

    The hour before a trade is the start of its own clock hour and the end of the one before. Both are
    running sums within a clock hour, so nothing is subtracted and no task holds more than two hours of
    a symbol. Null where no volume was traded.
    """
    at, volume = F.unix_micros("timestamp"), counted_volume()
    rows = trades.select("seq", "symbol", "timestamp", "price", at.alias("at"), volume.alias("volume"),
                         (F.col("price") * volume).alias("turnover"),
                         bucket_of_timestamp(F.col("timestamp"), HOUR).alias("hour"))
    hour = Window.partitionBy("symbol", "hour")
    until, since = hour.orderBy("at"), hour.orderBy(F.desc("at"))
    summed = rows.select("seq", "symbol", "timestamp", "price", "at", "hour", *[
        F.sum(name).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"{name}_{side}")
        for name in ("turnover", "volume") for side, order in (("until", until), ("since", since))])
    # An hour later, the sum from a trade to the end of its hour belongs to all trades before that time.
    rest = F.struct("turnover_since", "volume_since")
    own = F.struct(F.col("hour").alias("hour"), F.col("at").alias("at"),
                   F.lit(None).cast("struct<turnover_since:double,volume_since:double>").alias("rest"))
    later = F.struct((F.col("hour") + HOUR).alias("hour"), (F.col("at") + HOUR * 1_000_000).alias("at"),
                     rest.alias("rest"))
    moved = summed.select("seq", "symbol", "timestamp", "price", "turnover_until", "volume_until",
                          F.inline(F.array(own, later)))
    next_rest = F.last("rest", ignorenulls=True).over(
        hour.orderBy(F.desc("at"), F.col("rest").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = moved.withColumn("before", next_rest).where(F.col("rest").isNull())
    turnover, volume = (F.col(f"{name}_until") + F.coalesce(f"before.{name}_since", F.lit(0.0))
                        for name in ("turnover", "volume"))
    return found.select("seq", "symbol", "timestamp", "price",
                        F.when(volume > 0, turnover / volume).alias("vwap_1h"))


def largest_falls(ticks: DataFrame) -> DataFrame:
    """Each symbol's largest fall from an earlier high, with the prices and times of both.

    An hour of a symbol is summed up by its highest and lowest price and its largest fall. As a higher
    peak only makes falls larger, the largest fall from an earlier hour's peak ends at the lowest price.
    Of equal falls the first counts. A symbol that never falls has fall 0 at its first tick.
    """
    order = ["timestamp", *arrival_order()]
    rows = ticks.select("symbol", "price", F.struct(*order).alias("at"),
                        bucket_of_timestamp(F.col("timestamp"), HOUR).alias("hour"))
    so_far = (Window.partitionBy("symbol", "hour").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peaks = rows.withColumn("peak", F.max("price").over(so_far))
    fall = (F.col("peak") - F.col("price")) / F.col("peak")
    hours = peaks.withColumn("fall", fall).groupBy("symbol", "hour").agg(
        F.min(F.struct((-F.col("price")).alias("minus"), "at")).alias("high"),
        F.min(F.struct("price", "at")).alias("low"),
        F.min(F.struct((-F.col("fall")).alias("minus"), "at", "price", "peak")).alias("own"))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("before", F.min("high").over(earlier))
    peak = -F.col("before.minus")
    across = F.when(peak >= F.col("low.price"), F.struct(
        (-(peak - F.col("low.price")) / peak).alias("minus"), F.col("low.at").alias("at"),
        F.col("low.price").alias("price"), peak.alias("peak")))
    deepest = carried.groupBy("symbol").agg(F.min(F.least("own", across)).alias("deepest"))
    reached = rows.join(deepest, "symbol").where(F.col("price") == F.col("deepest.peak"))
    return reached.groupBy("symbol", "deepest").agg(F.min("at").alias("high_at")).select(
        "symbol", F.abs("deepest.minus").alias("fall"), F.col("deepest.peak").alias("high_price"),
        F.col("high_at.timestamp").alias("high_at"), F.col("deepest.price").alias("low_price"),
        F.col("deepest.at.timestamp").alias("low_at"))


def price_sketches(prices: DataFrame) -> DataFrame:
    """One mergeable summary of the prices per symbol and UTC day: their number and a quantile sketch."""
    return (prices.where(F.col("price").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("symbol", utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count("*").alias("prices"),
                 F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch")))


def price_bands(sketches: DataFrame, days: int, shares: dict[str, float]) -> DataFrame:
    """Quantiles of the ``days`` calendar days up to every day with prices, from daily sketches alone."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    told = sketches.select("symbol", "day", "prices", "sketch", ahead.alias("ahead")).select(
        "symbol", F.date_add("day", F.col("ahead")).alias("day"), "prices", "sketch",
        (F.col("ahead") == 0).alias("own"))
    merged = told.groupBy("symbol", "day").agg(
        F.bool_or("own").alias("traded"), F.sum("prices").alias("prices"),
        F.kll_merge_agg_double("sketch").alias("sketch")).where("traded")
    return merged.select("symbol", F.col("day").cast("string").alias("date"), "prices", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name)
        for name, share in shares.items()])
