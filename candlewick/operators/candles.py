"""OHLC bars and gap-filled, chained candles with an optional live-tick overlay.

Plan shape, whatever the number of symbols:

1. ``ohlc`` aggregates ticks per (symbol, bucket) with a partial aggregate before the shuffle,
   so a hot symbol never sends its raw ticks through one task.
2. ``chain`` runs one window per symbol over those sparse bars only, whose number is bounded
   by the symbol's time span divided by the interval, never by its tick count.
   ``chain_segmented`` splits that window into blocks of buckets for few symbols with very
   long histories.
3. ``expand`` emits each chained bar followed by the flat candles of the empty buckets up to
   the next bar, generated in bounded chunks, and folds the live tick into the last candle.

Candle rules, per symbol in bucket order: close is the bucket's last non-null price or else the
previous close; open is the previous close or, for the first priced bucket, its first price;
high and low cover the bucket's prices, open and close; buckets before the first price are
dropped. Every bucket from the first to the last tick is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import bucket_of_ms, bucket_of_timestamp
from candlewick.sources.store import tick_order_key

CANDLE_COLUMNS = ["symbol", "time", "open", "high", "low", "close"]
# Empty buckets are generated in chunks of this many rows, so one long gap never builds one
# huge array.
GAP_CHUNK = 1440
# Buckets per block of the segmented scan that chains a symbol's bars (a day at one minute).
BLOCK_BUCKETS = 1440

OVERLAY_NONE = "none"
OVERLAY_ROLLOVER = "rollover"        # history endpoint: update, append or leave
OVERLAY_SAME_BUCKET = "same_bucket"  # dashboard: only update a candle in the live bucket


def ohlc(ticks: DataFrame, sec: int, span: tuple[int, int] | None = None) -> DataFrame:
    """Conventional bars per (symbol, bucket) holding at least one timed tick.

    open/close are the first/last non-null price in tick order, high/low the max/min; all
    four are null for a bucket whose ticks have no price. With ``span``, a start and end in epoch
    seconds, all ticks before it form one bar and all after it another, which is what candles inside
    it depend on.
    """
    key = F.when(F.col("price").isNotNull(), tick_order_key())
    time = bucket_of_timestamp(F.col("timestamp"), sec)
    if span is not None:
        first, stop = (-(-edge // sec) * sec for edge in span)
        time = F.greatest(F.lit(first - sec), F.least(F.lit(stop), time))
    return (ticks.where(F.col("timestamp").isNotNull())
            .select("symbol", "price", time.alias("time"), key.alias("k"))
            .groupBy("symbol", "time")
            .agg(F.min_by("price", "k").alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", "k").alias("close")))


def chain(bars: DataFrame) -> DataFrame:
    """Carry closes forward and chain opens over each symbol's sparse bars.

    Adds ``carried`` (close carried forward), ``c_open``/``c_high``/``c_low`` (the chained
    candle) and ``next_time`` (the symbol's next bar, null on its last), and keeps bars before
    the first price, whose ``carried`` is null, so callers can tell a symbol with stored ticks
    but no price.

    One window per symbol over its bars, which number at most its time span divided by the
    interval whatever its tick volume; the output stays hash-partitioned by symbol, so the
    live join on symbol adds no shuffle of the bars.
    """
    w = Window.partitionBy("symbol").orderBy("time")
    carried = F.last("close", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chained = (bars
               .withColumn("carried", carried)
               .withColumn("prev_close", F.lag("carried").over(w))
               .withColumn("next_time", F.lead("time").over(w)))
    return _chained_columns(chained)


def chain_segmented(bars: DataFrame, sec: int, block_buckets: int = BLOCK_BUCKETS) -> DataFrame:
    """``chain`` as a segmented scan, for few symbols with very long histories.

    Bars are windowed per (symbol, block of ``block_buckets`` buckets) in parallel; a small
    per-symbol window over block summaries gives each block the close carried into it and the
    next block's first bar time. It reads ``bars`` twice, so pass materialised bars (for
    example checkpointed ones).
    """
    blocked = bars.withColumn(
        "block", F.floor(F.col("time") / F.lit(sec * block_buckets)).cast("bigint"))
    w = Window.partitionBy("symbol", "block").orderBy("time")
    local = (blocked
             .withColumn("l_carried", F.last("close", ignorenulls=True).over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("l_prev", F.lag("l_carried").over(w))
             .withColumn("l_next", F.lead("time").over(w)))
    summary = (blocked.groupBy("symbol", "block")
               .agg(F.max_by("close", F.when(F.col("close").isNotNull(), F.col("time")))
                    .alias("block_close"), F.min("time").alias("first_time")))
    wb = Window.partitionBy("symbol").orderBy("block")
    edges = summary.select(
        "symbol", "block",
        F.last("block_close", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carry_in"),
        F.lead("first_time").over(wb).alias("next_block_time"))
    joined = local.join(edges, ["symbol", "block"])
    return _chained_columns(joined.select(
        "symbol", "time", "open", "high", "low",
        F.coalesce(F.col("l_carried"), F.col("carry_in")).alias("carried"),
        F.coalesce(F.col("l_prev"), F.col("carry_in")).alias("prev_close"),
        F.coalesce(F.col("l_next"), F.col("next_block_time")).alias("next_time")))


def _chained_columns(chained: DataFrame) -> DataFrame:
    c_open = F.coalesce(F.col("prev_close"), F.col("open"))
    return chained.select(
        "symbol", "time", "next_time", "carried",
        c_open.alias("c_open"),
        F.greatest("high", c_open, "carried").alias("c_high"),
        F.least("low", c_open, "carried").alias("c_low"),
    )


def last_candles(chained: DataFrame) -> DataFrame:
    """The most recent candle of each symbol that has one."""
    return (chained.where(F.col("next_time").isNull() & F.col("carried").isNotNull())
            .select("symbol", "time", F.col("c_open").alias("open"), F.col("c_high").alias("high"),
                    F.col("c_low").alias("low"), F.col("carried").alias("close")))


def live_bucket(live: DataFrame, sec: int) -> DataFrame:
    """Live ticks (symbol, price, event_time) with their bucket, one row per symbol."""
    return live.select("symbol", F.col("price").alias("live_price"),
                       bucket_of_ms(F.col("event_time"), sec).alias("live_time"))


def _emit(frame: DataFrame, sec: int, same: Column, append: Column, only_live: Column) -> DataFrame:
    """Explode each chained bar into itself, the flat candles of the empty buckets after it,
    and on a symbol's last bar the appended or only live candle."""
    span = F.coalesce(((F.col("next_time") - F.col("time")) / F.lit(sec)).cast("bigint"), F.lit(1))
    count = (F.when(only_live, F.lit(1))
             .otherwise(span + F.when(append, F.lit(1)).otherwise(F.lit(0))))
    staged = frame.select(
        "symbol", "time", "c_open", "c_high", "c_low", "carried", "live_price", "live_time",
        same.alias("is_same"), only_live.alias("is_only_live"),
        F.col("next_time").isNull().alias("is_last"), count.alias("n"))
    chunks = staged.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1,
                                      F.lit(GAP_CHUNK).cast("bigint"))))
    rows = chunks.withColumn(
        "off", F.explode(F.sequence(F.col("chunk"),
                                    F.least(F.col("chunk") + (GAP_CHUNK - 1), F.col("n") - 1))))

    p = F.col("live_price")
    close0 = F.col("carried")
    off = F.col("off")
    own = off == 0
    appended = F.col("is_last") & (off == 1)
    only = F.col("is_only_live")

    def pick(live_only: Column, own_value: Column, appended_value: Column, gap_value: Column) -> Column:
        return (F.when(only, live_only).when(own, own_value)
                .when(appended, appended_value).otherwise(gap_value))

    same_b = F.col("is_same")
    own_close = F.when(same_b, p).otherwise(close0)
    own_high = F.when(same_b, F.greatest(F.col("c_high"), p)).otherwise(F.col("c_high"))
    own_low = F.when(same_b, F.least(F.col("c_low"), p)).otherwise(F.col("c_low"))
    return rows.select(
        "symbol",
        pick(F.col("live_time"), F.col("time"), F.col("live_time"),
             F.col("time") + off * F.lit(sec)).alias("time"),
        pick(p, F.col("c_open"), close0, close0).alias("open"),
        pick(p, own_high, F.greatest(close0, p), close0).alias("high"),
        pick(p, own_low, F.least(close0, p), close0).alias("low"),
        pick(p, own_close, p, close0).alias("close"),
    )


def expand(chained: DataFrame, sec: int, live: DataFrame | None = None,
           overlay: str = OVERLAY_NONE) -> DataFrame:
    """Emit every candle from the chained bars, with the live tick folded in.

    ``rollover``: a positive live price in the last candle's bucket moves its close, high and
    low; in a later bucket it appends (b, L.close, max(L.close, p), min(L.close, p), p) with no
    candles in between; a symbol with ticks but no price gets only (b, p, p, p, p).
    ``same_bucket``: a non-null live price in the last candle's bucket moves it, even when not
    positive; nothing is appended.

    The live ticks (one row per symbol) are left-joined on symbol; adaptive execution
    broadcasts them once their measured size allows, and otherwise only they are shuffled.
    """
    no = F.lit(False)
    has_candle = F.col("carried").isNotNull()
    is_last = F.col("next_time").isNull()
    if live is None or overlay == OVERLAY_NONE:
        frame = chained.where(has_candle).select(
            "*", F.lit(None).cast("double").alias("live_price"),
            F.lit(None).cast("bigint").alias("live_time"))
        return _emit(frame, sec, no, no, no)
    frame = chained.join(live_bucket(live, sec), "symbol", "left")
    p, b = F.col("live_price"), F.col("live_time")
    if overlay == OVERLAY_ROLLOVER:
        positive = p.isNotNull() & (p > 0)
        same = is_last & has_candle & positive & (b == F.col("time"))
        append = is_last & has_candle & positive & (b > F.col("time"))
        only_live = is_last & ~has_candle & positive
    elif overlay == OVERLAY_SAME_BUCKET:
        same = is_last & has_candle & p.isNotNull() & (b == F.col("time"))
        append = no
        only_live = no
    else:
        raise ValueError(f"unknown overlay {overlay!r}")
    return _emit(frame.where(has_candle | only_live), sec, same, append, only_live)


def between(chained: DataFrame, sec: int, start: int, end: int) -> DataFrame:
    """Chained bars cut to the buckets with ``start`` <= time < ``end`` (epoch seconds).

    A bar before the range stands for the flat candles after it, so the part of its gap that lies
    in the range becomes a flat bar of its own. Only candles inside the range are ever generated.
    """
    first, stop = (F.lit(-(-edge // sec) * sec) for edge in (start, end))
    early = F.col("time") < first
    reaches = F.coalesce(F.col("next_time") > first, F.lit(False))

    def flat(name: str) -> Column:
        return F.when(early, F.col("carried")).otherwise(F.col(name)).alias(name)

    return (chained.where((F.col("time") < stop) & (~early | reaches))
            .select("symbol", F.greatest("time", first).alias("time"),
                    F.when(F.col("next_time").isNotNull(), F.least("next_time", stop))
                    .alias("next_time"),
                    "carried", flat("c_open"), flat("c_high"), flat("c_low")))


def candles(ticks: DataFrame, sec: int, live: DataFrame | None = None,
            overlay: str = OVERLAY_NONE) -> DataFrame:
    """Gap-filled, chained candles of every symbol, optionally with the live overlay."""
    return expand(chain(ohlc(ticks, sec)), sec, live, overlay)


def price_direction(chained: DataFrame, live: DataFrame) -> DataFrame:
    """Shown price per symbol with candles: the live price when there is one, in any bucket,
    else the last close; 'up' when it is at least the last candle's open."""
    last = last_candles(chained)
    shown = F.coalesce(F.col("price"), F.col("close"))
    return (last.join(live.select("symbol", "price"), "symbol", "left")
            .select("symbol", "time", "open", shown.alias("price"),
                    F.when(shown >= F.col("open"), F.lit("up")).otherwise(F.lit("down"))
                    .alias("direction")))
