"""Backfill of one-minute bars: resume points, request windows, landed pages and merging.

History is fetched from a symbol's last stored minute up to the clock, in requests of at most
1,000 one-minute bars. Landed pages are JSON arrays of positional bars
``[open_time_ms, open, high, low, close, volume, ...]``; a bar becomes one tick with the close
as price, the volume and the open time as timestamp. Stored rows always win over fetched ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.config import (BACKFILL_DEFAULT_START_MS, BACKFILL_MIN_LAG_MS, BAR_MS,
                               BARS_PER_REQUEST)
from candlewick.functions.json import enclosed, lone
from candlewick.functions.numbers import INTEGER_TEXT, is_decimal_text, text_to_double
from candlewick.functions.time import epoch_ms

WINDOW_MS = BAR_MS * BARS_PER_REQUEST
# A JSON string, or a number outside of strings.
SCALAR = (r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
          r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9.eE+-]))")


def resume_points(configured: DataFrame, history: DataFrame,
                  default_start_ms: int = BACKFILL_DEFAULT_START_MS) -> DataFrame:
    """Per configured symbol: whether it has stored history and the ms to fetch from
    (last stored timestamp + one minute, or the default start)."""
    last = (history.where(F.col("timestamp").isNotNull()).groupBy("symbol")
            .agg(F.max("timestamp").alias("last_ts")))
    joined = configured.join(last, "symbol", "left")
    return joined.select(
        "symbol", F.col("last_ts").isNotNull().alias("has_history"),
        F.coalesce(epoch_ms(F.col("last_ts")) + F.lit(BAR_MS), F.lit(default_start_ms))
        .alias("start_ms"))


def due(resume: DataFrame, now_ms: int) -> DataFrame:
    """Symbols lagging the clock by at least two minutes, with the missing minutes."""
    lag = F.lit(now_ms) - F.col("start_ms")
    return (resume.where(lag >= F.lit(BACKFILL_MIN_LAG_MS))
            .select("symbol", "start_ms",
                    ((lag - F.pmod(lag, F.lit(BAR_MS))) / F.lit(BAR_MS)).cast("bigint")
                    .alias("missing_minutes")))


def windows(due_symbols: DataFrame, now_ms: int) -> DataFrame:
    """Request windows of 1,000 bars tiling [start_ms, now_ms) for each due symbol."""
    starts = F.sequence(F.col("start_ms"), F.lit(now_ms - 1), F.lit(WINDOW_MS))
    return (due_symbols.select("symbol", "start_ms", F.posexplode(starts).alias("k", "window_start_ms"))
            .select("symbol", "start_ms", F.col("k").cast("int").alias("k"), "window_start_ms",
                    F.least(F.col("window_start_ms") + F.lit(WINDOW_MS), F.lit(now_ms))
                    .alias("window_end_ms")))


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per bar of each page whose body is a JSON array and nothing else; items kept as text.

    Error objects, junk and empty arrays give no rows; elements that are not arrays are
    skipped but keep their positions. Numbers stay as the body writes them.
    """
    # Every string and number becomes a string that starts with "=". So the parser rewrites no
    # number, and a text that looks like an array is not taken for one.
    marked = F.regexp_replace("body", F.lit(SCALAR), F.lit('"=$1$2"'))
    items = lone(F.from_json(enclosed(marked), "array<array<string>>"))
    # Each item is parsed inside the generator, so filters on the bar stay above it and the
    # parse runs once per item.
    bars = F.transform(items, lambda item: F.transform(
        F.from_json(item, "array<string>"),
        lambda value: F.when(value.startswith("="), F.substring(value, 2, 2**31 - 1))
        .otherwise(value)))
    exploded = pages.select("page_id", "symbol", "start_ms", "fetched_at",
                            F.posexplode(bars).alias("pos", "bar"))
    return (exploded.where(F.col("bar").isNotNull())
            .select("page_id", "symbol", "start_ms", "fetched_at",
                    F.col("pos").cast("int").alias("pos"), "bar"))


def bars_to_ticks(bars: DataFrame) -> DataFrame:
    """One history tick per bar: slot 4 (close) as price, slot 5 as volume, slot 0 (open
    time) as timestamp; the symbol upper-cased. Bars with a non-integer open time or a
    missing or non-numeric close or volume are dropped."""
    open_text = F.get(F.col("bar"), 0)
    close_text = F.get(F.col("bar"), 4)
    volume_text = F.get(F.col("bar"), 5)
    valid = (open_text.rlike(INTEGER_TEXT) & is_decimal_text(close_text)
             & is_decimal_text(volume_text))
    event_time = F.trim(open_text).try_cast("bigint")
    return (bars.where(valid & event_time.isNotNull())
            .select("page_id", "pos", F.upper("symbol").alias("symbol"),
                    event_time.alias("event_time"),
                    F.timestamp_millis(event_time).alias("timestamp"),
                    text_to_double(close_text).alias("price"),
                    text_to_double(volume_text).alias("volume"), "fetched_at", "start_ms"))


def first_fetched(fetched: DataFrame) -> DataFrame:
    """One tick per (symbol, timestamp), from the earliest fetched page (fetched_at, then page_id,
    then position)."""
    first = F.min_by(F.struct("event_time", "price", "volume"),
                     F.struct("fetched_at", "page_id", "pos"))
    return (fetched.groupBy("symbol", "timestamp").agg(first.alias("f"))
            .select("symbol", "timestamp", "f.event_time", "f.price", "f.volume"))


def merge(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Fetched ticks whose (symbol, timestamp) is not stored: the rows to append.

    ``candidates`` has each fetched (symbol, timestamp) once and should be written already, since its
    first and last times are looked up. Only history between them is read and compared.
    """
    first, last = candidates.agg(F.min("event_time"), F.max("event_time")).first()
    near = F.col("timestamp").between(F.timestamp_millis(F.lit(first).cast("bigint")),
                                      F.timestamp_millis(F.lit(last).cast("bigint")))
    return candidates.join(stored.where(near).select("symbol", "timestamp"), ["symbol", "timestamp"],
                           "left_anti")


def page_summaries(pages: DataFrame) -> DataFrame:
    """Usable pages (a non-empty array of bars) with their bar count and last bar's open
    time, keeping only the earliest fetched page for each (symbol, start_ms)."""
    bars = explode_pages(pages)
    open_ms = F.trim(F.get(F.col("bar"), 0)).try_cast("bigint")
    per_page = (bars.groupBy("page_id", "symbol", "start_ms", "fetched_at")
                .agg(F.count(F.lit(1)).cast("int").alias("bars"),
                     F.max_by(open_ms, F.col("pos")).alias("last_open_ms")))
    first = F.min_by(F.struct("page_id", "fetched_at", "last_open_ms", "bars"),
                     F.struct("fetched_at", "page_id"))
    return (per_page.groupBy("symbol", "start_ms").agg(first.alias("p"))
            .select("symbol", "p.page_id", "start_ms", "p.last_open_ms", "p.bars"))


def history_gaps(history: DataFrame) -> DataFrame:
    """Runs of one-minute bars missing inside each symbol's stored history: the first missing
    minute, the next stored minute, and how many minutes lie between. The tail backfill never
    fills these; candles show them as flat buckets."""
    minute = epoch_ms(F.col("timestamp"))
    minutes = (history.where(F.col("timestamp").isNotNull())
               .select("symbol", (minute - F.pmod(minute, F.lit(BAR_MS))).alias("minute_ms"))
               .distinct())
    w = Window.partitionBy("symbol").orderBy("minute_ms")
    with_next = minutes.withColumn("next_ms", F.lead("minute_ms").over(w))
    return (with_next.where(F.col("next_ms") - F.col("minute_ms") > F.lit(BAR_MS))
            .select("symbol", (F.col("minute_ms") + F.lit(BAR_MS)).alias("gap_start_ms"),
                    F.col("next_ms").alias("gap_end_ms"),
                    ((F.col("next_ms") - F.col("minute_ms")) / F.lit(BAR_MS) - 1).cast("bigint")
                    .alias("missing_minutes")))
