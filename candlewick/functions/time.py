"""Time conversions and bucketing as column expressions, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.config import DEFAULT_INTERVAL, INTERVAL_SECONDS


def interval_seconds(name: str) -> int:
    """Seconds of a named candle interval; unknown names mean the 15-minute default."""
    return INTERVAL_SECONDS.get(name, INTERVAL_SECONDS[DEFAULT_INTERVAL])


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def bucket_of_timestamp(ts: Column, sec: int) -> Column:
    """Start of the ``sec``-second bucket holding ``ts``, in epoch seconds (floor, exact)."""
    us = F.unix_micros(ts)
    width = F.lit(sec * 1_000_000)
    return ((us - F.pmod(us, width)) / F.lit(1_000_000)).cast("bigint")


def bucket_of_ms(ms: Column, sec: int) -> Column:
    """Start of the ``sec``-second bucket holding epoch millisecond ``ms``, in epoch seconds."""
    width = F.lit(sec * 1000)
    return ((ms - F.pmod(ms, width)) / F.lit(1000)).cast("bigint")


def floor_seconds(ms: Column) -> Column:
    """Epoch milliseconds floored to epoch seconds."""
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("bigint")


def utc_date_text(ts: Column) -> Column:
    """``YYYY-MM-DD`` of the UTC calendar day holding ``ts``."""
    return utc_day(ts).cast("string")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts`` as a DATE."""
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))


def day_start(day: Column) -> Column:
    """The instant at which a UTC calendar day begins."""
    return F.timestamp_seconds(F.unix_date(day.cast("date")).cast("bigint") * 86400)


def instant(value: str | int) -> Column:
    """A fixed instant as a TIMESTAMP column: ISO-8601 text (a zone-less one is UTC) or epoch ms."""
    import datetime as dt
    if isinstance(value, str):
        parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=dt.timezone.utc)
        value = int(parsed.timestamp() * 1000)
    return F.timestamp_millis(F.lit(int(value)))
