"""Bursts of trading and the silences between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENCE_MS = 300_000


def slots(ticks: DataFrame) -> DataFrame:
    """First and last trade time and number of ticks per symbol and slot of ``SILENCE_MS``.

    Ticks of one slot always belong to one burst, so slots tell as much about bursts as the ticks do.
    """
    time = F.col("event_time")
    slot = F.floor(time / F.lit(SILENCE_MS)).cast("bigint")
    return (ticks.groupBy("symbol", slot.alias("slot"))
            .agg(F.min(time).alias("first_ms"), F.max(time).alias("last_ms"),
                 F.count("*").alias("records")))


def bursts(slots: DataFrame) -> DataFrame:
    """Runs of slots without a silence of more than ``SILENCE_MS`` between their ticks.

    A burst has ``changed`` if one of its slots has, or if the silence before it did.
    """
    order = Window.partitionBy("symbol").orderBy("slot")
    silence = F.col("first_ms") - F.lag("last_ms").over(order)
    opened = slots.withColumn("opens", F.when(silence > SILENCE_MS, 1).otherwise(0))
    runs = (opened.withColumn("run", F.sum("opens").over(order)).groupBy("symbol", "run")
            .agg(F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("end_ms"),
                 F.sum("records").alias("records"), F.bool_or("changed").alias("own")))
    by_run = Window.partitionBy("symbol").orderBy("run")
    return runs.select("symbol", "start_ms", "end_ms", "records",
                       (F.col("start_ms") - F.lag("end_ms").over(by_run)).alias("silence_ms"),
                       (F.col("own") | F.lag("own", 1, False).over(by_run)).alias("changed"))
