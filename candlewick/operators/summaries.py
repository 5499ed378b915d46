"""Per-partition price summaries that combine into whole-history statistics.

Silver partitions (symbol, UTC day) never share a timestamp, so each can be deduplicated and
summarised on its own: count, mean and M2 (sum of squared deviations) of its prices, their
max and min, its last timestamp and its raw and clean row counts. Summaries of all partitions
combine exactly into a symbol's statistics over its whole history with the parallel-variance
merge (the same merge Spark applies to partial ``stddev_samp`` results), so a nightly run
only recomputes the partitions that received new ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import utc_date_text, utc_day

SUMMARY_SCHEMA = ("symbol STRING, day DATE, n BIGINT, mean DOUBLE, m2 DOUBLE, high DOUBLE, "
                  "low DOUBLE, last_ts TIMESTAMP, raw_rows BIGINT, clean_rows BIGINT")
SUMMARY_COLUMNS = ["symbol", "day", "n", "mean", "m2", "high", "low", "last_ts", "raw_rows",
                   "clean_rows"]


def summarise(kept: DataFrame) -> DataFrame:
    """Summaries per (symbol, day) of deduplicated rows carrying ``raw_rows`` counts."""
    n = F.count("price")
    return (kept.withColumn("day", utc_day(F.col("timestamp")))
            .groupBy("symbol", "day")
            .agg(n.alias("n"), F.avg("price").alias("mean"),
                 (F.var_pop("price") * n).alias("m2"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max("timestamp").alias("last_ts"),
                 F.sum("raw_rows").alias("raw_rows"), F.count(F.lit(1)).alias("clean_rows")))


def combine(summaries: DataFrame, updated_at: Column) -> DataFrame:
    """Whole-history statistics and row counts per symbol from its partition summaries."""
    totals = summaries.groupBy("symbol").agg(
        F.sum("n").alias("n_total"),
        (F.sum(F.when(F.col("n") > 0, F.col("n") * F.col("mean"))) / F.sum("n")).alias("mean_total"))
    spread = F.col("m2") + F.col("n") * (F.col("mean") - F.col("mean_total")) ** 2
    merged = (summaries.join(totals, "symbol")
              .groupBy("symbol", "n_total", "mean_total")
              .agg(F.sum(F.when(F.col("n") > 0, spread)).alias("m2_total"),
                   F.max("high").alias("high_price"), F.min("low").alias("low_price"),
                   F.max("last_ts").alias("last_ts"),
                   F.sum("raw_rows").alias("raw_rows"), F.sum("clean_rows").alias("clean_rows")))
    n_total = F.col("n_total")
    volatility = F.when(n_total >= 2, F.sqrt(F.col("m2_total") / (n_total - 1)))
    return merged.select(
        "symbol", "raw_rows", "clean_rows", utc_date_text(F.col("last_ts")).alias("date"),
        "high_price", "low_price",
        F.when(n_total > 0, F.col("mean_total")).alias("avg_price"),
        volatility.alias("volatility"), updated_at.alias("updated_at"))


def latest_summaries(log: DataFrame) -> DataFrame:
    """The current summary of each (symbol, day): the one written by the latest run."""
    last = F.max_by(F.struct(*[c for c in SUMMARY_COLUMNS if c not in ("symbol", "day")]),
                    F.col("run"))
    return (log.groupBy("symbol", "day").agg(last.alias("s"))
            .select("symbol", "day", "s.*"))


def running(summaries: DataFrame) -> DataFrame:
    """Gold rows as the run at the end of each day would have written them: statistics of the
    symbol's prices up to and including that day, labelled with the midnight that ends it.

    Deviations are summed around the symbol's first daily mean, which keeps the sums small.
    """
    upto = (Window.partitionBy("symbol").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    priced = F.when(F.col("n") > 0, F.col("mean"))
    shifted = summaries.select(
        "symbol", "day", "n", "high", "low", F.when(F.col("n") > 0, F.col("m2")).alias("m2"),
        F.first(priced, ignorenulls=True).over(upto).alias("base"), priced.alias("mean"))
    offset = F.col("mean") - F.col("base")
    sums = shifted.select(
        "symbol", "day", "base", F.max("high").over(upto).alias("high_price"),
        F.min("low").over(upto).alias("low_price"), F.sum("n").over(upto).alias("count"),
        F.sum(F.col("n") * offset).over(upto).alias("total"),
        F.sum(F.col("m2") + F.col("n") * offset**2).over(upto).alias("squares"))
    count = F.col("count")
    spread = F.greatest(F.col("squares") - F.col("total") ** 2 / count, F.lit(0.0))
    return sums.select(
        F.col("day").cast("string").alias("date"), "symbol", "high_price", "low_price",
        F.when(count > 0, F.col("base") + F.col("total") / count).alias("avg_price"),
        F.when(count > 1, F.sqrt(spread / (count - 1))).alias("volatility"),
        F.timestamp_seconds(F.unix_date(F.date_add("day", 1)).cast("bigint") * 86400)
        .alias("updated_at"))
