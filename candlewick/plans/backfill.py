"""Backfill jobs: resume points, due symbols and windows, landed bar pages and merging.

Configured symbols are the watchlist upper-cased. Stored history is the backfilled table
(zone-less timestamps read as UTC), or the whole store when catching up after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import BAR_MS
from candlewick.operators import backfill as B
from candlewick.operators.chains import rank_chains
from candlewick.plans import tables
from candlewick.session import checkpoint_root, fresh_dir
from candlewick.sources.store import backfill_ticks, table_path

# Clock of the landed backfill run (2026-03-02T00:00Z), when the live feed opened.
FEED_OPEN_MS = 1772409600000
# Restart of the ingestion service after the stored week (2026-03-09T00:02Z).
RESTART_MS = 1773014520000


def _history(spark: SparkSession, root: str) -> DataFrame:
    return backfill_ticks(spark, table_path(root, "backfill_ticks"))


def backfill_resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Per configured symbol, whether history is stored and the ms to fetch from."""
    return B.resume_points(tables.configured_symbols(spark, root), _history(spark, root))


def backfill_due(spark: SparkSession, root: str, now_ms: int = FEED_OPEN_MS) -> DataFrame:
    """Configured symbols lagging the clock by at least two minutes."""
    return B.due(backfill_resume_points(spark, root), now_ms)


def backfill_windows(spark: SparkSession, root: str, now_ms: int = FEED_OPEN_MS) -> DataFrame:
    """Request windows of 1,000 one-minute bars for each due symbol."""
    return B.windows(backfill_due(spark, root, now_ms), now_ms).drop("start_ms")


def restart_catchup_windows(spark: SparkSession, root: str, now_ms: int = RESTART_MS) -> DataFrame:
    """Windows covering the gap since each configured symbol's last stored tick, over the
    whole store, computed before the live feed reopens."""
    resume = B.resume_points(tables.configured_symbols(spark, root), tables.ticks(spark, root))
    return B.windows(B.due(resume, now_ms), now_ms)


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes missing inside each symbol's stored history, as runs."""
    return B.history_gaps(_history(spark, root))


def bar_pages_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per bar of every landed page."""
    return B.explode_pages(tables.bar_pages(spark, root)).select("page_id", "symbol", "pos", "bar")


def bars_to_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar as a history tick."""
    return B.bars_to_ticks(B.explode_pages(tables.bar_pages(spark, root))).select(
        "page_id", "pos", "symbol", "event_time", "timestamp", "price", "volume")


def backfill_merge(spark: SparkSession, root: str) -> DataFrame:
    """Fetched bar ticks not already stored: exactly the rows to append."""
    fetched = B.bars_to_ticks(B.explode_pages(tables.bar_pages(spark, root)))
    return B.merge(_written(spark, B.first_fetched(fetched)), _history(spark, root))


def _written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows written once to the shared work folder, so that pages are parsed once."""
    path = fresh_dir(spark, "backfill-rows")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def backfill_page_chain(spark: SparkSession, root: str) -> DataFrame:
    """Backfill runs rebuilt from landed pages, following each page to its successor."""
    # One row per page; checkpointed so the page bodies are parsed once for all the joins.
    checkpoint_root(spark)
    pages = B.page_summaries(tables.bar_pages(spark, root)).checkpoint(eager=True)
    p, q = pages.alias("p"), pages.alias("q")
    edges = (p.join(q, (F.col("p.symbol") == F.col("q.symbol"))
                    & (F.col("q.start_ms") == F.col("p.last_open_ms") + F.lit(BAR_MS)))
             .select(F.col("p.page_id").alias("src"), F.col("q.page_id").alias("dst")))
    ranked = rank_chains(pages.select(F.col("page_id").alias("id")), edges)
    return (pages.join(ranked, pages["page_id"] == ranked["id"])
            .select("symbol", "page_id", F.col("head").alias("head_page_id"), "step", "start_ms",
                    "last_open_ms", "bars"))


def landed(pages: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answers request windows from landed pages: those of every symbol that has a window."""
    def fetch(windows: DataFrame) -> DataFrame:
        wanted = windows.select(F.col("symbol").alias("wanted")).distinct()
        return pages.join(wanted, F.upper("symbol") == F.col("wanted"), "left_semi")

    return fetch


def run_backfill(spark: SparkSession, configured: DataFrame, history_paths: Iterable[str],
                 fetch: Callable[[DataFrame], DataFrame], append_path: str,
                 now_ms: int) -> DataFrame:
    """The backfill job: find due symbols, fetch their missing bars and append only new rows to stored
    history, partitioned by symbol.

    ``fetch`` gets the request windows of 1,000 bars that the missing tails are cut into, and returns
    their pages. It can call an exchange, or find pages that are ``landed``.

    Nothing is appended when nothing is new, so a second run adds nothing. The new rows are
    written to the shared work folder first; they are what is appended and returned.
    """
    history = backfill_ticks(spark, list(history_paths))
    due = B.due(B.resume_points(configured, history), now_ms)
    fetched = B.bars_to_ticks(B.explode_pages(fetch(B.windows(due, now_ms))))
    resume = due.select("symbol", F.col("start_ms").alias("resume_ms"))
    in_tail = (fetched.join(resume, "symbol")
               .where((F.col("event_time") >= F.col("resume_ms"))
                      & (F.col("event_time") < F.lit(now_ms))))
    # The tail starts after the last stored minute, so none of its rows can be stored already.
    new_rows = _written(spark, B.first_fetched(in_tail).select(
        "symbol", "timestamp", "event_time", "price", "volume"))
    if not new_rows.isEmpty():
        (new_rows.withColumn("seq", F.lit(-1).cast("bigint"))
         .hint("rebalance", "symbol").write.mode("append").partitionBy("symbol")
         .parquet(append_path))
    return new_rows


def backfill_history(spark: SparkSession, root: str, now_ms: int = FEED_OPEN_MS) -> DataFrame:
    """Whole backfill job over the landed pages; returns the rows it appended, read back."""
    append_path = fresh_dir(spark, "backfill")
    run_backfill(spark, tables.configured_symbols(spark, root),
                 [table_path(root, "backfill_ticks"), append_path],
                 landed(tables.bar_pages(spark, root)), append_path, now_ms)
    return backfill_ticks(spark, append_path).select("symbol", "timestamp", "event_time", "price",
                                                     "volume")
