"""Landed exchange feeds: trade messages and one-minute bar pages, as tables or streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import BAR_PAGE_SCHEMA, TRADE_MESSAGE_SCHEMA
from candlewick.sources.store import read_parquet, stream_parquet


def read_trade_messages(spark: SparkSession, path: str, streaming: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Trade messages (msg_id, received_at, body) landed as Parquet, one row per frame; as a
    stream, each new file is a new batch of frames."""
    if streaming:
        return stream_parquet(spark, path, TRADE_MESSAGE_SCHEMA, max_files_per_trigger)
    return read_parquet(spark, path, TRADE_MESSAGE_SCHEMA)


def read_bar_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses of the one-minute bar API, one row per page."""
    return read_parquet(spark, path, BAR_PAGE_SCHEMA)
