"""Spark-native market tick engine.

Normalises raw exchange trade messages into a tick topic, streams the topic into a
Parquet bronze store, backfills history from one-minute bars, compacts bronze into a
deduplicated silver copy with per-symbol price statistics in a gold table, and serves
gap-filled OHLC candles with a live-price overlay, latest quotes and statistics for
every symbol at once.

Everything is expressed with DataFrame operators so Catalyst plans it and Spark
partitions, shuffles and recovers the work.
"""

__version__ = "0.1.0"
