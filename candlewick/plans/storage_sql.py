"""DuckDB statements of the store scans, over the tables as views."""

BRONZE_SCAN_SQL = """
SELECT 'stream' AS source, seq, symbol, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       volume, event_time, timestamp
FROM bronze_ticks
UNION ALL
SELECT 'backfill', NULL::BIGINT, symbol, CASE WHEN isnan(price) THEN NULL ELSE price END,
       volume, epoch_us(timestamp) // 1000, timestamp::TIMESTAMPTZ
FROM backfill_ticks
"""

IMPORT_HISTORY_SQL = """
SELECT symbol, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, volume,
       epoch_us(timestamp) // 1000 AS event_time, timestamp::TIMESTAMPTZ AS timestamp,
       -1::BIGINT AS seq
FROM backfill_ticks
"""
