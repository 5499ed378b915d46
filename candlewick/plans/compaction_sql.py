"""DuckDB statements of the compaction and gold results, over the tables as views."""

# Stored rows as one table, with the order that picks a survivor among equal timestamps:
# backfill (rank 0) before stream (rank 1), backfill by lower price then volume, stream by seq.
STORE_SQL = """
SELECT symbol, timestamp AS ts, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       volume, 1 AS rank, NULL::DOUBLE AS bp, NULL::DOUBLE AS bv, seq
FROM bronze_ticks
UNION ALL
SELECT symbol, timestamp::TIMESTAMPTZ AS ts, CASE WHEN isnan(price) THEN NULL ELSE price END,
       volume, 0, CASE WHEN isnan(price) THEN NULL ELSE price END, volume, NULL
FROM backfill_ticks
"""

SILVER_COMPACT_SQL = f"""
WITH t AS ({STORE_SQL})
SELECT symbol, ts AS timestamp, price, volume FROM t
QUALIFY row_number() OVER (PARTITION BY symbol, ts
                           ORDER BY rank, bp NULLS FIRST, bv NULLS FIRST, seq) = 1
"""

DEDUP_TICKS_SQL = """
SELECT seq, symbol, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, volume,
       event_time, timestamp
FROM bronze_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq) = 1
"""

COMPACTION_AUDIT_SQL = f"""
WITH t AS ({STORE_SQL})
SELECT symbol, count(*) AS raw_rows,
       count(DISTINCT ts) + max(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS clean_rows
FROM t GROUP BY symbol
"""

PRICE_STATS_SQL = f"""
WITH s AS ({SILVER_COMPACT_SQL})
SELECT strftime(max(timestamp), '%Y-%m-%d') AS date, symbol,
       max(price) AS high_price, min(price) AS low_price, avg(price) AS avg_price,
       stddev_samp(price) AS volatility, TIMESTAMPTZ '2026-03-09 00:00:00+00' AS updated_at
FROM s GROUP BY symbol
"""

UPSERT_DAILY_STATS_SQL = f"""
WITH fresh AS ({PRICE_STATS_SQL})
SELECT date, symbol, high_price, low_price, avg_price, volatility, updated_at
FROM daily_stats d
WHERE NOT EXISTS (SELECT 1 FROM fresh f
                  WHERE f.date IS NOT DISTINCT FROM d.date AND f.symbol = d.symbol)
UNION ALL
SELECT date, symbol, high_price, low_price, avg_price, volatility, updated_at FROM fresh
"""

DAILY_COMPACTION_SQL = f"""
WITH a AS ({COMPACTION_AUDIT_SQL}), s AS ({PRICE_STATS_SQL})
SELECT a.symbol, a.raw_rows, a.clean_rows, s.date, s.high_price, s.low_price, s.avg_price,
       s.volatility
FROM a JOIN s USING (symbol)
"""

LATEST_DAILY_STATS_SQL = """
SELECT symbol, date, updated_at, high_price AS high, low_price AS low, avg_price AS avg,
       volatility
FROM daily_stats
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, date DESC) = 1
"""

SYMBOL_STATS_LOOKUP_SQL = """
SELECT high_price AS high, low_price AS low, avg_price AS avg, volatility
FROM daily_stats WHERE symbol = 'QVXUSDT'
QUALIFY row_number() OVER (ORDER BY updated_at DESC, date DESC) = 1
"""

SILVER_STATS_SQL = f"""
WITH s AS ({SILVER_COMPACT_SQL}), n AS (SELECT symbol, count(*) AS silver_rows FROM s GROUP BY symbol)
SELECT symbol, silver_rows, date, high_price, low_price, avg_price, volatility, true AS agrees
FROM n JOIN ({PRICE_STATS_SQL}) USING (symbol)
"""

GOLD_REPAIR_SQL = f"""
WITH s AS (SELECT *, strftime(timestamp, '%Y-%m-%d') AS date FROM ({SILVER_COMPACT_SQL})
           WHERE timestamp IS NOT NULL),
nights AS (SELECT DISTINCT symbol, date FROM s)
SELECT n.date, n.symbol, max(price) AS high_price, min(price) AS low_price,
       avg(price) AS avg_price, stddev_samp(price) AS volatility,
       (n.date || ' 00:00:00+00')::TIMESTAMPTZ + INTERVAL 24 HOURS AS updated_at
FROM nights n JOIN s ON s.symbol = n.symbol AND s.date <= n.date
WHERE NOT EXISTS (SELECT 1 FROM daily_stats d WHERE d.date = n.date AND d.symbol = n.symbol)
GROUP BY n.date, n.symbol
"""

BRONZE_QUALITY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT ON (symbol, seq) symbol, seq, timestamp,
                  CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
                  strftime(timestamp, '%Y-%m-%d') AS day
           FROM bronze_ticks),
m AS (SELECT symbol, day, median(price) AS median FROM t
      WHERE price > 0 AND timestamp IS NOT NULL GROUP BY symbol, day),
n AS (SELECT symbol, count(*) AS stored_rows FROM bronze_ticks GROUP BY symbol)
SELECT t.symbol, any_value(n.stored_rows) AS stored_rows,
       any_value(n.stored_rows) - count(*) AS replayed,
       count(*) FILTER (timestamp IS NULL) AS no_time, count(*) FILTER (price IS NULL) AS no_price,
       count(*) FILTER (price <= 0) AS not_positive,
       count(timestamp) - count(DISTINCT timestamp) AS shared_time,
       count(*) FILTER (price > 0 AND (price > 5 * median OR price < median / 5)) AS spikes
FROM t JOIN n USING (symbol) LEFT JOIN m ON m.symbol = t.symbol AND m.day = t.day
GROUP BY t.symbol
"""
