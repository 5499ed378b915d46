"""DuckDB statements of the backfill results, over the tables as views."""

CONFIGURED_SQL = "SELECT DISTINCT upper(symbol) AS symbol FROM watchlist"

BACKFILL_RESUME_POINTS_SQL = f"""
WITH cfg AS ({CONFIGURED_SQL}),
last AS (SELECT symbol, max(timestamp) AS ts FROM backfill_ticks
         WHERE timestamp IS NOT NULL GROUP BY symbol)
SELECT cfg.symbol, last.ts IS NOT NULL AS has_history,
       coalesce(epoch_us(last.ts) // 1000 + 60000, 1735689600000) AS start_ms
FROM cfg LEFT JOIN last USING (symbol)
"""


def due_sql(resume_sql: str, now_ms: int) -> str:
    return f"""
WITH r AS ({resume_sql})
SELECT symbol, start_ms, ({now_ms} - start_ms) // 60000 AS missing_minutes
FROM r WHERE {now_ms} - start_ms >= 120000
"""


def windows_sql(resume_sql: str, now_ms: int) -> str:
    return f"""
WITH d AS ({due_sql(resume_sql, now_ms)}),
k AS (SELECT symbol, start_ms,
             unnest(generate_series(0, ({now_ms} - 1 - start_ms) // 60000000)) AS k FROM d)
SELECT symbol, start_ms, k::INT AS k, start_ms + k * 60000000 AS window_start_ms,
       least(start_ms + (k + 1) * 60000000, {now_ms}) AS window_end_ms
FROM k
"""


BACKFILL_DUE_SQL = due_sql(BACKFILL_RESUME_POINTS_SQL, 1772409600000)
BACKFILL_WINDOWS_SQL = f"""
SELECT symbol, k, window_start_ms, window_end_ms
FROM ({windows_sql(BACKFILL_RESUME_POINTS_SQL, 1772409600000)})
"""

STORE_RESUME_POINTS_SQL = f"""
WITH cfg AS ({CONFIGURED_SQL}),
t AS (SELECT symbol, epoch_us(timestamp) AS us FROM bronze_ticks
      UNION ALL SELECT symbol, epoch_us(timestamp) FROM backfill_ticks),
last AS (SELECT symbol, max(us) AS us FROM t WHERE us IS NOT NULL GROUP BY symbol)
SELECT cfg.symbol, coalesce(last.us // 1000 + 60000, 1735689600000) AS start_ms
FROM cfg LEFT JOIN last USING (symbol)
"""
RESTART_CATCHUP_WINDOWS_SQL = windows_sql(STORE_RESUME_POINTS_SQL, 1773014520000)

# Bars of pages whose body is a JSON array, items as text.
BAR_PAGES_EXPLODED_SQL = """
WITH p AS (SELECT page_id, symbol, body FROM bar_pages
           WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT page_id, symbol, body, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM p)
SELECT page_id, symbol, pos::INT AS pos,
       json_transform(json_extract(body, '$[' || pos || ']'), '["VARCHAR"]') AS bar
FROM e WHERE json_type(json_extract(body, '$[' || pos || ']')) = 'ARRAY'
"""

BARS_TO_TICKS_SQL = f"""
WITH b AS ({BAR_PAGES_EXPLODED_SQL})
SELECT page_id, pos, upper(symbol) AS symbol, bar[1]::BIGINT AS event_time,
       make_timestamptz(bar[1]::BIGINT * 1000) AS timestamp,
       bar[5]::DOUBLE AS price, bar[6]::DOUBLE AS volume
FROM b
WHERE regexp_full_match(trim(bar[1]), '-?[0-9]+')
  AND regexp_full_match(trim(bar[5]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(trim(bar[6]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""

BACKFILL_MERGE_SQL = f"""
WITH f AS (SELECT t.*, p.fetched_at FROM ({BARS_TO_TICKS_SQL}) t JOIN bar_pages p USING (page_id)),
firsts AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY symbol, timestamp
                                                       ORDER BY fetched_at, page_id, pos) = 1)
SELECT symbol, timestamp, event_time, price, volume FROM firsts x
WHERE NOT EXISTS (SELECT 1 FROM backfill_ticks s
                  WHERE s.symbol = x.symbol AND s.timestamp::TIMESTAMPTZ = x.timestamp)
"""

BACKFILL_HISTORY_SQL = f"""
WITH d AS ({BACKFILL_DUE_SQL}),
f AS (SELECT t.*, p.fetched_at FROM ({BARS_TO_TICKS_SQL}) t JOIN bar_pages p USING (page_id)
      JOIN d ON d.symbol = t.symbol
      WHERE t.event_time >= d.start_ms AND t.event_time < 1772409600000),
firsts AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY symbol, timestamp
                                                       ORDER BY fetched_at, page_id, pos) = 1)
SELECT symbol, timestamp, event_time, price, volume FROM firsts x
WHERE NOT EXISTS (SELECT 1 FROM backfill_ticks s
                  WHERE s.symbol = x.symbol AND s.timestamp::TIMESTAMPTZ = x.timestamp)
"""

# Chains by recursion over successor links, a different route from pointer jumping.
BACKFILL_PAGE_CHAIN_SQL = """
WITH RECURSIVE usable AS (
  SELECT page_id, symbol, start_ms, fetched_at,
         json_array_length(body)::INT AS n, body FROM bar_pages
  WHERE json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0),
bars AS (
  SELECT page_id, count(*)::INT AS bars,
         arg_max(json_extract_string(body, '$[' || pos || '][0]')::BIGINT, pos) AS last_open_ms
  FROM (SELECT page_id, body, unnest(range(n)) AS pos FROM usable)
  WHERE json_type(json_extract(body, '$[' || pos || ']')) = 'ARRAY'
  GROUP BY page_id),
kept AS (
  SELECT u.page_id, u.symbol, u.start_ms, b.last_open_ms, b.bars FROM usable u JOIN bars b USING (page_id)
  QUALIFY row_number() OVER (PARTITION BY u.symbol, u.start_ms ORDER BY u.fetched_at, u.page_id) = 1),
heads AS (
  SELECT k.* FROM kept k WHERE NOT EXISTS (
    SELECT 1 FROM kept p WHERE p.symbol = k.symbol AND p.last_open_ms + 60000 = k.start_ms)),
walk AS (
  SELECT symbol, page_id, page_id AS head_page_id, 0 AS step, start_ms, last_open_ms, bars FROM heads
  UNION ALL
  SELECT k.symbol, k.page_id, w.head_page_id, w.step + 1, k.start_ms, k.last_open_ms, k.bars
  FROM walk w JOIN kept k ON k.symbol = w.symbol AND k.start_ms = w.last_open_ms + 60000)
SELECT symbol, page_id, head_page_id, step, start_ms, last_open_ms, bars FROM walk
"""

BACKFILL_GAPS_SQL = """
WITH m AS (SELECT DISTINCT symbol,
                  epoch_us(timestamp) // 1000 - (epoch_us(timestamp) // 1000) % 60000 AS minute_ms
           FROM backfill_ticks WHERE timestamp IS NOT NULL),
n AS (SELECT symbol, minute_ms,
             lead(minute_ms) OVER (PARTITION BY symbol ORDER BY minute_ms) AS next_ms FROM m)
SELECT symbol, minute_ms + 60000 AS gap_start_ms, next_ms AS gap_end_ms,
       (next_ms - minute_ms) // 60000 - 1 AS missing_minutes
FROM n WHERE next_ms - minute_ms > 60000
"""
