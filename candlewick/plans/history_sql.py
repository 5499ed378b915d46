"""DuckDB statements of the history endpoint's results, over the tables as views.

They state the answers a different way from the Spark plans: a full per-symbol time grid
left-joined to the traded buckets, with ROW_NUMBER for first and last ticks. Tests compare
the Spark results with them.
"""

# Stored ticks with their tie-break columns: backfill (rank 0) before stream (rank 1).
STORED_TICKS_SQL = """
SELECT symbol, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       epoch_us(timestamp) AS us, 1 AS rank, NULL::DOUBLE AS bp, NULL::DOUBLE AS bv, seq
FROM bronze_ticks WHERE timestamp IS NOT NULL
UNION ALL
SELECT symbol, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       epoch_us(timestamp) AS us, 0 AS rank, CASE WHEN isnan(price) THEN NULL ELSE price END AS bp,
       volume AS bv, NULL::BIGINT AS seq
FROM backfill_ticks WHERE timestamp IS NOT NULL
"""

# Conventional bars of traded buckets; {sec} is the interval in seconds.
OHLC_SQL_TEMPLATE = """
WITH t AS ({ticks}),
b AS (SELECT *, (us - (((us % ({sec}::BIGINT * 1000000)) + ({sec}::BIGINT * 1000000)) % ({sec}::BIGINT * 1000000)))
                 // 1000000 AS time FROM t),
p AS (SELECT *,
        row_number() OVER (PARTITION BY symbol, time ORDER BY us, rank, bp NULLS FIRST,
                           bv NULLS FIRST, seq) AS rf,
        row_number() OVER (PARTITION BY symbol, time ORDER BY us DESC, rank DESC, bp DESC NULLS LAST,
                           bv DESC NULLS LAST, seq DESC) AS rl
      FROM b WHERE price IS NOT NULL)
SELECT k.symbol, k.time,
       (SELECT price FROM p WHERE p.symbol = k.symbol AND p.time = k.time AND rf = 1) AS open,
       max(b.price) AS high, min(b.price) AS low,
       (SELECT price FROM p WHERE p.symbol = k.symbol AND p.time = k.time AND rl = 1) AS close
FROM (SELECT DISTINCT symbol, time FROM b) k JOIN b USING (symbol, time)
GROUP BY k.symbol, k.time
"""

# Gap-filled chained candles over a full grid; {sec} is the interval in seconds.
CANDLES_SQL_TEMPLATE = """
WITH bars AS ({ohlc}),
span AS (SELECT symbol, min(time) AS lo, max(time) AS hi FROM bars GROUP BY symbol),
grid AS (SELECT symbol, unnest(generate_series(lo, hi, {sec})) AS time FROM span),
g AS (SELECT grid.symbol, grid.time, bars.open, bars.high, bars.low, bars.close
      FROM grid LEFT JOIN bars USING (symbol, time)),
f AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY time
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf FROM g),
c AS (SELECT *, coalesce(lag(cf) OVER (PARTITION BY symbol ORDER BY time), open) AS o FROM f)
SELECT symbol, time, o AS open,
       greatest(coalesce(high, o), o, cf) AS high, least(coalesce(low, o), o, cf) AS low,
       cf AS close
FROM c WHERE cf IS NOT NULL
"""


def ohlc_sql(sec: int) -> str:
    return OHLC_SQL_TEMPLATE.format(ticks=STORED_TICKS_SQL, sec=sec)


def candles_sql(sec: int) -> str:
    return CANDLES_SQL_TEMPLATE.format(ohlc=ohlc_sql(sec), sec=sec)


OHLC_RAW_1M_SQL = ohlc_sql(60)
OHLC_RAW_15M_SQL = ohlc_sql(900)
OHLC_RAW_1H_SQL = ohlc_sql(3600)
CANDLES_1M_SQL = candles_sql(60)
CANDLES_15M_SQL = candles_sql(900)
CANDLES_1H_SQL = candles_sql(3600)
CANDLES_4H_SQL = candles_sql(14400)
CANDLES_1D_SQL = candles_sql(86400)
LAST_CANDLE_15M_SQL = f"""
WITH c AS ({CANDLES_15M_SQL})
SELECT symbol, time, open, high, low, close FROM c
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC) = 1
"""


def _latest_sql() -> str:
    from candlewick.plans.quotes_sql import LATEST_TICKS_SQL
    return LATEST_TICKS_SQL


def live_sql(sec: int) -> str:
    """Live tick per symbol with its bucket in epoch seconds."""
    width = f"({sec}::BIGINT * 1000)"
    return f"""
SELECT symbol, price AS p,
       (event_time - (((event_time % {width}) + {width}) % {width})) // 1000 AS b
FROM ({_latest_sql()})
"""


def candles_live_sql(sec: int) -> str:
    """Candles with the live tick folded in: update the last candle, append one, or start one."""
    return f"""
WITH c AS ({candles_sql(sec)}),
l AS ({live_sql(sec)}),
lc AS (SELECT symbol, max(time) AS lt FROM c GROUP BY symbol),
tk AS (SELECT DISTINCT symbol FROM ({STORED_TICKS_SQL})),
hit AS (SELECT c.*, (c.time = lc.lt AND l.p > 0 AND l.b = c.time) AS same, l.p
        FROM c JOIN lc USING (symbol) LEFT JOIN l USING (symbol)),
upd AS (SELECT symbol, time, open,
               CASE WHEN same THEN greatest(high, p) ELSE high END AS high,
               CASE WHEN same THEN least(low, p) ELSE low END AS low,
               CASE WHEN same THEN p ELSE close END AS close FROM hit),
app AS (SELECT c.symbol, l.b AS time, c.close AS open, greatest(c.close, l.p) AS high,
               least(c.close, l.p) AS low, l.p AS close
        FROM c JOIN lc ON c.symbol = lc.symbol AND c.time = lc.lt
        JOIN l ON l.symbol = c.symbol WHERE l.p > 0 AND l.b > c.time),
fresh AS (SELECT tk.symbol, l.b AS time, l.p AS open, l.p AS high, l.p AS low, l.p AS close
          FROM tk JOIN l USING (symbol)
          WHERE l.p > 0 AND NOT EXISTS (SELECT 1 FROM lc WHERE lc.symbol = tk.symbol))
SELECT * FROM upd UNION ALL SELECT * FROM app UNION ALL SELECT * FROM fresh
"""


def dashboard_sql(sec: int) -> str:
    """The dashboard variant: only a last candle in the live bucket moves, nothing is added."""
    return f"""
WITH c AS ({candles_sql(sec)}),
l AS ({live_sql(sec)}),
lc AS (SELECT symbol, max(time) AS lt FROM c GROUP BY symbol),
hit AS (SELECT c.*, (c.time = lc.lt AND l.p IS NOT NULL AND l.b = c.time) AS same, l.p
        FROM c JOIN lc USING (symbol) LEFT JOIN l USING (symbol))
SELECT symbol, time, open,
       CASE WHEN same THEN greatest(high, p) ELSE high END AS high,
       CASE WHEN same THEN least(low, p) ELSE low END AS low,
       CASE WHEN same THEN p ELSE close END AS close
FROM hit
"""


CANDLES_LIVE_1M_SQL = candles_live_sql(60)
CANDLES_LIVE_1H_SQL = candles_live_sql(3600)
CANDLES_LIVE_4H_SQL = candles_live_sql(14400)
CANDLES_LIVE_1D_SQL = candles_live_sql(86400)
HISTORY_CANDLES_LIVE_15M_SQL = candles_live_sql(900)
SYMBOL_HISTORY_15M_SQL = f"SELECT * FROM ({candles_live_sql(900)}) WHERE symbol = 'QVXUSDT'"
DASHBOARD_CANDLE_15M_SQL = dashboard_sql(900)
PRICE_DIRECTION_15M_SQL = f"""
WITH last AS ({LAST_CANDLE_15M_SQL}),
l AS ({live_sql(900)}),
s AS (SELECT last.symbol, last.time, last.open, coalesce(l.p, last.close) AS price
      FROM last LEFT JOIN l USING (symbol))
SELECT symbol, time, open, price, CASE WHEN price >= open THEN 'up' ELSE 'down' END AS direction
FROM s
"""

CANDLES_RANGE_15M_SQL = f"""
SELECT * FROM ({CANDLES_15M_SQL}) WHERE time >= 1772517600 AND time < 1772690400
"""

RETURN_CORRELATION_1H_SQL = f"""
WITH c AS ({CANDLES_1H_SQL}),
p AS (SELECT symbol, time, close, lag(close) OVER (PARTITION BY symbol ORDER BY time) AS before FROM c),
r AS (SELECT symbol, time, ln(close / before) AS change FROM p WHERE close > 0 AND before > 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.time = b.time AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
"""

MARKET_SUMMARY_24H_SQL = """
WITH t AS (
    SELECT DISTINCT ON (symbol, seq) symbol, seq, timestamp, price,
           CASE WHEN volume IS NULL OR isnan(volume) THEN 0 ELSE volume END AS volume
    FROM bronze_ticks
    WHERE timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
      AND timestamp < TIMESTAMPTZ '2026-03-09 00:00:00+00' AND price > 0 AND NOT isnan(price)),
s AS (SELECT symbol, count(*) AS trades, first(price ORDER BY timestamp, seq) AS open,
             max(price) AS high, min(price) AS low, last(price ORDER BY timestamp, seq) AS last,
             sum(volume) AS volume, sum(price * volume) AS turnover
      FROM t GROUP BY symbol)
SELECT symbol, trades, open, high, low, last, 100 * (last - open) / open AS change_pct, volume,
       turnover, CASE WHEN volume <> 0 THEN turnover / volume END AS vwap
FROM s
"""
