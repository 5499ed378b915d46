"""DuckDB statements of the topic decode and latest-price results, over the tables as views.

DuckDB's JSON reader has no NaN literal, so the statements turn a bare NaN value into null
first, which is what the decode gives for NaN.
"""

TOPIC_DECODE_SQL = """
WITH r AS (SELECT partition, "offset", timestamp AS arrived,
                  regexp_replace(decode(value), ':\\s*NaN\\s*([,}])', ': null\\1', 'g') AS v
           FROM tick_topic),
o AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM r)
SELECT partition, "offset",
       CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END
         AS symbol,
       CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(j, '$.price')::DOUBLE END AS price,
       CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(j, '$.volume')::DOUBLE END AS volume,
       CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(j, '$.event_time')::BIGINT END AS event_time,
       arrived
FROM o
"""

LATEST_TICKS_SQL = f"""
WITH d AS ({TOPIC_DECODE_SQL})
SELECT symbol, price, event_time, partition, "offset" FROM d
WHERE symbol IS NOT NULL AND symbol <> '' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol
                           ORDER BY arrived DESC, partition DESC, "offset" DESC) = 1
"""

REALTIME_QUOTES_SQL = f"""
SELECT symbol, event_time // 1000 AS time, price AS close FROM ({LATEST_TICKS_SQL})
"""

SYMBOL_REALTIME_QUOTE_SQL = f"""
SELECT time, close FROM ({REALTIME_QUOTES_SQL}) WHERE symbol = 'QVXUSDT'
"""

TOPIC_DECODE_COLUMNS_SQL = f"""
SELECT partition, "offset", symbol, price, volume, event_time,
       CASE WHEN event_time IS NOT NULL THEN make_timestamptz(event_time * 1000) END AS timestamp
FROM ({TOPIC_DECODE_SQL})
"""

STREAM_LIVE_CANDLES_1M_SQL = f"""
WITH d AS ({TOPIC_DECODE_SQL}),
c AS (SELECT *, (event_time - (event_time % 60000 + 60000) % 60000) // 1000 AS time FROM d
      WHERE symbol IS NOT NULL AND symbol <> '' AND event_time IS NOT NULL),
p AS (SELECT *, row_number() OVER w1 AS rf, row_number() OVER w2 AS rl FROM c
      WHERE price IS NOT NULL
      WINDOW w1 AS (PARTITION BY symbol, time ORDER BY event_time, arrived, partition, "offset"),
             w2 AS (PARTITION BY symbol, time
                    ORDER BY event_time DESC, arrived DESC, partition DESC, "offset" DESC))
SELECT k.symbol, k.time,
       (SELECT price FROM p WHERE p.symbol = k.symbol AND p.time = k.time AND rf = 1) AS open,
       max(c.price) AS high, min(c.price) AS low,
       (SELECT price FROM p WHERE p.symbol = k.symbol AND p.time = k.time AND rl = 1) AS close
FROM (SELECT DISTINCT symbol, time FROM c) k JOIN c USING (symbol, time)
GROUP BY k.symbol, k.time
"""

STREAM_BRONZE_SQL = f"""
SELECT partition, "offset", symbol, price, volume, event_time, timestamp
FROM ({TOPIC_DECODE_COLUMNS_SQL})
WHERE symbol IN (SELECT upper(symbol) FROM watchlist)
"""

TOPIC_LATENESS_SQL = f"""
WITH d AS ({TOPIC_DECODE_SQL}),
c AS (SELECT symbol, epoch_us(arrived) // 1000 - event_time AS lag FROM d
      WHERE symbol IS NOT NULL AND symbol <> '' AND event_time IS NOT NULL)
SELECT symbol, count(*) AS records, count(*) FILTER (WHERE lag > 60000) AS late_records,
       max(lag) AS max_lag_ms
FROM c GROUP BY symbol
"""

CHAT_PRICE_AT_QUESTION_SQL = f"""
WITH d AS ({TOPIC_DECODE_SQL}),
q AS (SELECT request_id, received_at, coalesce(symbol, 'BTCUSDT') AS symbol FROM chat_requests)
SELECT q.request_id, q.symbol, coalesce(d.price, 0) AS price, d.event_time AS tick_time,
       d.arrived AS arrived_at
FROM q LEFT JOIN d ON d.symbol = q.symbol AND d.symbol <> '' AND d.event_time IS NOT NULL
                      AND d.arrived <= q.received_at
QUALIFY row_number() OVER (PARTITION BY q.request_id
                           ORDER BY d.arrived DESC NULLS LAST, d.partition DESC, d."offset" DESC) = 1
"""
