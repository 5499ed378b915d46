"""DuckDB statements of trade message validation, over the tables as views."""

# Classification of every message: the trade is data's value when the key is present.
CLASSIFIED_SQL = """
WITH m AS (SELECT msg_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                               THEN body::JSON END AS o FROM trade_messages),
t AS (SELECT msg_id, o,
             CASE WHEN json_exists(o, '$.data') THEN json_extract(o, '$.data') ELSE o END AS tr
      FROM m),
f AS (SELECT msg_id, o, json_type(tr) AS tt,
             json_type(tr, '$.s') AS st, json_type(tr, '$.p') AS pt, json_type(tr, '$.q') AS qt,
             json_type(tr, '$.T') AS tt2, json_type(tr, '$.a') AS a_type, json_extract(tr, '$.a') AS av,
             json_extract_string(tr, '$.s') AS s, json_extract_string(tr, '$.p') AS p,
             json_extract_string(tr, '$.q') AS q, json_extract(tr, '$.T') AS tv
      FROM t),
c AS (SELECT *,
        pt IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR (pt = 'VARCHAR' AND (
          regexp_full_match(p, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*')
          OR regexp_full_match(p, '\\s*[+-]?([nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\\s*')))
          AS p_ok,
        qt IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR (qt = 'VARCHAR' AND (
          regexp_full_match(q, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*')
          OR regexp_full_match(q, '\\s*[+-]?([nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\\s*')))
          AS q_ok
      FROM f)
SELECT msg_id,
       CASE WHEN o IS NULL THEN 'not_json'
            WHEN tt IS DISTINCT FROM 'OBJECT' OR st IS DISTINCT FROM 'VARCHAR'
                 OR pt IS NULL OR pt = 'NULL' OR qt IS NULL OR qt = 'NULL'
                 OR tt2 IS NULL OR tt2 = 'NULL' THEN 'missing_field'
            WHEN NOT p_ok THEN 'bad_price'
            WHEN NOT q_ok THEN 'bad_volume'
            WHEN tt2 NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_time' END AS reason,
       s AS symbol, CASE WHEN lower(trim(p)) = 'nan' THEN NULL ELSE trim(p)::DOUBLE END AS price,
       CASE WHEN lower(trim(q)) = 'nan' THEN NULL ELSE trim(q)::DOUBLE END AS volume,
       tv::BIGINT AS event_time,
       CASE WHEN a_type IN ('BIGINT', 'UBIGINT') THEN av::BIGINT END AS trade_id
FROM c
"""

TRADES_REJECTED_SQL = f"SELECT msg_id, reason FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL"

TRADES_NORMALIZED_SQL = f"""
SELECT msg_id, symbol, price, volume, event_time FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL
"""

BRONZE_REBUILD_SQL = f"""
SELECT msg_id, trade_id, symbol, price, volume, event_time,
       make_timestamptz(event_time * 1000) AS timestamp
FROM ({CLASSIFIED_SQL})
WHERE reason IS NULL AND symbol IN (SELECT upper(symbol) FROM watchlist)
QUALIFY trade_id IS NULL
        OR row_number() OVER (PARTITION BY symbol, trade_id ORDER BY msg_id) = 1
"""
