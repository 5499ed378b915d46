"""DuckDB statements of the chat tables, over the tables as views."""

CHAT_LOG_APPEND_SQL = """
WITH r AS (SELECT request_id, response FROM chat_replies WHERE response IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY request_id
                                      ORDER BY replied_at DESC, response ASC) = 1)
SELECT q.request_id AS id, coalesce(q.user_id, 'anonymous') AS user_id,
       coalesce(q.symbol, 'BTCUSDT') AS symbol_context, q.message,
       coalesce(r.response, 'AI Error') AS response, 'gemini' AS model_used,
       q.received_at AS timestamp
FROM chat_requests q LEFT JOIN r USING (request_id)
"""


def _latest_sql() -> str:
    from candlewick.plans.quotes_sql import LATEST_TICKS_SQL
    return LATEST_TICKS_SQL


CHAT_CONTEXT_SQL = f"""
WITH l AS ({_latest_sql()}),
q AS (SELECT request_id, coalesce(symbol, 'BTCUSDT') AS symbol, message FROM chat_requests),
p AS (SELECT q.request_id, q.symbol, coalesce(l.price, 0.0) AS price, q.message
      FROM q LEFT JOIN l USING (symbol))
SELECT request_id, symbol, price,
       'Price ' || symbol || ': $' || format('{{:,.2f}}', price) || '. User asks: ' || message
       || '. Answer briefly.' AS prompt
FROM p
"""

CHAT_SERVICE_REPORT_SQL = """
SELECT strftime(q.received_at, '%Y-%m-%d') AS date, r.model,
       count(DISTINCT q.request_id) AS questions, count(r.request_id) AS calls,
       count(r.request_id) FILTER (r.response IS NULL) AS failed,
       avg((epoch_us(r.replied_at) - epoch_us(q.received_at)) / 1000)
           FILTER (r.response IS NOT NULL) AS mean_answer_ms
FROM chat_requests q LEFT JOIN chat_replies r USING (request_id)
GROUP BY ALL
"""
