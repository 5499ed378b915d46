"""Fixed schemas of the stored tables and of the canonical tick."""

# Streamed ticks. Those written by the bronze stream arrived in the order of arrived_at, partition
# and seq (their offset); where the first two are missing, seq alone is the order.
BRONZE_SCHEMA = ("seq BIGINT, symbol STRING, price DOUBLE, volume DOUBLE, "
                 "event_time BIGINT, timestamp TIMESTAMP, arrived_at TIMESTAMP, partition INT")
# Backfilled history; the zone-less stored timestamp is read as a UTC instant. Parts written
# by this engine also carry event_time and seq.
BACKFILL_SCHEMA = ("symbol STRING, price DOUBLE, volume DOUBLE, event_time BIGINT, "
                   "timestamp TIMESTAMP, seq BIGINT")
TOPIC_RECORD_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                       "timestamp TIMESTAMP, timestampType INT")
TOPIC_VALUE_SCHEMA = "symbol STRING, price DOUBLE, volume DOUBLE, event_time BIGINT"
TRADE_MESSAGE_SCHEMA = "msg_id BIGINT, received_at TIMESTAMP, body STRING"
BAR_PAGE_SCHEMA = "page_id BIGINT, symbol STRING, start_ms BIGINT, fetched_at TIMESTAMP, body STRING"
WATCHLIST_SCHEMA = "symbol STRING, added_at TIMESTAMP"
GOLD_SCHEMA = ("date STRING, symbol STRING, high_price DOUBLE, low_price DOUBLE, avg_price DOUBLE, "
               "volatility DOUBLE, updated_at TIMESTAMP")
CHAT_REQUEST_SCHEMA = ("request_id BIGINT, received_at TIMESTAMP, user_id STRING, symbol STRING, "
                       "message STRING")
CHAT_REPLY_SCHEMA = "request_id BIGINT, model STRING, response STRING, replied_at TIMESTAMP"

# One stored tick from either store, as every operator sees it.
TICK_SCHEMA = ("source STRING, seq BIGINT, symbol STRING, price DOUBLE, volume DOUBLE, "
               "event_time BIGINT, timestamp TIMESTAMP, arrived_at TIMESTAMP, partition INT")
