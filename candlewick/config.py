"""Constants that define answers, gathered in one place."""

# Candle interval names and their length in seconds; any other name means 15 minutes.
INTERVAL_SECONDS = {"1m": 60, "15m": 900, "1h": 3600, "4h": 14400, "1d": 86400}
DEFAULT_INTERVAL = "15m"

# Symbol used by the chat assistant when a request names none.
DEFAULT_CHAT_SYMBOL = "BTCUSDT"
# Model label written to every chat log row, and the response logged when the model call failed.
CHAT_MODEL_LABEL = "gemini"
CHAT_ERROR_RESPONSE = "AI Error"
# Prompt sent to the language model: symbol, price with two decimals, user message.
CHAT_PROMPT_PARTS = ("Price ", ": $", ". User asks: ", ". Answer briefly.")

# Backfill: history starts here when a symbol has none (2025-01-01T00:00Z, epoch ms).
BACKFILL_DEFAULT_START_MS = 1735689600000
# A bar's successor starts one minute after it; requests fetch at most 1,000 one-minute bars.
BAR_MS = 60_000
BARS_PER_REQUEST = 1000
# A symbol is backfilled only when its history lags the clock by at least this many ms.
BACKFILL_MIN_LAG_MS = 120_000

# Source ranks used to order ticks that share a timestamp: stored backfill first, then stream.
SOURCE_BACKFILL = "backfill"
SOURCE_STREAM = "stream"

# Name of the normalised tick topic.
TICK_TOPIC = "coin-ticker"
