"""Physical plans: no Python per row, filters reach the scans, joins of per-symbol tables broadcast."""

from __future__ import annotations

import pytest
from compare import data_dir

from candlewick.plans import backfill, chat, history, ingest, quotes, storage

PURE_QUERIES = [
    history.candles_1m, history.candles_15m, history.ohlc_raw_15m, history.last_candle_15m,
    history.history_candles_live_15m, history.dashboard_candle_15m, history.price_direction_15m,
    quotes.topic_decode, quotes.latest_ticks, quotes.realtime_quotes, ingest.trades_normalized,
    ingest.trades_rejected, ingest.ticks_to_topic_records, storage.bronze_scan,
    
    backfill.backfill_windows, backfill.bars_to_ticks,
    backfill.backfill_merge, chat.chat_context, chat.chat_assistant,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PURE_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, f"{query.__name__} runs Python: {marker}"


@pytest.mark.parametrize("query,fragment", [
    (history.symbol_history_15m, "EqualTo(symbol,QVXUSDT)"),
])
def test_symbol_filters_reach_the_scan(spark, query, fragment):
    text = plan_text(query(spark, data_dir("sf0.01")))
    assert "PushedFilters" in text and fragment in text


def test_live_ticks_are_broadcast_after_measuring(spark):
    df = history.candles_live_1m(spark, data_dir("sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
