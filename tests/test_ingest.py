"""Trade message validation, topic records and topic decoding."""

from __future__ import annotations

import json

import pytest
from conftest import T0, tick_json, write_topic
from pyspark.sql import functions as F

from candlewick.operators import trades as TR
from candlewick.operators.latest import latest_ticks, quotes
from candlewick.plans import ingest, tables
from candlewick.plans import quotes as quote_plans
from candlewick.sources.topic import decode_ticks

# Messages made up for the test, including broken ones.
MESSAGES = [
    ('{"stream":"x","data":{"s":"AAA","p":"100.5","q":"2","T":1735689605000}}',
     ("AAA", 100.5, 2.0, 1735689605000)),
    ('{"s":"AAA","p":100.5,"q":"2","T":1735689605000,"extra":1}',
     ("AAA", 100.5, 2.0, 1735689605000)),
    ('{"data":null,"s":"AAA","p":"1","q":"1","T":1}', "missing_field"),
    ('{"s":"AAA","p":"abc","q":"1","T":1}', "bad_price"),
    ('{"s":"AAA","p":"1","T":1}', "missing_field"),
    ('{"s":null,"p":"1","q":"1","T":1}', "missing_field"),
    ("oops", "not_json"),
    ("", "not_json"),
    ('{"stream":"x","data":{"e":"aggTrade","s":"AAA","p":', "not_json"),
    ("[1, 2]", "not_json"),
    ('{"result":null,"id":11}', "missing_field"),
    ('{"s":"AAA","p":"1","q":"1,5","T":1}', "bad_volume"),
    ('{"s":"AAA","p":"","q":"1","T":1}', "bad_price"),
    ('{"s":"AAA","p":"1","q":"1","T":"17"}', "bad_time"),
    ('{"s":"AAA","p":"1","q":"1","T":null}', "missing_field"),
    ('{"s":"aaa","p":"NaN","q":"1e-3","T":7}', ("aaa", None, 0.001, 7)),
    ('  {"s": " AAA ", "p" : 2 , "q":3,"T":8}', (" AAA ", 2.0, 3.0, 8)),
]


@pytest.fixture()
def classified(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(MESSAGES)],
                               "msg_id BIGINT, body STRING")
    return TR.classify(df)


def test_each_message_gets_its_outcome(classified):
    got = {r.msg_id: r for r in classified.collect()}
    for i, (_, expected) in enumerate(MESSAGES):
        row = got[i]
        if isinstance(expected, str):
            assert row.reason == expected, (i, row)
        else:
            assert row.reason is None, (i, row)
            assert (row.symbol, row.price, row.volume, row.event_time) == expected


def test_accepted_plus_rejected_is_input(spark):
    from compare import data_dir
    root = data_dir("sf0.01")
    acc = ingest.trades_normalized(spark, root).select("msg_id")
    rej = ingest.trades_rejected(spark, root).select("msg_id")
    ids = tables.trade_messages(spark, root).select("msg_id")
    both = acc.unionByName(rej)
    assert both.count() == ids.count() == both.distinct().count()
    assert both.exceptAll(ids).count() == 0


def test_topic_records_round_trip(classified):
    recs = TR.topic_records(TR.accepted(classified)).collect()
    for r in recs:
        value = json.loads(bytes(r.value).decode("utf-8"))
        assert set(value) == {"symbol", "price", "volume", "event_time"}
        assert bytes(r.key).decode("utf-8") == value["symbol"]
    nan_row = [json.loads(bytes(r.value)) for r in recs if bytes(r.key) == b"aaa"][0]
    assert nan_row["price"] is None and nan_row["event_time"] == 7


def test_ingest_job_writes_topic_and_quarantine(spark, tmp_path, classified):
    msgs = spark.createDataFrame(
        [(i, m) for i, (m, _) in enumerate(MESSAGES)], "msg_id BIGINT, body STRING")
    ingest.ingest(spark, msgs, str(tmp_path / "quarantine"), topic_path=str(tmp_path / "topic"))
    published = ingest.published_ticks(spark, str(tmp_path / "topic"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert published.count() + quarantined.count() == len(MESSAGES)
    assert quarantined.where(F.col("reason").isNull()).count() == 0


# Topic values made up for the test, including broken ones.
TOPIC_VALUES = [
    '{"symbol": "AAA", "price": 1.5, "volume": 2, "event_time": 1000}',
    '{"symbol": "AAA", "price": "1.5", "volume": 2, "event_time": 1001}',
    '{"symbol": "AAA", "price": NaN, "volume": 2, "event_time": 1002}',
    '{"symbol": "AAA", "price": 1.5, "volume": 2}',
    '{"symbol": "AAA", "price": 1.5, "vol',
    "not json",
    '{"symbol": null, "price": 1.5, "volume": 2, "event_time": 1003}',
    '{"symbol": " aaa ", "price": 2.5, "volume": 9e-9, "event_time": 1004, "src": "ws-1"}',
]


def test_topic_decode_cases(spark, tmp_path):
    write_topic(tmp_path, [(0, i, i, v) for i, v in enumerate(TOPIC_VALUES)])
    rows = {r.offset: r for r in quote_plans.topic_decode(spark, str(tmp_path)).collect()}
    assert (rows[0].symbol, rows[0].price, rows[0].event_time) == ("AAA", 1.5, 1000)
    assert rows[0].timestamp.timestamp() == 1.0
    assert rows[1].price is None and rows[1].event_time == 1001
    assert rows[2].price is None and rows[2].symbol == "AAA"
    assert rows[3].event_time is None and rows[3].timestamp is None
    assert all(getattr(rows[4], c) is None for c in ("symbol", "price", "volume", "event_time"))
    assert rows[5].symbol is None
    assert rows[7].symbol == " aaa " and rows[7].volume == 9e-9


def test_latest_is_last_to_arrive_not_latest_trade(spark, tmp_path):
    # price 1 traded at second 60 arrives first, price 2 traded at second 30 arrives last
    write_topic(tmp_path, [
        (0, 0, 100, tick_json("AAA", 1.0, (T0 + 60) * 1000)),
        (1, 0, 200, tick_json("AAA", 2.0, (T0 + 30) * 1000)),
        (1, 1, 200, tick_json("AAA", 2.0, (T0 + 30) * 1000)),
        (0, 1, 300, '{"symbol": "", "price": 9.0, "event_time": 5}'),
        (0, 2, 300, '{"symbol": "AAA", "price": 9.0}'),
    ])
    q = {r.symbol: r for r in quote_plans.realtime_quotes(spark, str(tmp_path)).collect()}
    assert list(q) == ["AAA"]
    assert (q["AAA"].time, q["AAA"].close) == (T0 + 30, 2.0)
    latest = latest_ticks(decode_ticks(spark.read.parquet(str(tmp_path / "tick_topic.parquet"))))
    row = latest.collect()[0]
    assert (row.partition, row.offset) == (1, 1)
    assert quotes(latest).columns == ["symbol", "time", "close"]


def test_unseen_symbol_quote_is_empty(spark, tmp_path):
    write_topic(tmp_path, [(0, 0, 1, tick_json("AAA", 1.0, 1000))])
    assert quote_plans.symbol_realtime_quote(spark, str(tmp_path), "QVXUSDT").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_records_decode_to_normalized_ticks(spark, scale):
    import math
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ticks = {r.msg_id: r for r in ingest.trades_normalized(spark, root).collect()}
    records = ingest.ticks_to_topic_records(spark, root).collect()
    assert len(records) == len(ticks)
    for rec in records:
        value = json.loads(bytes(rec.value).decode("utf-8"))
        tick = ticks[rec.msg_id]
        assert bytes(rec.key).decode("utf-8") == tick.symbol == value["symbol"]
        assert value["event_time"] == tick.event_time and isinstance(value["event_time"], int)
        for field, expected in (("price", tick.price), ("volume", tick.volume)):
            got = value[field]
            assert (got is None and expected is None) or (
                expected is not None and not math.isnan(expected) and float(got) == expected)


def test_the_last_of_a_repeated_key_counts(spark):
    body = '{"s": "AAA", "p": "1", "p": "2", "q": "1", "T": 5}'
    frame = spark.createDataFrame([(1, body)], "msg_id BIGINT, body STRING")
    row = TR.classify(frame).first()
    assert (row["reason"], row["price"]) == (None, 2.0)


def test_text_after_the_first_value_is_not_ignored(spark, tmp_path):
    trade = '{"s": "AAA", "p": "1", "q": "2", "T": 5}'
    bodies = [trade, f"{trade} {trade}", f"{trade}, {trade}", f"{trade}}}", f"{trade}], [{trade}", f"\n {trade} "]
    frame = spark.createDataFrame(list(enumerate(bodies)), "msg_id BIGINT, body STRING")
    found = {row["msg_id"]: row["reason"] for row in TR.classify(frame).collect()}
    assert found == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: None}
    tick = tick_json("AAA", 1.5, 7)
    values = [tick, f"{tick} {tick}", f"{tick},{tick}", '{"symbol": 7, "x": {"symbol": "B"}, "event_time": 9}']
    write_topic(tmp_path, [(0, place, place, value) for place, value in enumerate(values)])
    rows = {row["offset"]: (row["symbol"], row["price"], row["event_time"])
            for row in quote_plans.topic_decode(spark, str(tmp_path)).collect()}
    assert rows == {0: ("AAA", 1.5, 7), 1: (None,) * 3, 2: (None,) * 3, 3: (None, None, 9)}
