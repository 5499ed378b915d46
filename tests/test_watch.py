"""Streams that remember earlier records, over several micro-batches and restarts, against plain loops."""

from __future__ import annotations

from collections import defaultdict

import pytest
from compare import assert_same, data_dir
from conftest import T0, tick_json, utc
from pyspark.sql import functions as F

from candlewick.operators import trades as TR
from candlewick.plans import quotes, tables
from candlewick.schemas import TOPIC_RECORD_SCHEMA, TRADE_MESSAGE_SCHEMA
from candlewick.sources.store import stream_parquet
from candlewick.sources.topic import decode_ticks
from candlewick.streaming import bursts, once, unpublished
from candlewick.streaming.common import run

HOUR = 3600


def accepted(spark, root) -> list:
    return (TR.classify(tables.trade_messages(spark, root), "received_at").where("reason IS NULL")
            .orderBy("msg_id").collect())


def payload(row) -> tuple:
    return row["symbol"], row["price"], row["volume"], row["event_time"]


def without_repeats(rows) -> list[tuple]:
    seen, kept = defaultdict(list), []
    for row in rows:
        at, trade = row["received_at"].timestamp(), (row["symbol"], row["trade_id"])
        if row["trade_id"] is None or all(abs(at - earlier) > HOUR for earlier in seen[trade]):
            kept.append((row["msg_id"], row["trade_id"], *payload(row)))
        seen[trade].append(at)
    return kept


def lost(rows, records) -> list[tuple]:
    sent = defaultdict(list)
    for record in records:
        sent[payload(record)].append(record["arrived_at"].timestamp())
    return [(row["msg_id"], row["received_at"], *payload(row)) for row in rows
            if all(abs(row["received_at"].timestamp() - at) > HOUR for at in sent[payload(row)])]


def runs(rows) -> list[tuple]:
    times = defaultdict(list)
    for row in rows:
        if row["symbol"] and row["event_time"] is not None:
            times[row["symbol"]].append(row["event_time"])
    found = []
    for symbol, marks in times.items():
        end = None
        for at in sorted(marks):
            if end is None or at - end > 300_000:
                found.append([symbol, at, at, 0, None if end is None else at - end])
            end = found[-1][2] = at
            found[-1][3] += 1
    return [tuple(row) for row in found]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, scale):
    root = data_dir(scale)
    rows = accepted(spark, root)
    published = decode_ticks(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{root}/published_ticks.parquet"))
    assert_same(once.stream_trades_once(spark, root).collect(), without_repeats(rows))
    assert_same(unpublished.stream_unpublished_trades(spark, root).collect(), lost(rows, published.collect()))
    assert_same(bursts.stream_trading_bursts(spark, root).collect(), runs(quotes.topic_decode(spark, root).collect()))


def land(spark, folder: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def message(msg_id: int, at: float, number, price="1.5", symbol="AAA") -> tuple:
    """A trade message made up for the test."""
    body = f'{{"s":"{symbol}","p":"{price}","q":"2","T":{(T0 + int(at)) * 1000},"a":{number}}}'
    return msg_id, utc(T0 + at), body


def record(offset: int, at: float, text: str) -> tuple:
    return None, text.encode(), "ticks", 0, offset, utc(T0 + at), 0


def test_repeats_are_known_across_restarts(spark, tmp_path):
    folder, out = str(tmp_path / "messages"), str(tmp_path / "out")
    big = 2**60 + 1
    parts = [
        [message(1, 0, 7), message(2, 10, "null"), message(3, 10, "null"), message(4, 20, big)],
        [message(5, HOUR, 7), message(6, HOUR + 1, big + 1), message(7, HOUR + 2, 7, symbol="BBB")],
        [message(8, 2 * HOUR, 7, price="9"), message(9, 2 * HOUR + 30, big)],
        [message(10, 3 * HOUR + 1, 7), message(11, 9 * HOUR, 7)],
        [message(12, 9 * HOUR + 5, 7), message(13, 9 * HOUR, 8), message(14, 9 * HOUR, 8)],
    ]
    for part in parts:
        land(spark, folder, part, TRADE_MESSAGE_SCHEMA)
        run(once.start(stream_parquet(spark, folder, TRADE_MESSAGE_SCHEMA, 1), out, f"{out}/cp", available_now=True))
    found = {row["msg_id"]: row["trade_id"] for row in once.read_trades(spark, out).collect()}
    assert found == {1: 7, 2: None, 3: None, 4: big, 6: big + 1, 7: 7, 9: big, 10: 7, 11: 7, 13: 8}
    sent = spark.read.parquet(f"{out}/topic")
    assert sorted(row["msg_id"] for row in sent.collect()) == sorted(found)


def test_memory_has_no_more_rows_for_more_trades(spark, tmp_path):
    folder, out = str(tmp_path / "messages"), str(tmp_path / "out")
    trades = 3 * once.SLOTS
    for sent in range(2):
        land(spark, folder, [message(sent * trades + i, i, 5000 * i, symbol=f"S{i % 7}") for i in range(trades)],
             TRADE_MESSAGE_SCHEMA)
        query = once.start(stream_parquet(spark, folder, TRADE_MESSAGE_SCHEMA, 1), out, f"{out}/cp", available_now=True)
        run(query)
        assert 0 < max(progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress) <= once.SLOTS
        assert sorted(row["msg_id"] for row in once.read_trades(spark, out).collect()) == list(range(trades))


def test_lost_trades_are_told_once_their_hour_is_over(spark, tmp_path):
    folder, topic, out = (str(tmp_path / name) for name in ("messages", "topic", "out"))

    def watch() -> list[int]:
        run(unpublished.start(stream_parquet(spark, folder, TRADE_MESSAGE_SCHEMA, 1),
                              stream_parquet(spark, topic, TOPIC_RECORD_SCHEMA, 1), out, f"{out}/cp", True))
        return sorted(row["msg_id"] for row in unpublished.read_unpublished(spark, out).collect())

    def tick(at: int, price) -> str:
        return tick_json("AAA", price, (T0 + at) * 1000).replace('"volume": 1.0', '"volume": 2')

    # 1 is sent twice, 2 never, 3 too late, 4 without a price.
    land(spark, folder, [message(1, 0, 1), message(2, 1, 2), message(3, 2, 3), message(4, 3, 4, price="NaN")],
         TRADE_MESSAGE_SCHEMA)
    land(spark, topic, [record(0, 1, tick(0, 1.5)), record(1, 2, tick(0, 1.5))], TOPIC_RECORD_SCHEMA)
    assert watch() == []
    land(spark, topic, [record(2, HOUR + 3, tick(2, 1.5)), record(3, HOUR + 3, tick(3, None))], TOPIC_RECORD_SCHEMA)
    assert watch() == []
    land(spark, folder, [message(5, 5 * HOUR, 5)], TRADE_MESSAGE_SCHEMA)
    land(spark, topic, [record(4, 5 * HOUR, "{}")], TOPIC_RECORD_SCHEMA)
    assert watch() == [2, 3]
    unpublished.close(spark, out)
    assert watch() == [2, 3, 5]
    assert watch() == [2, 3, 5]


def test_a_late_tick_joins_two_bursts(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    changed = []
    for offset, times in enumerate([[0, 100, 500, 2000], [2100], [300]]):
        land(spark, topic, [record(10 * offset + i, 0, tick_json("AAA", 1.0, at * 1000))
                            for i, at in enumerate(times)], TOPIC_RECORD_SCHEMA)
        run(bursts.start(stream_parquet(spark, topic, TOPIC_RECORD_SCHEMA, 1), out, f"{out}/cp", True))
        last = spark.read.parquet(f"{out}/changed").where(F.col("batch_id") == offset)
        changed.append(sorted((row["start_ms"] // 1000, row["end_ms"] // 1000, row["records"]) for row in last.collect()))
    assert changed == [[(0, 100, 2), (500, 500, 1), (2000, 2000, 1)], [(2000, 2100, 2)],
                       [(0, 500, 4), (2000, 2100, 2)]]
    assert_same(bursts.current_bursts(spark, out).collect(),
                [("AAA", 0, 500_000, 4, None), ("AAA", 2_000_000, 2_100_000, 2, 1_500_000)])
