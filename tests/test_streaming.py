"""Streams over several micro-batches and restarts equal their batch forms."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from candlewick.operators import candles as C
from candlewick.plans import ingest, quotes, tables
from candlewick.sources.topic import read_landed_topic
from candlewick.sources.store import stream_parquet
from candlewick.schemas import TRADE_MESSAGE_SCHEMA
from candlewick.streaming import bronze, common, feed
from candlewick.streaming import quotes as stream_quotes
from candlewick.streaming.common import run


def _split(source: str, folder, parts: int) -> list[tuple[str, str]]:
    """Cut a table into files staged beside ``folder``, to be moved in one at a time."""
    table = pq.read_table(source)
    staging = f"{folder}-staging"
    os.makedirs(folder, exist_ok=True)
    os.makedirs(staging, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        staged = os.path.join(staging, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), staged)
        paths.append((staged, os.path.join(str(folder), f"part-{i}.parquet")))
    return paths


def _publish(paths, upto):
    for staged, final in paths[:upto]:
        if os.path.exists(staged):
            os.rename(staged, final)


def _root():
    from compare import data_dir
    return data_dir("sf0.01")


def test_bronze_stream_survives_restart(spark, tmp_path):
    from compare import normalise
    root = _root()
    parts = _split(os.path.join(root, "tick_topic.parquet"), tmp_path / "topic", 3)
    configured = tables.configured_symbols(spark, root)
    out, cp = str(tmp_path / "bronze"), str(tmp_path / "cp")
    _publish(parts, 1)
    run(bronze.start(read_landed_topic(spark, str(tmp_path / "topic"), True, 1), configured,
                     out, cp, available_now=True))
    first = bronze.read_bronze_output(spark, out).count()
    _publish(parts, 3)
    run(bronze.start(read_landed_topic(spark, str(tmp_path / "topic"), True, 1), configured,
                     out, cp, available_now=True))
    after = bronze.read_bronze_output(spark, out).collect()
    run(bronze.start(read_landed_topic(spark, str(tmp_path / "topic"), True, 1), configured,
                     out, cp, available_now=True))
    again = bronze.read_bronze_output(spark, out).collect()
    batch = bronze.stored_rows(read_landed_topic(spark, os.path.join(root, "tick_topic.parquet")),
                               configured).select(bronze.BRONZE_COLUMNS).collect()
    assert 0 < first < len(after)
    assert normalise(after) == normalise(batch) == normalise(again)
    assert len({(r.partition, r.offset) for r in after}) == len(after)


def test_latest_quotes_and_candles_equal_batch(spark, tmp_path):
    from compare import assert_same
    root = _root()
    parts = _split(os.path.join(root, "tick_topic.parquet"), tmp_path / "topic", 4)
    for start, read, name in ((stream_quotes.start_latest, stream_quotes.current_quotes, "q"),
                              (stream_quotes.start_live_candles, stream_quotes.current_candles, "c")):
        changes, cp = str(tmp_path / f"{name}-changes"), str(tmp_path / f"{name}-cp")
        for upto in (2, 4):
            _publish(parts, upto)
            run(start(read_landed_topic(spark, str(tmp_path / "topic"), True, 1), changes, cp, True))
        if name == "q":
            assert_same(read(spark, changes).collect(),
                        quotes.realtime_quotes(spark, root).collect(), "stream quotes")
        else:
            from compare import duck_rows
            from candlewick.plans.quotes_sql import STREAM_LIVE_CANDLES_1M_SQL
            assert_same(read(spark, changes).collect(),
                        duck_rows(root, STREAM_LIVE_CANDLES_1M_SQL, ["tick_topic"]), "stream candles")


def test_trade_feed_stream_equals_batch_across_restart(spark, tmp_path):
    from compare import normalise
    root = _root()
    parts = _split(os.path.join(root, "trade_messages.parquet"), tmp_path / "msgs", 3)
    out, cp = str(tmp_path / "feed"), str(tmp_path / "feed-cp")
    for upto in (1, 3, 3):
        _publish(parts, upto)
        msgs = stream_parquet(spark, str(tmp_path / "msgs"), TRADE_MESSAGE_SCHEMA, 1)
        run(feed.start(msgs, out, cp, available_now=True))
    got = feed.read_accepted(spark, out).collect()
    assert normalise(got) == normalise(ingest.trades_normalized(spark, root).collect())
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert rejected + len(got) == tables.trade_messages(spark, root).count()


def test_watermarked_live_candles_drop_only_late_ticks(spark, tmp_path):
    from conftest import T0, tick_json, write_topic
    topic = str(tmp_path / "topic")
    os.makedirs(topic)

    def land(part: int) -> None:
        """Files come in order of their times, which are equal when written within one clock tick."""
        os.utime(tmp_path / "tick_topic.parquet", (T0 + part, T0 + part))
        os.rename(tmp_path / "tick_topic.parquet", os.path.join(topic, f"part-{part}.parquet"))

    # Ticks made up for the test: the first file moves the watermark to second 540.
    write_topic(tmp_path, [
        (0, 0, 10, tick_json("AAA", 1.0, (T0 + 10) * 1000)),
        (0, 1, 20, tick_json("AAA", 3.0, (T0 + 20) * 1000)),
        (0, 2, 700, tick_json("AAA", 2.0, (T0 + 600) * 1000)),
    ])
    land(0)
    # Then a tick on time, and a tick far behind the watermark. Late rows are filtered against
    # the previous batch's watermark, so the late one comes a batch later.
    write_topic(tmp_path, [(0, 3, 800, tick_json("AAA", 5.0, (T0 + 610) * 1000))])
    land(1)
    write_topic(tmp_path, [(0, 4, 900, tick_json("AAA", 9.0, (T0 + 30) * 1000))])
    land(2)
    changes = str(tmp_path / "changes")
    run(stream_quotes.start_live_candles(read_landed_topic(spark, topic, True, 1), changes,
                                         str(tmp_path / "cp"), True, watermark="1 minute"))
    candles = {r.time - T0: (r.open, r.high, r.low, r.close)
               for r in stream_quotes.current_candles(spark, changes).collect()}
    assert candles == {0: (1.0, 3.0, 1.0, 3.0), 600: (2.0, 5.0, 2.0, 5.0)}
    unbounded = stream_quotes.live_candle_state(read_landed_topic(spark, topic, True, 1), 60)
    run(common.changelog_sink(unbounded, str(tmp_path / "all"), str(tmp_path / "cp2"), "all", True,
                              stream_quotes.CANDLE_STATE_SCHEMA, ["symbol", "time"], fold_every=2))
    assert len(os.listdir(f"{tmp_path}/all-folded")) == 2  # the folded rows and the log
    kept = {r.time - T0: r.high for r in stream_quotes.current_candles(spark, str(tmp_path / "all")).collect()}
    assert kept == {0: 9.0, 600: 5.0}


def test_folded_changelog_keeps_the_state(spark, tmp_path):
    schema, path = "symbol STRING, price DOUBLE", str(tmp_path / "changes")
    batches = [[("A", 1.0), ("B", 1.0)], [("A", 2.0)], [("C", 3.0)], [("A", 4.0)]]

    def state():
        changes = common.read_changelog(spark, path, schema)
        rows = common.final_state(changes, ["symbol"], ["price"]).collect()
        return {row["symbol"]: row["price"] for row in rows}, changes.count()

    for batch_id, rows in enumerate(batches):
        common.write_changes(spark.createDataFrame(rows, schema), path, batch_id)
        if batch_id in (1, 2):
            common.fold_changelog(spark, path, schema, ["symbol"], batch_id)
            common.write_changes(spark.createDataFrame(rows, schema), path, batch_id)  # a replay
    assert state() == ({"A": 4.0, "B": 1.0, "C": 3.0}, 4)
    assert sorted(os.listdir(path)) == ["since=0", "since=2", "since=3"]
