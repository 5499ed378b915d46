"""Reading stores: skipped junk, missing columns, absent folders."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import T0, utc

from candlewick.sources.store import bronze_ticks, read_parquet, stored_ticks
from candlewick.plans.storage import import_history_file
from candlewick.schemas import BRONZE_SCHEMA, TICK_SCHEMA


def test_junk_and_missing_columns(spark, tmp_path):
    store = tmp_path / "bronze" / "symbol=AAA"
    store.mkdir(parents=True)
    pq.write_table(pa.table({"seq": [1], "price": [1.0], "volume": [1.0],
                             "event_time": [T0 * 1000],
                             "timestamp": pa.array([utc(T0)], pa.timestamp("us", tz="UTC"))}),
                   store / "part-0.parquet")
    pq.write_table(pa.table({"seq": [2], "price": [2.0], "volume": [1.0],
                             "timestamp": pa.array([utc(T0 + 1)], pa.timestamp("us", tz="UTC"))}),
                   store / "part-1.parquet")
    (store / "part-2.parquet").write_bytes(b"not parquet at all")
    rows = sorted(bronze_ticks(spark, str(tmp_path / "bronze")).collect(), key=lambda r: r.seq)
    assert [(r.seq, r.symbol, r.event_time) for r in rows] == [(1, "AAA", T0 * 1000), (2, "AAA", None)]


def test_absent_or_empty_store_is_empty(spark, tmp_path):
    missing = stored_ticks(spark, str(tmp_path / "nope"), str(tmp_path / "none"))
    assert missing.count() == 0
    assert missing.schema.simpleString() == spark.createDataFrame([], TICK_SCHEMA).schema.simpleString()
    (tmp_path / "empty").mkdir()
    assert read_parquet(spark, str(tmp_path / "empty"), BRONZE_SCHEMA).count() == 0


def test_import_keeps_every_row(spark, tmp_path):
    from conftest import write_backfill
    write_backfill(tmp_path, [("AAA", 1.0, 1.0, 0), ("AAA", 1.0, 1.0, 0), ("BBB", float("nan"), 2.0, 60)])
    import_history_file(spark, str(tmp_path / "backfill_ticks.parquet"), str(tmp_path / "hist"))
    assert sorted(os.listdir(tmp_path / "hist"))[-2:] == ["symbol=AAA", "symbol=BBB"]
    rows = read_parquet(spark, str(tmp_path / "hist"),
                        "symbol STRING, price DOUBLE, volume DOUBLE, event_time BIGINT, "
                        "timestamp TIMESTAMP, seq BIGINT").collect()
    assert len(rows) == 3 and {r.seq for r in rows} == {-1}
    assert {r.event_time for r in rows} == {T0 * 1000, (T0 + 60) * 1000}
    assert [r.price for r in rows if r.symbol == "BBB"] == [None]


def test_import_reads_nanosecond_history(spark, tmp_path):
    table = pa.table({"symbol": ["AAA", "AAA"], "price": [1.0, 2.0], "volume": [1.0, 2.0],
                      "timestamp": pa.array([T0 * 10**9 + 123456789, None], pa.timestamp("ns"))})
    pq.write_table(table, tmp_path / "history.parquet", version="2.6", coerce_timestamps=None)
    import_history_file(spark, str(tmp_path / "history.parquet"), str(tmp_path / "hist"))
    rows = sorted(read_parquet(spark, str(tmp_path / "hist"),
                               "symbol STRING, price DOUBLE, event_time BIGINT, timestamp TIMESTAMP, "
                               "seq BIGINT").collect(), key=lambda r: r.price)
    assert rows[0].event_time == T0 * 1000 + 123
    assert rows[0].timestamp == utc(T0 + 0.123456).replace(tzinfo=None)
    assert rows[1].timestamp is None and rows[1].seq == -1
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong", "false") == "false"
