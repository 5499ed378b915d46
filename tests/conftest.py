"""Shared Spark session and helpers that build small stores of tables for the tests."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from candlewick.session import build_session

T0 = 1735689600  # 2025-01-01T00:00:00Z in epoch seconds


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="candlewick-tests-")
    session = build_session("local[4]", "candlewick-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def utc(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=dt.timezone.utc)


def naive(seconds: float) -> dt.datetime:
    return utc(seconds).replace(tzinfo=None)


def write_table(root, name: str, columns: dict[str, list], types: dict[str, pa.DataType]) -> None:
    arrays = {k: pa.array(v, type=types[k]) for k, v in columns.items()}
    pq.write_table(pa.table(arrays), os.path.join(str(root), f"{name}.parquet"))


BRONZE_TYPES = {"seq": pa.int64(), "symbol": pa.string(), "price": pa.float64(),
                "volume": pa.float64(), "event_time": pa.int64(),
                "timestamp": pa.timestamp("us", tz="UTC")}
BACKFILL_TYPES = {"symbol": pa.string(), "price": pa.float64(), "volume": pa.float64(),
                  "timestamp": pa.timestamp("us")}
TOPIC_TYPES = {"offset": pa.int64(), "partition": pa.int32(), "timestamp": pa.timestamp("us", tz="UTC"),
               "key": pa.binary(), "value": pa.binary(), "topic": pa.string(),
               "timestampType": pa.int32()}


def write_bronze(root, rows: list[tuple]) -> None:
    """rows: (seq, symbol, price, seconds after T0 or None, volume)."""
    cols = {k: [] for k in BRONZE_TYPES}
    for seq, symbol, price, sec, volume in rows:
        cols["seq"].append(seq)
        cols["symbol"].append(symbol)
        cols["price"].append(price)
        cols["volume"].append(volume)
        cols["event_time"].append(None if sec is None else int(round((T0 + sec) * 1000)))
        cols["timestamp"].append(None if sec is None else utc(T0 + sec))
    write_table(root, "bronze_ticks", cols, BRONZE_TYPES)


def write_backfill(root, rows: list[tuple]) -> None:
    """rows: (symbol, price, volume, seconds after T0)."""
    cols = {k: [] for k in BACKFILL_TYPES}
    for symbol, price, volume, sec in rows:
        cols["symbol"].append(symbol)
        cols["price"].append(price)
        cols["volume"].append(volume)
        cols["timestamp"].append(None if sec is None else naive(T0 + sec))
    write_table(root, "backfill_ticks", cols, BACKFILL_TYPES)


def write_topic(root, values: list[tuple]) -> None:
    """values: (partition, offset, append seconds after T0, value text or None)."""
    cols = {k: [] for k in TOPIC_TYPES}
    for partition, offset, sec, value in values:
        cols["offset"].append(offset)
        cols["partition"].append(partition)
        cols["timestamp"].append(utc(T0 + sec))
        cols["key"].append(None)
        cols["value"].append(None if value is None else value.encode("utf-8"))
        cols["topic"].append("coin-ticker")
        cols["timestampType"].append(0)
    write_table(root, "tick_topic", cols, TOPIC_TYPES)


def tick_json(symbol, price, event_ms) -> str:
    import json
    return json.dumps({"symbol": symbol, "price": price, "volume": 1.0, "event_time": event_ms})
