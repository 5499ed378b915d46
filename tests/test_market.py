"""Market reports and the candle store against plain loops over the same ticks."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from compare import assert_same, data_dir
from conftest import T0, utc
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import trends as T
from candlewick.plans import candle_store, history, market, tables

SCALES = ["sf0.001", "odd"]


def by_symbol(rows) -> dict[str, list]:
    found = defaultdict(list)
    for row in rows:
        found[row["symbol"]].append(row)
    return found


def streamed(spark, root) -> list:
    """Rows of the streamed store, each arrival number once."""
    rows = spark.read.parquet(f"{root}/bronze_ticks.parquet").collect()
    return list({row["seq"]: row for row in rows}.values())


def traded(rows) -> list:
    return [row for row in rows if row["timestamp"] and row["price"] and row["price"] > 0]


def volume_of(row, negative=True) -> float:
    volume = row["volume"]
    return 0.0 if volume is None or math.isnan(volume) or (volume < 0 and not negative) else volume


@pytest.mark.parametrize("scale", SCALES)
def test_volumes_and_their_subtotals(spark, scale):
    root = data_dir(scale)
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for row in traded(streamed(spark, root)):
        at = utc(row["timestamp"].timestamp())
        symbol, date, hour = row["symbol"], at.strftime("%Y-%m-%d"), at.hour
        for key in ((symbol, date, hour), (symbol, date, None), (symbol, None, None), (None, date, None), (None,) * 3):
            total = sums[key]
            total[0] += 1
            total[1] += volume_of(row)
            total[2] += row["price"] * volume_of(row)
    want = [(*key, n, volume if key[0] is not None else None, turnover)
            for key, (n, volume, turnover) in sums.items()]
    assert_same(market.volume_report(spark, root).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_price_beside_the_hour_before_every_trade(spark, scale):
    root = data_dir(scale)
    want = []
    for rows in by_symbol(traded(streamed(spark, root))).values():
        for row in rows:
            near = [other for other in rows if 0 <= (row["timestamp"] - other["timestamp"]).total_seconds() < 3600]
            volume = sum(volume_of(other, False) for other in near)
            turnover = sum(other["price"] * volume_of(other, False) for other in near)
            want.append((row["seq"], row["symbol"], row["timestamp"], row["price"],
                         turnover / volume if volume else None))
    assert_same(market.trade_vwap_1h(spark, root).collect(), want)


@pytest.mark.parametrize("block", [1, 7, T.BLOCK_CANDLES])
def test_moving_averages_for_any_block(spark, tmp_path, block):
    history.candles_15m(spark, data_dir("odd")).select("symbol", "time", "close").write.parquet(f"{tmp_path}/closes")
    closes = spark.read.parquet(f"{tmp_path}/closes")
    if block < 10:  # many blocks: a part of the symbols is enough
        closes = closes.where(F.col("symbol") < "F")
    want = []
    for rows in by_symbol(closes.collect()).values():
        averages = None
        for row in sorted(rows, key=lambda row: row["time"]):
            averages = [row["close"]] * 2 if averages is None else [
                old + 2 / (n + 1) * (row["close"] - old) for n, old in zip((12, 26), averages)]
            want.append((*row, *averages))
    assert_same(T.moving_averages(closes, 900, (12, 26), block).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_price_bands_are_within_a_percent_of_the_ranks(spark, scale):
    root = data_dir(scale)
    days = defaultdict(list)
    for row in tables.ticks(spark, root).where("source = 'backfill'").collect() + streamed(spark, root):
        if row["timestamp"] and row["price"] is not None and not math.isnan(row["price"]):
            days[row["symbol"], int(row["timestamp"].timestamp() // 86400)].append(row["price"])
    found = {(row["symbol"], row["date"]): row for row in market.price_band_7d(spark, root).collect()}
    assert len(found) == len(days)
    for symbol, day in days:
        prices = sorted(price for back in range(7) for price in days.get((symbol, day - back), []))
        row = found[symbol, utc(day * 86400).strftime("%Y-%m-%d")]
        assert row["prices"] == len(prices) and prices[0] <= row["low"] <= row["mid"] <= row["high"] <= prices[-1]
        for name, share in market.BAND.items():
            assert sum(price < row[name] for price in prices) <= (share + 0.01) * len(prices)
            assert sum(price <= row[name] for price in prices) >= (share - 0.01) * len(prices)


@pytest.mark.parametrize("scale", SCALES)
def test_refreshed_candles_equal_a_full_recompute(spark, tmp_path, scale):
    root, path = data_dir(scale), str(tmp_path / "store")
    stored, new = tables.ticks(spark, root), candle_store.arrived_ticks(spark, root)
    candle_store.create_candle_store(spark, stored, path, 900)
    before = {tuple(row) for row in history.candles_15m(spark, root).collect()}
    changed = candle_store.refresh_candle_store(spark, stored.unionByName(new), new, path, 900).collect()
    after = C.candles(stored.unionByName(new), 900).collect()
    kept = spark.read.parquet(f"{path}/candles").select(C.CANDLE_COLUMNS).collect()
    assert_same(kept, after)
    assert_same(changed, [row for row in after if tuple(row) not in before])
    none = candle_store.refresh_candle_store(spark, stored.unionByName(new), new.limit(0), path, 900)
    again = candle_store.refresh_candle_store(spark, stored.unionByName(new), new, path, 900)
    assert none.count() == again.count() == 0


def test_days_without_changed_candles_are_not_written(spark, tmp_path):
    schema = "source STRING, seq BIGINT, symbol STRING, price DOUBLE, volume DOUBLE, event_time BIGINT, " \
             "timestamp TIMESTAMP, arrived_at TIMESTAMP, partition INT"

    def ticks(*rows):
        return spark.createDataFrame([("stream", seq, "AAA", price, 1.0, 0, utc(T0 + at), None, None)
                                      for seq, at, price in rows], schema)

    stored, path = ticks((1, 0, 5.0), (2, 90_000, 6.0), (3, 180_000, 7.0)), str(tmp_path / "store")
    candle_store.create_candle_store(spark, stored, path, 900)

    def files():
        return {day: os.listdir(f"{path}/candles/{day}") for day in os.listdir(f"{path}/candles") if "=" in day}

    before, late = files(), ticks((4, 95_000, 6.5))
    changed = candle_store.refresh_candle_store(spark, stored.unionByName(late), late, path, 900).collect()
    assert min(row["time"] for row in changed) == T0 + 94_500
    assert max(row["time"] for row in changed) == T0 + 180_000
    assert [day for day, names in files().items() if names == before[day]] == ["day=2025-01-01"]
