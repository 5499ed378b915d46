"""Candles: hand-sized golden cases, overlay branches, laws and DuckDB comparisons."""

from __future__ import annotations

import pytest
from conftest import T0, tick_json, write_backfill, write_bronze, write_topic
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators.latest import latest_ticks
from candlewick.plans import history, tables
from candlewick.plans import history_sql as S

# Ticks with ties, a null last price, trailing and leading unpriced buckets.
GOLDEN_TICKS = [
    (1, "AAA", 100.0, 5, 1.0), (2, "AAA", 105.0, 20, 1.0), (3, "AAA", 102.0, 50, 1.0),
    (4, "AAA", 110.0, 60, 1.0), (5, "AAA", 108.0, 60, 1.0), (6, "AAA", 95.0, 250, 1.0),
    (7, "AAA", None, 270, 1.0), (8, "AAA", None, 310, 1.0), (9, "BBB", 10.0, 5, 1.0),
    (10, "CCC", None, 0, 1.0), (11, "CCC", 7.0, 60, 1.0),
]
GOLDEN_1M = [
    ("AAA", 0, 100.0, 105.0, 100.0, 102.0), ("AAA", 60, 102.0, 110.0, 102.0, 108.0),
    ("AAA", 120, 108.0, 108.0, 108.0, 108.0), ("AAA", 180, 108.0, 108.0, 108.0, 108.0),
    ("AAA", 240, 108.0, 108.0, 95.0, 95.0), ("AAA", 300, 95.0, 95.0, 95.0, 95.0),
    ("BBB", 0, 10.0, 10.0, 10.0, 10.0), ("CCC", 60, 7.0, 7.0, 7.0, 7.0),
]


def rel(rows):
    """Candle times relative to T0, rows sorted."""
    return sorted((r[0], r[1] - T0, *r[2:]) for r in rows)


@pytest.fixture()
def golden_root(tmp_path):
    write_bronze(tmp_path, GOLDEN_TICKS)
    write_backfill(tmp_path, [])
    write_topic(tmp_path, [])
    return str(tmp_path)


def test_golden_one_minute_candles(spark, golden_root):
    rows = [tuple(r) for r in history.candles_1m(spark, golden_root).collect()]
    assert rel(rows) == sorted(GOLDEN_1M)


def test_golden_matches_duckdb(spark, golden_root):
    from compare import assert_same, duck_rows
    spark_rows = history.candles_1m(spark, golden_root).collect()
    duck = duck_rows(golden_root, S.CANDLES_1M_SQL, ["bronze_ticks", "backfill_ticks"])
    assert_same(spark_rows, duck, "golden candles")


def test_raw_bars_keep_unpriced_buckets(spark, golden_root):
    rows = {(r.symbol, r.time - T0): r for r in history.ohlc_raw_1m(spark, golden_root).collect()}
    assert rows[("AAA", 300)].open is None and rows[("AAA", 300)].close is None
    assert rows[("CCC", 0)].high is None
    # the tie at second 60: seq 4 first, seq 5 last
    assert rows[("AAA", 60)].open == 110.0 and rows[("AAA", 60)].close == 108.0
    assert ("AAA", 120) not in rows


def test_backfill_orders_before_stream_and_by_price(spark, tmp_path):
    write_bronze(tmp_path, [(1, "AAA", 50.0, 10, 1.0)])
    write_backfill(tmp_path, [("AAA", 40.0, 2.0, 10), ("AAA", 30.0, 5.0, 10),
                              ("AAA", 30.0, 1.0, 10)])
    write_topic(tmp_path, [])
    row = history.ohlc_raw_1m(spark, str(tmp_path)).collect()[0]
    assert (row.open, row.high, row.low, row.close) == (30.0, 50.0, 30.0, 50.0)


def _live_root(tmp_path, live):
    write_bronze(tmp_path, GOLDEN_TICKS)
    write_backfill(tmp_path, [])
    values = [(0, i, 1000 + i, tick_json(sym, price, int((T0 + sec) * 1000)))
              for i, (sym, sec, price) in enumerate(live)]
    write_topic(tmp_path, values)
    return str(tmp_path)


OVERLAY_CASES = [
    # live tick, rollover last candles of AAA, same-bucket last candle, direction
    (("AAA", 330, 99.0), [(300, 95.0, 99.0, 95.0, 99.0)], (300, 95.0, 99.0, 95.0, 99.0), "up"),
    (("AAA", 305, 97.0), [(300, 95.0, 97.0, 95.0, 97.0)], (300, 95.0, 97.0, 95.0, 97.0), "up"),
    (("AAA", 500, 90.0), [(300, 95.0, 95.0, 95.0, 95.0), (480, 95.0, 95.0, 90.0, 90.0)],
     (300, 95.0, 95.0, 95.0, 95.0), "down"),
    (("AAA", 100, 500.0), [(300, 95.0, 95.0, 95.0, 95.0)], (300, 95.0, 95.0, 95.0, 95.0), "up"),
    (("AAA", 330, 0.0), [(300, 95.0, 95.0, 95.0, 95.0)], (300, 95.0, 95.0, 0.0, 0.0), "down"),
]


@pytest.mark.parametrize("live,rollover_tail,same_bucket_last,direction", OVERLAY_CASES)
def test_overlay_branches(spark, tmp_path, live, rollover_tail, same_bucket_last, direction):
    root = _live_root(tmp_path, [live])
    rolled = sorted((r.time - T0, r.open, r.high, r.low, r.close)
                    for r in history.candles_live_1m(spark, root).collect() if r.symbol == "AAA")
    assert rolled[:5] == [(t, *v) for t, *v in [(r[1], *r[2:]) for r in GOLDEN_1M[:5]]]
    assert rolled[5:] == rollover_tail
    assert not any(t in (360, 420) for t, *_ in rolled)
    dash = sorted((r.time - T0, r.open, r.high, r.low, r.close)
                  for r in spark_dash(spark, root) if r.symbol == "AAA")
    assert dash[-1] == same_bucket_last and len(dash) == 6
    label = {r.symbol: r for r in history_direction(spark, root)}
    assert label["AAA"].direction == direction


def _chained_and_live(spark, root, sec):
    chained = C.chain(C.ohlc(tables.ticks(spark, root), sec))
    return chained, latest_ticks(tables.topic_ticks(spark, root))


def spark_dash(spark, root):
    chained, live = _chained_and_live(spark, root, 60)
    return C.expand(chained, 60, live, C.OVERLAY_SAME_BUCKET).collect()


def history_direction(spark, root):
    chained, live = _chained_and_live(spark, root, 60)
    return C.price_direction(chained, live).collect()


def test_overlay_symbol_without_candles(spark, tmp_path):
    # DDD has a stored tick without a price; EEE has no stored ticks at all.
    write_bronze(tmp_path, GOLDEN_TICKS + [(20, "DDD", None, 3, 1.0)])
    write_backfill(tmp_path, [])
    write_topic(tmp_path, [(0, 0, 900, tick_json("DDD", 5.0, (T0 + 10) * 1000)),
                           (0, 1, 901, tick_json("EEE", 5.0, (T0 + 10) * 1000))])
    rows = [r for r in history.candles_live_1m(spark, str(tmp_path)).collect()
            if r.symbol in ("DDD", "EEE")]
    assert [(r.symbol, r.time - T0, r.open, r.high, r.low, r.close) for r in rows] == \
        [("DDD", 0, 5.0, 5.0, 5.0, 5.0)]
    assert not [r for r in spark_dash(spark, str(tmp_path)) if r.symbol in ("DDD", "EEE")]


def test_long_gap_is_filled_in_chunks(spark, tmp_path):
    gap = (C.GAP_CHUNK * 2 + 7) * 60
    write_bronze(tmp_path, [(1, "AAA", 1.0, 0, 1.0), (2, "AAA", 2.0, gap, 1.0)])
    write_backfill(tmp_path, [])
    rows = history.candles_1m(spark, str(tmp_path)).orderBy("time").collect()
    assert len(rows) == C.GAP_CHUNK * 2 + 8
    assert [r.time - T0 for r in rows] == list(range(0, gap + 60, 60))
    assert rows[-1].open == 1.0 and rows[-1].close == 2.0


@pytest.mark.parametrize("interval", ["1m", "15m", "1h", "4h", "1d"])
def test_candles_match_duckdb(spark, interval):
    from compare import assert_same, data_dir, duck_rows
    root = data_dir("sf0.01")
    sec = history.interval_seconds(interval)
    spark_rows = history.history(spark, root, interval, overlay=C.OVERLAY_NONE).collect()
    duck = duck_rows(root, S.candles_sql(sec), ["bronze_ticks", "backfill_ticks"])
    assert_same(spark_rows, duck, f"candles {interval}")


@pytest.mark.parametrize("query,sql", [(history.ohlc_raw_15m, S.OHLC_RAW_15M_SQL),
                                       (history.last_candle_15m, S.LAST_CANDLE_15M_SQL)])
def test_bars_match_duckdb_on_odd_tables(spark, query, sql):
    import os

    from compare import assert_same, duck_rows
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(query(spark, root).collect(),
                duck_rows(root, sql, ["bronze_ticks", "backfill_ticks"]), query.__name__)


def test_candle_laws(spark):
    from compare import data_dir
    root = data_dir("sf0.01")
    df = history.candles_15m(spark, root)
    bad = df.where((F.col("low") > F.least("open", "close"))
                   | (F.col("high") < F.greatest("open", "close"))).count()
    assert bad == 0
    from pyspark.sql import Window
    w = Window.partitionBy("symbol").orderBy("time")
    chained = df.withColumn("prev", F.lag("close").over(w)).withColumn("gap", F.col("time") - F.lag("time").over(w))
    assert chained.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("open"))).count() == 0
    assert chained.where(F.col("gap").isNotNull() & (F.col("gap") != 900)).count() == 0


def test_repartitioning_input_changes_nothing(spark):
    from compare import data_dir, normalise
    root = data_dir("sf0.001")
    ticks = tables.ticks(spark, root)
    a = C.candles(ticks, 900).collect()
    b = C.candles(ticks.repartition(13, "seq"), 900).collect()
    assert normalise(a) == normalise(b)


def test_symbol_history_reads_only_that_symbol(spark):
    from compare import data_dir
    root = data_dir("sf0.01")
    df = history.symbol_history_15m(spark, root, "QVXUSDT")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,QVXUSDT)" in plan or \
        "EqualTo(symbol,QVXUSDT)" in plan
    assert {r.symbol for r in df.collect()} == {"QVXUSDT"}
    whole = history.history_candles_live_15m(spark, root).where("symbol = 'QVXUSDT'")
    from compare import normalise
    assert normalise(whole.collect()) == normalise(df.collect())


def test_candle_plans_use_no_python(spark):
    from compare import data_dir
    plan = history.history_candles_live_15m(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("block", [1, 2, 3])
def test_segmented_chain_equals_one_block(spark, golden_root, block):
    from compare import data_dir, normalise
    for root in (golden_root, data_dir("sf0.001")):
        bars = C.ohlc(tables.ticks(spark, root), 60)
        small = C.expand(C.chain_segmented(bars, 60, block_buckets=block), 60)
        whole = C.expand(C.chain(bars), 60)
        assert normalise(small.collect()) == normalise(whole.collect())
    live = history.history(spark, data_dir("sf0.001"), "1m", segmented=True).collect()
    plain = history.history(spark, data_dir("sf0.001"), "1m").collect()
    assert normalise(live) == normalise(plain)
