"""Backfill thresholds, windows, bar pages, merging and the whole job."""

from __future__ import annotations

import datetime as dt

from conftest import T0, naive, write_backfill

from candlewick.operators import backfill as B
from candlewick.plans import backfill as plans
from candlewick.sources.store import backfill_ticks

T0_MS = T0 * 1000
NOW = T0_MS + 150_000_000


def _history(spark, last_ms):
    rows = [] if last_ms is None else [("AAA", 1.0, 1.0, naive(last_ms / 1000))]
    return spark.createDataFrame(rows, "symbol STRING, price DOUBLE, volume DOUBLE, timestamp TIMESTAMP")


def _windows(spark, last_ms):
    configured = spark.createDataFrame([("AAA",)], "symbol STRING")
    resume = B.resume_points(configured, _history(spark, last_ms), default_start_ms=T0_MS)
    return [(r.k, r.window_start_ms, r.window_end_ms)
            for r in B.windows(B.due(resume, NOW), NOW).orderBy("k").collect()]


def test_windows_without_history(spark):
    assert _windows(spark, None) == [(0, T0_MS, T0_MS + 60_000_000),
                                     (1, T0_MS + 60_000_000, T0_MS + 120_000_000),
                                     (2, T0_MS + 120_000_000, NOW)]


def test_exactly_two_minutes_behind_is_due(spark):
    assert _windows(spark, NOW - 180_000) == [(0, NOW - 120_000, NOW)]
    assert _windows(spark, NOW - 179_999) == []


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, sym, start, dt.datetime(2025, 1, 1, 0, 0, i, tzinfo=dt.timezone.utc), body)
         for i, (sym, start, body) in enumerate(rows)],
        "page_id BIGINT, symbol STRING, start_ms BIGINT, fetched_at TIMESTAMP, body STRING")


def test_pages_to_ticks(spark):
    pages = _pages(spark, [
        ("aaa", T0_MS, f'[[{T0_MS},"1","3","0.5","2","10"]]'),
        ("aaa", T0_MS, "[]"),
        ("aaa", T0_MS, '{"code":-1,"msg":"rate limit"}'),
        ("aaa", T0_MS, "junk"),
        ("aaa", T0_MS, f'[[{T0_MS + 60000},"1","3","0.5","x","10"], 5, [{T0_MS + 120000},"1","1","1","4","5"]]'),
    ])
    bars = B.explode_pages(pages)
    assert sorted((r.page_id, r.pos) for r in bars.collect()) == [(0, 0), (4, 0), (4, 2)]
    ticks = sorted((r.page_id, r.pos, r.symbol, r.event_time, r.price, r.volume)
                   for r in B.bars_to_ticks(bars).collect())
    assert ticks == [(0, 0, "AAA", T0_MS, 2.0, 10.0), (4, 2, "AAA", T0_MS + 120000, 4.0, 5.0)]
    assert bars.where("page_id = 0").collect()[0].bar == [str(T0_MS), "1", "3", "0.5", "2", "10"]


def test_bar_items_stay_as_the_page_writes_them(spark):
    escapes = "\\n" * 100_000
    pages = _pages(spark, [
        ("aaa", 0, '[[1, "3.10", 3.10, 1e5, null, true, "a\\"b 5", ""], "[1,2]", {"a": [1]}, [-0.50]]'),
        ("aaa", 0, "[[01]]"), ("aaa", 0, f'[["{escapes}"]]')])
    found = {(row["page_id"], row["pos"]): row["bar"] for row in B.explode_pages(pages).collect()}
    assert found == {(0, 0): ["1", "3.10", "3.10", "1e5", None, "true", 'a"b 5', ""],
                     (0, 3): ["-0.50"], (2, 0): ["\n" * 100_000]}


def test_stored_rows_win_and_earliest_page_wins(spark):
    pages = _pages(spark, [
        ("AAA", T0_MS, f'[[{T0_MS},"1","1","1","7","1"],[{T0_MS + 60000},"1","1","1","8","1"]]'),
        ("AAA", T0_MS, f'[[{T0_MS + 60000},"1","1","1","9","1"]]'),
    ])
    stored = spark.createDataFrame([("AAA", 1.0, 1.0, naive(T0))],
                                   "symbol STRING, price DOUBLE, volume DOUBLE, timestamp TIMESTAMP")
    out = B.merge(B.first_fetched(B.bars_to_ticks(B.explode_pages(pages))), stored).collect()
    assert [(r.event_time, r.price) for r in out] == [(T0_MS + 60000, 8.0)]


def test_second_run_adds_nothing(spark, tmp_path):
    write_backfill(tmp_path, [("AAA", 1.0, 1.0, -120)])
    configured = spark.createDataFrame([("AAA",), ("BBB",)], "symbol STRING")
    pages = _pages(spark, [("AAA", T0_MS - 60000,
                            f'[[{T0_MS - 60000},"1","1","1","5","1"],[{T0_MS},"1","1","1","6","1"]]')])
    history = [str(tmp_path / "backfill_ticks.parquet"), str(tmp_path / "appended")]
    first = plans.run_backfill(spark, configured, history, plans.landed(pages), str(tmp_path / "appended"),
                               T0_MS + 600_000)
    assert sorted(r.event_time for r in backfill_ticks(spark, str(tmp_path / "appended")).collect()) == \
        [T0_MS - 60000, T0_MS]
    assert first.count() == 2
    plans.run_backfill(spark, configured, history, plans.landed(pages), str(tmp_path / "appended"), T0_MS + 600_000)
    assert backfill_ticks(spark, str(tmp_path / "appended")).count() == 2


def test_page_chain_follows_successors(spark):
    pages = _pages(spark, [
        ("AAA", T0_MS, f'[[{T0_MS},"1","1","1","1","1"],[{T0_MS + 60000},"1","1","1","1","1"]]'),
        ("AAA", T0_MS + 120000, f'[[{T0_MS + 120000},"1","1","1","1","1"]]'),
        ("AAA", T0_MS + 180000, f'[[{T0_MS + 180000},"1","1","1","1","1"]]'),
        ("AAA", T0_MS + 120000, f'[[{T0_MS + 120000},"1","1","1","1","1"]]'),
        ("BBB", T0_MS, f'[[{T0_MS},"1","1","1","1","1"]]'),
        ("AAA", T0_MS + 900000, f'[[{T0_MS + 900000},"1","1","1","1","1"]]'),
        ("AAA", T0_MS + 960000, "[]"),
    ])
    from candlewick.operators.chains import rank_chains
    from pyspark.sql import functions as F
    summary = B.page_summaries(pages)
    p, q = summary.alias("p"), summary.alias("q")
    edges = (p.join(q, (F.col("p.symbol") == F.col("q.symbol"))
                    & (F.col("q.start_ms") == F.col("p.last_open_ms") + 60000))
             .select(F.col("p.page_id").alias("src"), F.col("q.page_id").alias("dst")))
    ranked = {r.id: (r.head, r.step) for r in rank_chains(summary.select(F.col("page_id").alias("id")), edges).collect()}
    assert ranked == {0: (0, 0), 1: (0, 1), 2: (0, 2), 4: (4, 0), 5: (5, 0)}


def test_missing_tails_are_requested_window_by_window(spark, tmp_path):
    write_backfill(tmp_path, [("AAA", 1.0, 1.0, -60)])
    configured = spark.createDataFrame([("AAA",)], "symbol STRING")
    history, now_ms = [str(tmp_path / "backfill_ticks.parquet"), str(tmp_path / "new")], T0_MS + 2500 * 60_000
    asked = []

    def fetch(windows):
        """Stands for an exchange: one bar at the start of every requested window."""
        rows = windows.orderBy("k").collect()
        asked.append([(row["window_start_ms"], row["window_end_ms"]) for row in rows])
        return _pages(spark, [(row["symbol"], row["window_start_ms"],
                               f'[[{row["window_start_ms"]},"1","1","1","2","3"]]') for row in rows] or
                      [("AAA", T0_MS, "[]")])

    first = plans.run_backfill(spark, configured, history, fetch, str(tmp_path / "new"), now_ms)
    starts = [T0_MS, T0_MS + 60_000_000, T0_MS + 120_000_000]
    assert asked == [list(zip(starts, [*starts[1:], now_ms]))]
    assert sorted(row["event_time"] for row in first.collect()) == starts
    again = plans.run_backfill(spark, configured, history, fetch, str(tmp_path / "new"), starts[-1] + 60_000)
    assert again.count() == 0 and asked[1] == []


def test_only_a_lone_array_is_a_page_of_bars(spark):
    bodies = ['[[1,"2"]] junk', '[[1,"2"]], [[3]]', '[[1,"2"]]], [[[3]]', '{"code": 1}', "[]", ' [[1,"2"]] \n']
    rows = B.explode_pages(_pages(spark, [("AAA", place, body) for place, body in enumerate(bodies)])).collect()
    assert [(row["start_ms"], row["bar"]) for row in rows] == [(5, ["1", "2"])]
