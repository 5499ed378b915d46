"""Random tick sets: Spark candles and overlay equal a direct Python statement of the rules."""

from __future__ import annotations

import math
import tempfile

from conftest import T0, tick_json, write_backfill, write_bronze, write_topic
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators import candles as C
from candlewick.plans import history

SEC = 60
prices = st.one_of(st.none(), st.just(float("nan")), st.just(0.0),
                   st.integers(1, 50).map(float))
times = st.one_of(st.none(), st.integers(-200, 700).map(lambda s: s / 4))
bronze_rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), prices, times), max_size=25)
backfill_rows = st.lists(st.tuples(st.sampled_from(["A", "B"]), prices.filter(lambda p: p is not None),
                                   st.integers(0, 3).map(float), times.filter(lambda t: t is not None)),
                         max_size=10)
live_rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), prices,
                               st.integers(-300, 1200)), max_size=4)


def brute_candles(bronze, backfill):
    ticks = []
    for seq, (sym, price, t) in enumerate(bronze):
        if t is not None:
            ticks.append((sym, int(round((T0 + t) * 1_000_000)), (1, 0.0, 0.0, seq), price))
    for sym, price, volume, t in backfill:
        p = None if price is None or math.isnan(price) else price
        ticks.append((sym, int(round((T0 + t) * 1_000_000)), (0, -1e300 if p is None else p, volume, 0),
                      price))
    out = {}
    for sym in sorted({t[0] for t in ticks}):
        mine = sorted((t for t in ticks if t[0] == sym), key=lambda t: (t[1], t[2]))
        buckets = {}
        for _, us, _, price in mine:
            b = (us // (SEC * 1_000_000)) * SEC
            good = price is not None and not math.isnan(price)
            buckets.setdefault(b, []).extend([price] if good else [])
        lo, hi = min(buckets), max(buckets)
        carried, rows = None, []
        for b in range(lo, hi + SEC, SEC):
            ps = buckets.get(b, [])
            close = ps[-1] if ps else carried
            if close is None:
                continue
            open_ = carried if carried is not None else ps[0]
            rows.append((b, open_, max(ps + [open_, close]), min(ps + [open_, close]), close))
            carried = close
        out[sym] = rows
    return out


def brute_overlay(candles, has_ticks, live):
    result = []
    for sym in sorted(has_ticks):
        rows = list(candles.get(sym, []))
        tick = live.get(sym)
        if tick is not None:
            p, b = tick
            if p is not None and p > 0:
                if not rows:
                    rows = [(b, p, p, p, p)]
                else:
                    t, o, h, lo, c = rows[-1]
                    if b == t:
                        rows[-1] = (t, o, max(h, p), min(lo, p), p)
                    elif b > t:
                        rows.append((b, c, max(c, p), min(c, p), p))
        result.extend((sym, *r) for r in rows)
    return sorted(result)


def _rows(df):
    return sorted((r.symbol, r.time, r.open, r.high, r.low, r.close) for r in df.collect())


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(bronze=bronze_rows, backfill=backfill_rows, live=live_rows)
def test_candles_and_overlay_match_rules(spark, bronze, backfill, live):
    root = tempfile.mkdtemp(prefix="props-")
    write_bronze(root, [(i, s, p, t, 1.0) for i, (s, p, t) in enumerate(bronze)])
    write_backfill(root, backfill)
    values, last = [], {}
    for i, (sym, price, t) in enumerate(live):
        p = None if price is not None and math.isnan(price) else price
        values.append((0, i, 1000 + i, tick_json(sym, price, (T0 + t) * 1000)))
        last[sym] = (p, T0 + (t // SEC) * SEC)
    write_topic(root, values)
    expected = brute_candles(bronze, backfill)
    flat = sorted((s, *r) for s, rows in expected.items() for r in rows)
    assert _rows(history.history(spark, root, "1m", overlay=C.OVERLAY_NONE)) == flat
    timed = {s for s, _, t in bronze if t is not None} | {s for s, *_ in backfill}
    assert _rows(history.history(spark, root, "1m")) == brute_overlay(expected, timed, last)
