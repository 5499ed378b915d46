"""Trades brought back into outages, against a plain search."""

from __future__ import annotations

from collections import defaultdict

import pytest
from compare import assert_same, data_dir

from candlewick.plans import ingest, repair, tables
from candlewick.sources.store import bronze_ticks


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trades_return_into_outages_once(spark, tmp_path, scale):
    root, appended = data_dir(scale), str(tmp_path / "appended")
    path = f"{root}/bronze_ticks.parquet"
    times = defaultdict(set)
    for row in bronze_ticks(spark, path).where("timestamp IS NOT NULL").collect():
        times[row["symbol"]].add(row["timestamp"])
    want = []
    for trade in ingest.bronze_rebuild(spark, root).collect():
        stored = times[trade["symbol"]]
        start = max((time for time in stored if time <= trade["timestamp"]), default=None)
        end = min((time for time in stored if time >= trade["timestamp"]), default=None)
        if start and end and start < trade["timestamp"] < end and (end - start).total_seconds() > 300:
            want.append((*trade, start, end))

    def run(paths):
        return repair.repair_outages(spark, bronze_ticks(spark, paths), tables.trade_messages(spark, root),
                                     tables.configured_symbols(spark, root), appended)

    assert want
    assert_same(run([path]).collect(), want)
    assert bronze_ticks(spark, appended).count() == len(want)
    assert run([path, appended]).count() == 0
    assert bronze_ticks(spark, appended).count() == len(want)
