"""Jobs that are repeated, interrupted or given damaged files, and tables stored as folders."""

import json

import pytest
from pyspark.sql import functions as F

from candlewick.operators.trades import classify
from candlewick.schemas import GOLD_SCHEMA
from candlewick.sources.store import stream_parquet
from candlewick.sources.topic import decode_ticks


def gold_rows(spark, *rows):
    """Rows of (symbol, high price), all of one date."""
    frame = spark.createDataFrame([(symbol, float(high)) for symbol, high in rows],
                                  "symbol STRING, high_price DOUBLE")
    return frame.select("symbol", "high_price", F.lit(1.0).alias("low_price"),
                        F.lit(1.0).alias("avg_price"), F.lit(0.0).alias("volatility"),
                        F.timestamp_seconds(F.lit(0)).alias("updated_at"),
                        F.lit("2026-03-08").alias("date"))


def test_a_stream_reads_a_file_and_a_folder_alike(spark, tmp_path):
    folder = tmp_path / "table.parquet"
    gold_rows(spark, *[(f"S{i}", i) for i in range(9)]).repartition(2).write.parquet(str(folder))
    single = tmp_path / "single"
    gold_rows(spark, *[(f"S{i}", i) for i in range(9)]).coalesce(1).write.parquet(str(single))
    for place, path in enumerate((folder, next(single.glob("part-*.parquet")))):
        counts = []
        (stream_parquet(spark, str(path), GOLD_SCHEMA).writeStream
         .foreachBatch(lambda rows, _: counts.append(rows.count()))
         .option("checkpointLocation", str(tmp_path / f"progress{place}"))
         .trigger(availableNow=True).start().awaitTermination())
        assert sum(counts) == 9


# Records made up for these tests.
def test_topic_values_must_be_objects_with_numbers_and_text(spark):
    good = {"symbol": "AAA", "price": 1.5, "volume": 2, "event_time": 3}
    values = [json.dumps(good), json.dumps(good | {"symbol": 123}),
              json.dumps(good | {"price": "Infinity"}), json.dumps(good) + " more",
              json.dumps(good).replace('"', "'"), '{"symbol": "AAA", "price": NaN}']
    rows = [(0, i, None, value.encode()) for i, value in enumerate(values)]
    frame = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    found = {row["offset"]: (row["symbol"], row["price"], row["event_time"])
             for row in decode_ticks(frame).collect()}
    nothing = (None, None, None)
    assert found == {0: ("AAA", 1.5, 3), 1: (None, 1.5, 3), 2: ("AAA", None, 3), 3: nothing,
                     4: nothing, 5: ("AAA", None, None)}


def test_infinite_prices_and_text_after_the_object_are_rejected(spark):
    trade = {"s": "AAA", "p": "1.5", "q": "2", "T": 3}
    bodies = [json.dumps(trade), json.dumps(trade | {"p": "Infinity"}),
              json.dumps(trade | {"q": "-inf"}), json.dumps(trade) + " more",
              json.dumps(trade | {"p": "NaN"})]
    frame = spark.createDataFrame(list(enumerate(bodies)), "msg_id BIGINT, body STRING")
    assert {row["msg_id"]: row["reason"] for row in classify(frame).collect()} == {
        0: None, 1: "bad_price", 2: "bad_volume", 3: "not_json", 4: None}
