"""Chat prompts, defaults and the chat log."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from candlewick.operators import chat as CH
from candlewick.plans.chat import answer_new_questions, run_assistant

WHEN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _requests(spark):
    # Questions made up for the test.
    return spark.createDataFrame(
        [(1, WHEN, None, "AAA", "price?"), (2, WHEN, "u1", None, "  hi  "),
         (3, WHEN, None, "ZZZ", "ça va? 🚀"), (4, WHEN, None, " AAA ", "padded")],
        "request_id BIGINT, received_at TIMESTAMP, user_id STRING, symbol STRING, message STRING")


def _latest(spark):
    return spark.createDataFrame([("AAA", 1234567.125), ("BTCUSDT", float("nan"))],
                                 "symbol STRING, price DOUBLE")


def test_prompt_and_prices(spark):
    got = {r.request_id: r for r in CH.enrich(_requests(spark), _latest(spark)).collect()}
    assert got[1].prompt == "Price AAA: $1,234,567.12. User asks: price?. Answer briefly."
    assert got[2].symbol == "BTCUSDT" and got[2].price == 0.0
    assert got[2].prompt == "Price BTCUSDT: $0.00. User asks:   hi  . Answer briefly."
    assert got[3].price == 0.0 and got[3].prompt.endswith("ça va? 🚀. Answer briefly.")
    assert got[4].price == 0.0


def test_chat_log_defaults_and_retries(spark):
    replies = spark.createDataFrame(
        [(1, "m", "first", WHEN), (1, "m", "retry", WHEN + dt.timedelta(seconds=5)),
         (2, "m", None, WHEN), (3, "m", "b", WHEN), (3, "m", "a", WHEN)],
        "request_id BIGINT, model STRING, response STRING, replied_at TIMESTAMP")
    log = {r.id: r for r in CH.chat_log(_requests(spark), replies).collect()}
    assert log[1].response == "retry" and log[1].user_id == "anonymous"
    assert log[2].response == "AI Error" and log[2].user_id == "u1"
    assert log[2].symbol_context == "BTCUSDT"
    assert log[3].response == "a" and log[4].response == "AI Error"
    assert {r.model_used for r in log.values()} == {"gemini"}
    assert list(CH.chat_log(_requests(spark), replies).columns) == CH.LOG_COLUMNS


def test_model_client_runs_in_batches(spark):
    def answer(prompts: pd.Series) -> pd.Series:
        return prompts.str.len().astype(str)
    rows = {r.id: r for r in run_assistant(_requests(spark), _latest(spark), answer=answer).collect()}
    assert rows[1].response == str(len(rows[1].prompt))

    def failing(prompts: pd.Series) -> pd.Series:
        raise RuntimeError("service down")
    rows = run_assistant(_requests(spark), _latest(spark), answer=failing).collect()
    assert {r.response for r in rows} == {"AI Error"}


def test_answered_questions_are_logged_once(spark, tmp_path):
    asked = []

    def run():
        replies = _requests(spark).select("request_id", F.lit("m").alias("model"), F.lit("yes").alias("response"),
                                          F.current_timestamp().alias("replied_at"))
        log = answer_new_questions(spark, _requests(spark), _latest(spark), str(tmp_path / "log"),
                                   recorded_replies=replies)
        asked.append(log.count())

    run()
    run()
    assert asked == [_requests(spark).count()] * 2
