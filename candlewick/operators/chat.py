"""Chat assistant tables: questions enriched with the live price, and the append-only log."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.config import CHAT_ERROR_RESPONSE, CHAT_MODEL_LABEL, DEFAULT_CHAT_SYMBOL
from candlewick.functions.numbers import nan_to_null
from candlewick.functions.text import prompt_text
from candlewick.functions.time import utc_date_text

LOG_COLUMNS = ["id", "user_id", "symbol_context", "message", "response", "model_used", "timestamp"]


def request_symbol() -> "F.Column":
    """The request's symbol exactly as given, or the default symbol when none."""
    return F.coalesce(F.col("symbol"), F.lit(DEFAULT_CHAT_SYMBOL))


def enrich(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Each question with its symbol's latest price (0 when unseen or unpriced) and prompt.

    ``latest`` has one row per symbol; the join keeps one request per row.
    """
    prices = latest.select(F.col("symbol").alias("_sym"), nan_to_null(F.col("price")).alias("_p"))
    asked = requests.withColumn("_sym", request_symbol())
    joined = asked.join(prices, "_sym", "left")
    price = F.coalesce(F.col("_p"), F.lit(0.0))
    return joined.select("request_id", F.col("_sym").alias("symbol"), price.alias("price"),
                         prompt_text(F.col("_sym"), price, F.col("message")).alias("prompt"),
                         "user_id", "message", "received_at")


def last_replies(replies: DataFrame) -> DataFrame:
    """Per request, the latest reply that has a response (ties to the smaller text)."""
    key = F.struct((-F.unix_micros("replied_at")).alias("newest"), F.col("response"))
    return (replies.where(F.col("response").isNotNull()).groupBy("request_id")
            .agg(F.min_by("response", key).alias("response")))


def chat_log(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """One log row per question: defaulted user and symbol, the answer or an error marker,
    the model label and the time the question was received."""
    answered = requests.join(last_replies(replies), "request_id", "left")
    return answered.select(
        F.col("request_id").alias("id"),
        F.coalesce(F.col("user_id"), F.lit("anonymous")).alias("user_id"),
        request_symbol().alias("symbol_context"), "message",
        F.coalesce(F.col("response"), F.lit(CHAT_ERROR_RESPONSE)).alias("response"),
        F.lit(CHAT_MODEL_LABEL).alias("model_used"),
        F.col("received_at").alias("timestamp"))


def service_report(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per day and answering model: questions, calls, failed calls and mean time to an answer in ms.

    The day is that of the question. Questions without any reply form a row without a model.
    """
    asked = requests.select("request_id", "received_at",
                            utc_date_text(F.col("received_at")).alias("date"))
    called = F.col("model").isNotNull()
    answered = F.col("response").isNotNull()
    waited = (F.unix_micros("replied_at") - F.unix_micros("received_at")) / 1000
    per_question = (asked.join(replies, "request_id", "left")
                    .groupBy("date", "model", "request_id")
                    .agg(F.count_if(called).alias("calls"),
                         F.count_if(called & ~answered).alias("failed"),
                         F.count_if(answered).alias("answers"),
                         F.sum(F.when(answered, waited)).alias("waited")))
    answers = F.sum("answers")
    return per_question.groupBy("date", "model").agg(
        F.count("*").alias("questions"), F.sum("calls").alias("calls"),
        F.sum("failed").alias("failed"),
        F.when(answers > 0, F.sum("waited") / answers).alias("mean_answer_ms"))


def ask_model(prompts: DataFrame, answer: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Call a language model for each prompt in Arrow batches; a failed call gives null.

    ``answer`` maps a batch of prompt texts to response texts. It runs on the executors, so
    calls spread over the cluster's tasks instead of one process. When a batch fails, its prompts
    are asked one by one, so one bad prompt costs no other its answer.
    """
    def ask(prompts: pd.Series) -> list[str | None]:
        try:
            return list(answer(prompts))
        except Exception:
            if len(prompts) == 1:
                return [None]
            return [ask(prompts.iloc[place:place + 1])[0] for place in range(len(prompts))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"request_id": batch["request_id"].values,
                                "response": pd.Series(ask(batch["prompt"]), dtype="object")})
    return prompts.select("request_id", "prompt").mapInPandas(
        run, "request_id BIGINT, response STRING")
