"""Chat assistant jobs: prompts with the live price, model answers and the chat log."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import chat as CH
from candlewick.operators.latest import latest_ticks, price_when_asked
from candlewick.plans import tables
from candlewick.session import fresh_dir
from candlewick.sources.store import read_parquet

LOG_SCHEMA = ("id BIGINT, user_id STRING, symbol_context STRING, message STRING, response STRING, "
              "model_used STRING, timestamp TIMESTAMP")


def chat_context(spark: SparkSession, root: str) -> DataFrame:
    """Every question with its symbol's live price and the rendered prompt."""
    enriched = CH.enrich(tables.chat_requests(spark, root),
                         latest_ticks(tables.topic_ticks(spark, root)))
    return enriched.select("request_id", "symbol", "price", "prompt")


def append_log(spark: SparkSession, rows: DataFrame, log_path: str) -> DataFrame:
    """Append the log rows of questions that the chat log does not hold yet; the whole log.

    Logged rows are never changed, and repeating a run adds nothing.
    """
    logged = read_parquet(spark, log_path, LOG_SCHEMA, absent_ok=True).select("id")
    rows.join(logged, "id", "left_anti").select(CH.LOG_COLUMNS).write.mode("append") \
        .parquet(log_path)
    return read_parquet(spark, log_path, LOG_SCHEMA)


def chat_log_append(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append all questions and their returned answers to the chat log, by default a new one."""
    rows = CH.chat_log(tables.chat_requests(spark, root), tables.chat_replies(spark, root))
    return append_log(spark, rows, log_path or fresh_dir(spark, "chat-log"))


def chat_price_at_question(spark: SparkSession, root: str) -> DataFrame:
    """The live price that the service held when each question came in."""
    requests = tables.chat_requests(spark, root).withColumn("symbol", CH.request_symbol())
    return price_when_asked(requests, tables.topic_ticks(spark, root))


def chat_service_report(spark: SparkSession, root: str) -> DataFrame:
    """Questions, calls, failures and answer time of the assistant per day and model."""
    return CH.service_report(tables.chat_requests(spark, root), tables.chat_replies(spark, root))


def run_assistant(requests: DataFrame, latest: DataFrame,
                  answer: Callable[[pd.Series], pd.Series] | None = None,
                  recorded_replies: DataFrame | None = None) -> DataFrame:
    """Enrich questions, obtain answers and build log rows with the prompt and price.

    Answers come from ``answer`` (a batch model client run on the executors) or, for replay,
    from the replies the model service already returned.
    """
    enriched = CH.enrich(requests, latest)
    if answer is not None:
        replies = CH.ask_model(enriched, answer).withColumn("replied_at", F.current_timestamp())
    elif recorded_replies is not None:
        replies = recorded_replies
    else:
        raise ValueError("either a model client or recorded replies are needed")
    log = CH.chat_log(requests, replies)
    return (log.join(enriched.select(F.col("request_id").alias("id"), "price", "prompt"), "id")
            .select("id", "user_id", "symbol_context", "message", "prompt", "price", "response",
                    "model_used", "timestamp"))


def answer_new_questions(spark: SparkSession, requests: DataFrame, latest: DataFrame, log_path: str,
                         answer: Callable[[pd.Series], pd.Series] | None = None,
                         recorded_replies: DataFrame | None = None) -> DataFrame:
    """Answer the questions that the chat log doesn't hold yet, log them and return the whole log.

    A repeated run asks the model nothing and adds nothing.
    """
    logged = read_parquet(spark, log_path, LOG_SCHEMA, absent_ok=True)
    new = requests.join(logged.select(F.col("id").alias("request_id")), "request_id", "left_anti")
    return append_log(spark, run_assistant(new, latest, answer, recorded_replies), log_path)


def chat_assistant(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Whole chat job with the model service's recorded answers: the chat log, by default a new one."""
    return answer_new_questions(spark, tables.chat_requests(spark, root),
                                latest_ticks(tables.topic_ticks(spark, root)),
                                log_path or fresh_dir(spark, "chat-log"),
                                recorded_replies=tables.chat_replies(spark, root))

