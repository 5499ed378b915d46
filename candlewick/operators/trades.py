"""Validation and normalisation of raw exchange trade messages.

A message is JSON text. When its top level is an object with a ``data`` key (even a null
one) the trade is that value, otherwise the top level itself. A trade is accepted when it is
an object whose ``s`` is a string, ``p`` and ``q`` are JSON numbers or decimal text ('NaN'
included), and ``T`` is an integer. Messages are parsed once into Spark's VARIANT type, which
keeps each value's JSON type, so validation and conversion stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.json import enclosed
from candlewick.functions.numbers import is_float_text, nan_to_null, text_to_double
from candlewick.sources.topic import encode_ticks

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

REASON_NOT_JSON = "not_json"
REASON_MISSING = "missing_field"
REASON_BAD_PRICE = "bad_price"
REASON_BAD_VOLUME = "bad_volume"
REASON_BAD_TIME = "bad_time"

TICK_COLUMNS = ["msg_id", "symbol", "price", "volume", "event_time"]


def _field(trade: Column, name: str) -> Column:
    return F.try_variant_get(trade, f"$.{name}", "variant")


def _type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _present(value: Column) -> Column:
    """Key present with a non-null value."""
    return value.isNotNull() & ~F.is_variant_null(value)


def _is_number(value: Column) -> Column:
    t = _type(value)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def _is_numeric(value: Column) -> Column:
    """A JSON number, or text holding a number."""
    text = F.try_variant_get(value, "$", "string")
    return _is_number(value) | ((_type(value) == "STRING") & is_float_text(text))


def _to_double(value: Column) -> Column:
    as_number = F.try_variant_get(value, "$", "double")
    as_text = text_to_double(F.try_variant_get(value, "$", "string"))
    return nan_to_null(F.when(_is_number(value), as_number).otherwise(as_text))


def classify(messages: DataFrame, *keep: str) -> DataFrame:
    """Every message with its tick columns, the exchange's trade number and ``reason`` (null when
    accepted). ``keep`` names further columns of the messages to carry along."""
    body = F.col("body")
    docs = messages.select("msg_id", *keep, body.rlike(r"(?s)^\s*\{.*\}\s*$").alias("braced"),
                           F.try_parse_json(enclosed(body)).alias("doc"))
    alone = (F.is_variant_null(F.try_variant_get("doc", "$[1]", "variant"))
             & F.try_variant_get("doc", "$[2]", "variant").isNull())
    is_object = F.coalesce(alone, F.lit(False)) & F.col("braced")
    doc = F.try_variant_get("doc", "$[0]", "variant")
    data = F.try_variant_get("doc", "$[0].data", "variant")
    trade = F.when(data.isNotNull(), data).otherwise(doc)
    parsed = docs.select("msg_id", *keep, is_object.alias("is_object"), trade.alias("trade"))
    tr = F.col("trade")
    s, p, q, t = (_field(tr, k) for k in ("s", "p", "q", "T"))
    staged = parsed.select("msg_id", *keep, "is_object", s.alias("s"), p.alias("p"), q.alias("q"),
                           t.alias("t"), _field(tr, "a").alias("a"))
    s, p, q, t = F.col("s"), F.col("p"), F.col("q"), F.col("t")
    reason = (F.when(~F.col("is_object"), F.lit(REASON_NOT_JSON))
              .when(~(_present(s) & (_type(s) == "STRING") & _present(p) & _present(q)
                      & _present(t)), F.lit(REASON_MISSING))
              .when(~_is_numeric(p), F.lit(REASON_BAD_PRICE))
              .when(~_is_numeric(q), F.lit(REASON_BAD_VOLUME))
              .when(~_type(t).isin(*INTEGER_TYPES), F.lit(REASON_BAD_TIME)))
    row = F.struct(
        F.col("msg_id"), *[F.col(name) for name in keep],
        F.try_variant_get(s, "$", "string").alias("symbol"),
        _to_double(p).alias("price"),
        _to_double(q).alias("volume"),
        F.try_variant_get(t, "$", "bigint").alias("event_time"),
        F.when(_type(F.col("a")).isin(*INTEGER_TYPES),
               F.try_variant_get("a", "$", "bigint")).alias("trade_id"),
        reason.alias("reason"),
    )
    # A one-row generator keeps later filters on the outcome above the parse; pushed below it,
    # the optimizer would inline the parse once per use in the filter condition.
    return staged.select(F.inline(F.array(row)))


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted messages as ticks: symbol unchanged, prices as doubles, event time in ms."""
    return classified.where(F.col("reason").isNull()).select(TICK_COLUMNS)


def first_of_each_trade(classified: DataFrame) -> DataFrame:
    """Accepted messages with each trade once, from its first message.

    The exchange re-sends messages after a reconnect. A trade is known by its symbol and number; a
    message without a number is a trade of its own.
    """
    unnumbered = F.when(F.col("trade_id").isNull(), F.col("msg_id"))
    values = ("price", "volume", "event_time")
    return (classified.where(F.col("reason").isNull())
            .groupBy("symbol", "trade_id", unnumbered.alias("unnumbered"))
            .agg(F.min(F.struct("msg_id", *values)).alias("first"))
            .select("first.msg_id", "trade_id", "symbol", *[f"first.{name}" for name in values])
            .withColumn("timestamp", F.timestamp_millis("event_time")))


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected messages with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select("msg_id", "reason")


def topic_records(ticks: DataFrame) -> DataFrame:
    """Accepted ticks as tick-topic records keyed by symbol."""
    return encode_ticks(ticks).select("msg_id", "key", "value")
