"""Text rendering of prices and prompts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.config import CHAT_PROMPT_PARTS


def price_text(price: Column) -> Column:
    """Comma thousands separators and exactly two decimals, rounded half to even on the exact
    double value."""
    return F.format_number(price, 2)


def prompt_text(symbol: Column, price: Column, message: Column) -> Column:
    """The prompt sent to the language model for one question."""
    before_symbol, before_price, before_message, after_message = CHAT_PROMPT_PARTS
    return F.concat(F.lit(before_symbol), symbol, F.lit(before_price), price_text(price),
                    F.lit(before_message), message, F.lit(after_message))
