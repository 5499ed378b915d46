"""Numeric cleaning: NaN handling and recognising numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that Python's float() accepts as a plain decimal number: sign, digits, point, exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
NAN_TEXT = r"^\s*[+-]?[nN][aA][nN]\s*$"
INTEGER_TEXT = r"^\s*-?\d+\s*$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; Spark ranks NaN above every number, which would poison max and avg."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_decimal_text(c: Column) -> Column:
    """Whether text holds a decimal number (no special values)."""
    return c.rlike(DECIMAL_TEXT)


def is_float_text(c: Column) -> Column:
    """Whether text holds a decimal number or NaN; infinity is neither."""
    return c.rlike(DECIMAL_TEXT) | c.rlike(NAN_TEXT)


def text_to_double(c: Column) -> Column:
    """Numeric text to double; anything else gives null."""
    return F.trim(c).try_cast("double")
