"""Reading one JSON value from a text that holds nothing else.

Spark's parser reads the first value of a text and ignores whatever follows it. Put into an array in
front of a null, a value that stands alone is the first of exactly two elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def enclosed(text: Column) -> Column:
    """The text as the first element of a JSON array, with a null behind it."""
    return F.concat(F.lit("["), text, F.lit(",null]"))


def lone(values: Column) -> Column:
    """The value of an ``enclosed`` text after parsing; null if more than one value stood there."""
    return F.when(F.size(values) == 2, F.get(values, F.lit(0)))
