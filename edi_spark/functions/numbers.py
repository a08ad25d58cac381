"""Decimal reading and formatting with explicit rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edi_spark.functions.text import strip_ws

# An optional sign, digits and at most one decimal point.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def read_decimal(c: Column, precision: int = 18, scale: int = 6) -> Column:
    """Wire number text to a decimal, rounded half up; unreadable text gives null.

    Decimal commas, exponents, grouping and overflow are unreadable.
    """
    t = strip_ws(c)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def is_unreadable(c: Column, precision: int = 18, scale: int = 6) -> Column:
    """True when the text is present and non-blank but does not read as a number."""
    t = strip_ws(c)
    return F.coalesce((t != "") & read_decimal(c, precision, scale).isNull(), F.lit(False))


def fmt2(c: Column) -> Column:
    """A decimal printed rounded half up to exactly two places, point, no grouping."""
    return c.cast("decimal(38,2)").cast("string")
