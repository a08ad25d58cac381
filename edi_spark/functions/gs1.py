"""GS1 barcode and location-number validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edi_spark.functions.text import strip_ws


def barcode_reason(code: Column, lengths: tuple[int, ...]) -> Column:
    """'empty', 'not_digits', 'bad_length', 'bad_check_digit', or null when valid."""
    t = strip_ws(code)
    n = F.length(t)
    rev = F.reverse(F.split(t, ""))
    # Position 0 of the reversed digits is the check digit; position i >= 1 weighs 3 when odd.
    total = F.aggregate(
        F.sequence(F.lit(1), n - 1),
        F.lit(0),
        lambda acc, i: acc
        + F.element_at(rev, i + 1).cast("int") * F.when(i % 2 == 1, F.lit(3)).otherwise(F.lit(1)),
    )
    check = (F.lit(10) - total % 10) % 10
    length_ok = n.isin(*lengths)
    return (
        F.when(code.isNull() | (t == ""), F.lit("empty"))
        .when(~t.rlike(r"^[0-9]+$"), F.lit("not_digits"))
        .when(~length_ok, F.lit("bad_length"))
        .when(F.element_at(rev, 1).cast("int") != check, F.lit("bad_check_digit"))
    )
