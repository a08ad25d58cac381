"""Comparison keys and text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the XML and JSON specifications count it.
_WS_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (space, tab, line feed, carriage return)."""
    return F.regexp_replace(c, _WS_EDGES, "")


def code_key(c: Column) -> Column:
    """Key for codes compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(c))


def id_key(c: Column) -> Column:
    """Key for ids compared ignoring case and surrounding white space."""
    return F.lower(strip_ws(c))


def stable_id(*parts: Column) -> Column:
    """Deterministic id from the natural key of a row, so that replays agree.

    Null parts are written as an empty marker, so (a, null) and (a, '') differ.
    """
    texts = [F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]
    return F.md5(F.concat_ws("\u0001", *texts))
