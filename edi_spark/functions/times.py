"""Parsing of instants and local dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with optional fraction and an optional Z or numeric offset.
_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"
# An offset of hours alone, or without its colon, after the time.
_SHORT_ZONE = r"(T[\d:.]+[+-]\d{2})(\d{2})?\z"
_FRACTION = r"\.(\d{1,6})\d*"


def parse_instant(c: Column) -> Column:
    """ISO-8601 instant to a timestamp; no zone means UTC; invalid text gives null.

    The result does not depend on the session time zone.  Fractions beyond
    microseconds are cut, and impossible dates such as 31 February give null.
    """
    micro = F.regexp_replace(c, _FRACTION, ".$1")
    minutes = F.regexp_extract(micro, _SHORT_ZONE, 2)
    full = F.concat(F.regexp_replace(micro, r"([+-]\d{2})(\d{2})?\z", "$1"), F.lit(":"), F.when(minutes == "", "00").otherwise(minutes))
    micro = F.when(micro.rlike(_SHORT_ZONE), full).otherwise(micro)
    zoned = F.when(micro.rlike(_HAS_ZONE), micro).otherwise(F.concat(micro, F.lit("Z")))
    return F.when(c.rlike(_INSTANT), zoned.try_cast("timestamp"))


def parse_local_date(c: Column) -> Column:
    """Text 'yyyy-MM-dd', optionally followed by 'THH:mm:ss', to its calendar date."""
    ok = c.rlike(r"\A\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2})?\z")
    return F.when(ok, F.substring(c, 1, 10).try_cast("date"))


def parse_local_timestamp(c: Column) -> Column:
    """Text 'yyyy-MM-dd' (midnight) or 'yyyy-MM-ddTHH:mm:ss' to a local timestamp."""
    ok = c.rlike(r"\A\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2})?\z")
    return F.when(ok, F.replace(c, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))
