"""Calendar arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def local_to_instant(local: Column, offset_hours: int) -> Column:
    """A local date-time without zone, at a fixed UTC offset, as an instant.

    The wall-clock fields are read as UTC through an explicit zone, then the
    offset is taken off, so the session time zone plays no part.
    """
    as_utc = F.to_timestamp(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")
    return F.timestamp_micros(F.unix_micros(as_utc) - F.lit(offset_hours * _MICROS_PER_HOUR))
