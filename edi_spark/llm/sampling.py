"""Samples of bounded size that come out the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, key: str) -> DataFrame:
    """All of ``rows``, or about ``most`` of them, chosen by a hash of ``key``."""
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * most / count))
