"""Memory of the Python workers that whole texts pass through."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

#: Rows that Spark hands to a Python worker at once. Its default of 10,000 is meant for short rows;
#: as many whole texts fill a worker's memory.
TEXT_ROWS = 500
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to ``TEXT_ROWS``, where it is larger."""
    now = int(spark.conf.get(_SETTING))
    if now <= 0 or now > TEXT_ROWS:
        spark.conf.set(_SETTING, str(TEXT_ROWS))


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Spark keeps its Python workers for later tasks, and these would keep what earlier ones needed.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def freeing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over the batches of a task that releases its memory at the end."""

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release_memory()

    return run
