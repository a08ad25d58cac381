"""The stored tables of one mailbox integration, read with declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from edi_spark import schemas
from edi_spark.sources.files import Files


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of a table: ``<folder>/<name>.parquet`` if present, else ``<folder>/<name>``."""
    base = f"{folder.rstrip('/')}/{name}"
    return f"{base}.parquet" if Files(spark).exists(f"{base}.parquet") else base


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema; schemas are never inferred."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(spark, folder, name))


@dataclass
class Tables:
    """The input tables of a run.  Each is read lazily on first use.

    ``overrides`` replaces single tables with DataFrames, such as small hand-made inputs.
    ``read`` gives the others by name, which is how a run is fed the state a previous batch
    left; without it they come from ``folder``.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    read: Callable[[str], DataFrame | None] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        df = self.read(name) if self.read else read_table(self.spark, self.folder, name) if self.folder else None
        if df is None:
            raise KeyError(f"table {name} has no source")
        self.overrides[name] = df
        return df

    def replace(self, **tables: DataFrame) -> "Tables":
        """A copy with some tables replaced."""
        merged = dict(self.overrides)
        merged.update(tables)
        return Tables(self.spark, self.folder, merged, self.read)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Tables stored as ``<folder>/<name>.parquet`` (or folders of that name)."""
    return Tables(spark, folder)
