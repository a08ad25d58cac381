"""Comparing a Spark result with a DuckDB statement over the same table folder."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return repr(round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, bool):
        return str(v)
    return str(v)


def rows(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=lambda t: tuple("" if x is None else x for x in t))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list, list]:
    columns = spark_df.columns
    got = rows([r.asDict() for r in spark_df.collect()], columns)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    exp = rows([dict(zip(names, t)) for t in rel.fetchall()], columns)
    return got, exp
