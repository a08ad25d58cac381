"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file ``edi_spark/sql/<query>.sql`` is an independent statement of one
query's result over the stored tables, registered as views under their own
names.  The tests compare each query with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every statement shipped with the package."""
    folder = resources.files("edi_spark") / "sql"
    return {p.name[: -len(".sql")]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
