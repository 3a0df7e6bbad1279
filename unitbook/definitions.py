"""Reference SQL definitions for the built-in queries.

Each package stores them in its ``sql`` directory, one file per query function. They run in DuckDB
against the raw tables and favour clarity over performance, so tests can use them to verify the
Spark results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
