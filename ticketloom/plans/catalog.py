"""Look up the predefined queries and their SQL statements by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import (
    analyses,
    audits,
    exports,
    facts,
    history,
    models,
    reports,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    facts,
    exports,
    analyses,
    history,
    audits,
    streams,
    models,
    steps,
)
_SQL_FOLDER = resources.files("ticketloom.plans") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has an exact SQL equivalent.

    The statements read views named after the stored tables. They are written independently of the
    Spark code, favouring clarity over speed, to serve as reference implementations in tests.
    """
    files = {name: _SQL_FOLDER / f"{name}.sql" for name in all_queries()}
    return {
        name: with_shared_ctes(file.read_text(encoding="utf-8"))
        for name, file in files.items()
        if file.is_file()
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as `facts` and `timeline`, to `statement`."""
    shared_ctes = (_SQL_FOLDER / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
