"""Registry of named queries and their equivalent SQL statements."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rimewatch.queries import (
    dashboards,
    indicators,
    ingestion,
    journal,
    models,
    services,
    streams,
    warehouse,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    warehouse,
    indicators,
    dashboards,
    journal,
    weather,
    services,
    streams,
    models,
)

_SQL_FOLDER = files("rimewatch.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions, excluding imported ones, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return all public functions in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_public_functions(module).items()
    }


def has_sql(name: str) -> bool:
    """Return whether the query has an equivalent SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql_statement(name: str) -> str:
    """Build a query's DuckDB statement, which reads views named after the input tables.

    Dependencies declared in a SQL file's ``-- uses:`` lines are inlined recursively as CTEs.
    """
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{build_sql_statement(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
