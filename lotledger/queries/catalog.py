"""Look up queries and their SQL equivalents by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from lotledger.queries import (
    builds,
    dashboard,
    estimates,
    market,
    pages,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("lotledger.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (pages, builds, quality, dashboard, market, estimates, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a query has a SQL equivalent."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql_for(name: str) -> str:
    """Load a query's DuckDB SQL over the input tables, expanding ``${other}`` into a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([\w/]+)\}", lambda match: f"(\n{sql_for(match[1])})", template)
