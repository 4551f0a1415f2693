"""Registry of the predefined queries and their DuckDB reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ledgermill.queries import (
    enrichment,
    files,
    ingest,
    insights,
    learning,
    mail,
    maintenance,
    merchants,
    parsing,
    search,
    streams,
    summaries,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    mail,
    files,
    parsing,
    ingest,
    enrichment,
    search,
    summaries,
    trends,
    merchants,
    insights,
    maintenance,
    streams,
    learning,
)
_SQL_FOLDER = resources.files(__package__) / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a single DuckDB statement over views named after the input tables.

    A SQL file can declare dependencies on other files with a ``-- uses: a, b`` line. These are
    included as CTEs.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependency_list in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependency_list.split(", "):
            ctes |= _load_sql_with_dependencies(dependency)
    return ctes | {name: sql}
