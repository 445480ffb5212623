"""Registry of the predefined queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    amounts,
    cards,
    casework,
    detection,
    factors,
    geography,
    intake,
    merchants,
    reports,
    stores,
    streams,
    trends,
)

QueryFunction = Callable[[SparkSession, str], DataFrame]

_ANALYSIS_MODULES = (
    intake,
    reports,
    amounts,
    trends,
    geography,
    factors,
    cards,
    merchants,
)
_JOB_MODULES = (stores, detection, casework, streams)
_SQL_DIR = resources.files("tillwatch.plans") / "sql"


def get_all_queries() -> dict[str, QueryFunction]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_ANALYSIS_MODULES, *_JOB_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Samples, estimates and open-ended models have no SQL equivalent."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared view definitions, such as ``clean`` and ``once``, to a DuckDB statement."""
    return f"{_read_sql('shared_views')}SELECT * FROM (\n{statement})"


def get_reference_sql(name: str) -> str:
    """Return the query as a single DuckDB statement over the input tables, written for clarity rather than scale."""
    return prepend_shared_views(_read_sql(name))


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
