"""Discover named queries and load their reference SQL."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = tuple(
    f"railwait.{name}" for name in ("jobs", "plans", "audits", "streaming", "models")
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]


def discover_queries(packages: Sequence[str] = _PACKAGES) -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"{package}.queries") for package in packages)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def load_query_sql() -> dict[str, str]:
    """Return the :func:`load_sql_files` entries that match a query name.

    Each entry is the reference SQL for that query's full result.
    """
    queries = discover_queries()
    return {name: sql for name, sql in load_sql_files().items() if name in queries}


def load_sql_files() -> dict[str, str]:
    """Load the DuckDB SQL files in each package's ``sql`` directory, keyed by file stem."""
    sql_dirs = [resources.files(package) / "sql" for package in _PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
