"""Registry of the library's queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans.bronze",
    "plans.silver",
    "plans.gold",
    "plans.feeds",
    "plans.measures",
    "plans.reports",
    "plans.dashboard",
    "forecasting",
    "quality",
    "jobs",
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Find the public functions defined in a ``queries`` module that return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    modules = (import_module(f"furrow.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
