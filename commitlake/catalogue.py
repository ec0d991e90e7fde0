"""Registry of the predefined queries in all packages, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "streaming",
    "analytics",
    "history",
    "graph",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]
"""A query function that takes a SparkSession and the directory of the input tables."""


def discover_queries() -> dict[str, Query]:
    """Find the public functions in each package's `queries` module that return a DataFrame."""
    modules = (
        importlib.import_module(f"commitlake.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
