"""Predefined reports over a directory of school tables.

Every query takes a SparkSession and the directory path, and returns a DataFrame. Queries that run a job
write its output to a new scratch directory and return the saved result. Each ``*_sql`` module holds
DuckDB SQL equivalents of the queries in its sibling module, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.name.endswith(("_sql", "inputs"))
    ]
    return {
        name: query
        for module in (
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
