"""Named queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that run a job write to a scratch directory; call the job directly to keep its outputs.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "cleaning",
    "warehouse",
    "star",
    "readmissions",
    "clinical",
    "quality",
    "risk",
    "injection",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the `AREAS` modules, keyed by name."""
    modules = (import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
