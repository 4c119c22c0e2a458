"""Predefined queries over a folder of Parquet tables. Each query is a function taking ``(spark, folder)``.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

MODULES = "ingest exploration diagnosis cleansing features analysis evaluation modelling linking streams".split()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
