"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "league",
    "results",
    "teams",
    "players",
    "quality",
    "pages",
    "warehouse",
    "marts",
    "streams",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = (import_module(f"{__package__}.{area}.queries") for area in AREAS)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
