"""Catalog of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rotorlens.plans import (
    alerts,
    archive,
    assets,
    checks,
    condition,
    feeds,
    learning,
    messages,
    production,
    windows,
)

QUERY_MODULES = (
    feeds,
    messages,
    checks,
    windows,
    archive,
    assets,
    alerts,
    condition,
    production,
    learning,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
