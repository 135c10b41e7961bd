"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowline.queries import (
    catalog,
    flows,
    folders,
    listings,
    pieces,
    planning,
    policies,
    streams,
    work_units,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    flows,
    catalog,
    listings,
    folders,
    policies,
    work_units,
    pieces,
    streams,
    planning,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
