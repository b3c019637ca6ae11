"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightlab.queries import (
    delays,
    distributions,
    loading,
    models,
    preparation,
    quality,
    storage,
    traffic,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    storage,
    quality,
    traffic,
    delays,
    trends,
    distributions,
    preparation,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
