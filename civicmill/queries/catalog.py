"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicmill.queries import (
    analyses,
    cleaning,
    feeds,
    gold,
    profiles,
    publishing,
    quality,
    reports,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        profiles,
        cleaning,
        quality,
        gold,
        reports,
        analyses,
        publishing,
        feeds,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
