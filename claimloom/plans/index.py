"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans import (
    categories,
    cohorts,
    costs,
    feeds,
    models,
    providers,
    risk,
    staging,
)

type Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            staging,
            categories,
            cohorts,
            risk,
            costs,
            providers,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
