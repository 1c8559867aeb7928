"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from delaylab.plans import (
    collection,
    deliveries,
    evaluation,
    features,
    messages,
    models,
    monitors,
    quality,
    reports,
)

MODULES = (
    deliveries,
    messages,
    collection,
    quality,
    features,
    models,
    evaluation,
    reports,
    monitors,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_descriptions() -> dict[str, str]:
    """Return the first line of each query's docstring, keyed by query name."""
    return {
        name: query.__doc__.partition("\n")[0] for name, query in get_queries().items()
    }
