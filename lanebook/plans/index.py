"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanebook.plans import (
    exports,
    ingest,
    insights,
    predictions,
    refresh,
    sales,
    stock,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            refresh,
            ingest,
            exports,
            sales,
            stock,
            streams,
            insights,
            predictions,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
