"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonepulse.queries import (
    audits,
    estimates,
    hourly,
    ingest,
    marts,
    models,
    reports,
    scores,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            audits,
            estimates,
            hourly,
            ingest,
            marts,
            models,
            reports,
            scores,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_windowed_queries() -> dict[str, Query]:
    """Return the queries that take a ``window``. The rest read all dates or use the default holidays and cutoffs."""
    return {
        name: query
        for name, query in get_named_queries().items()
        if "window" in inspect.signature(query).parameters
    }
