"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gameform.queries import (
    diagnostics,
    documents,
    features,
    forecasts,
    games,
    models,
    training_sets,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        documents,
        games,
        features,
        training_sets,
        models,
        forecasts,
        diagnostics,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
