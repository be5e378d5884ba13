"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadcast.plans import (
    congestion,
    forecasts,
    health,
    registry,
    samples,
    stages,
    storage,
    streams,
    training,
)

MODULES = (
    congestion,
    health,
    samples,
    registry,
    training,
    forecasts,
    storage,
    streams,
    stages,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
