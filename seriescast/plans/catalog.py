"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from seriescast.plans import (
    evaluation,
    experiments,
    features,
    history,
    serving,
    streams,
    telemetry,
    training,
)

_MODULES = (
    history,
    features,
    training,
    serving,
    evaluation,
    experiments,
    telemetry,
    streams,
)


def collect_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries defined in the given modules, keyed by name. Defaults to all query modules."""
    return {
        name: function
        for module in modules or _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
