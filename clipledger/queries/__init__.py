"""Named queries over a data directory, each called as ``query(spark, data_dir)``.

The directory contains the tables defined in ``sources.dataset`` and is treated as read-only. Queries
that write data take an ``output`` path, which defaults to a shared scratch directory scoped to the
Spark application. ``sql/`` contains reference SQL implementations of most queries for testing.
"""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from clipledger.queries import (
    catalog,
    channels,
    estimates,
    files,
    listings,
    predictions,
    responses,
    seeds,
    streams,
)

MODULES = (
    catalog,
    channels,
    responses,
    listings,
    seeds,
    files,
    estimates,
    predictions,
    streams,
)


def discover_queries(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }
