"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelftrace.queries import (
    analysis,
    cleaning,
    collection,
    estimates,
    exports,
    features,
    loading,
    modelling,
    profiling,
    series,
    streams,
)

_QUERY_MODULES = (
    collection,
    loading,
    exports,
    cleaning,
    series,
    features,
    profiling,
    analysis,
    estimates,
    modelling,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
