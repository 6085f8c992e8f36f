"""Helpers that make Spark evaluate an expensive expression, such as a parser, only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that predicate pushdown does not inline the expression into each downstream filter.

    This is a single-row generator, so it must be used at the top level of a ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))
