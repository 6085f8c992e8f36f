"""Sketch-based approximate aggregations over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SKETCHING_TASKS = 4_096


def aggregate_sketches(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Run ``df.agg`` for aggregates whose intermediate state is a sketch.

    A single task merges all partial sketches, so a scan with very many splits is coalesced into fewer, longer tasks.
    This keeps the merge size bounded as the table grows.
    """
    return df.coalesce(MAX_SKETCHING_TASKS).agg(*agg_exprs)


def approx_most_frequent(value: Column, k: int, max_items_tracked: int) -> Column:
    """Return an aggregate of the ``k`` most frequent values, as structs of ``item`` and estimated ``count``.

    The sketch tracks ``max_items_tracked`` values at a time. Each estimate's error is at most
    ``3.5 / max_items_tracked`` of the total row count.
    """
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(max_items_tracked))
