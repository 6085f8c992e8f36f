"""Choosing rows per key.

These are aggregates and not ranking windows. Every task reduces its own rows before the shuffle, so a key with a
billion rows sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.frames import union_by_name
from shelftrace.scratch import stage_to_parquet


def _select_row_per_key(
    choose: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    values = (name for name in rows.columns if name not in (*keys, *order))
    picked = rows.groupBy(*keys).agg(choose(F.struct(*order, *values)).alias("_picked"))
    return picked.select(*keys, "_picked.*").select(*rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The row of each key that comes first in ``order``, which should leave no ties."""
    return _select_row_per_key(F.min, rows, keys, order)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The row of each key that comes last in ``order``, which should leave no ties."""
    return _select_row_per_key(F.max, rows, keys, order)


def union_as_structs(
    frames: Mapping[str, DataFrame], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """All frames' rows, each as its keys and one struct that has its frame's name and sorts by ``order``."""

    def pack(name: str) -> DataFrame:
        values = (
            column for column in frames[name].columns if column not in (*keys, *order)
        )
        return frames[name].select(*keys, F.struct(*order, *values).alias(name))

    return union_by_name(map(pack, frames))


def aggregate_structs_per_key(
    rows: DataFrame, keys: Sequence[str], choose: Callable[[str], Column]
) -> DataFrame:
    """Per key of ``packed`` rows, each frame's first (``F.min``) or last (``F.max``) struct, null without one.

    This takes one shuffle, where outer joins would take one per frame.
    """
    return rows.groupBy(*keys).agg(
        *(choose(name).alias(name) for name in rows.columns if name not in keys)
    )


def last_per_key_with_ties(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Every row that has its key's greatest non-null ``order`` value."""
    ordered = rows.filter(F.isnotnull(order))
    # Once written, the maxima have a known size, so the rows are only shuffled if they are too many to broadcast.
    maxima = stage_to_parquet(
        ordered.groupBy(key).agg(F.max(order).alias(order)), "maxima"
    )
    return ordered.join(maxima, [key, order], "left_semi").select(*rows.columns)


def deduplicate_with_counts(rows: DataFrame, id_column: str = "id") -> DataFrame:
    """One row for each set of rows that differ only in their id, with the smallest id and the number of ``copies``."""
    content = [name for name in rows.columns if name != id_column]
    groups = rows.groupBy(*content).agg(
        F.min(id_column).alias(id_column), F.count("*").alias("copies")
    )
    return groups.select(*rows.columns, "copies")
