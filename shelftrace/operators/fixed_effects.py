"""Two-way fixed effects: the least-squares fit of ``value = unit effect + day effect`` within each group.

There are many units (products) but few days. Eliminating the unit effects from the normal equations leaves one linear
system per group with one unknown per day, to which each unit contributes additive terms. The terms are partially
aggregated with matrix products inside each task and then summed by Spark. The size of each system depends only on the
number of days, and it is solved exactly, without iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _compute_equation_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the terms that a batch of units from one group contributes to that group's linear system.

    Returns the edge weights between days, with each day's demeaned total and unit count on the diagonal entries.
    """
    lengths = pc.list_value_length(batch["days"]).to_numpy()
    unit_idx = np.repeat(np.arange(len(lengths)), lengths)
    days, day_idx = np.unique(
        pc.list_flatten(batch["days"]).to_numpy(), return_inverse=True
    )
    values = pc.list_flatten(batch["values"]).to_numpy()

    incidence = np.zeros((len(lengths), len(days)))
    incidence[unit_idx, day_idx] = 1.0
    weights = incidence.T @ (incidence / lengths[:, None])
    totals = np.bincount(
        day_idx,
        weights=values - (np.bincount(unit_idx, weights=values) / lengths)[unit_idx],
    )

    row_idx, col_idx = np.nonzero(np.triu(weights))
    return pa.record_batch(
        {
            "group": pa.repeat(batch["group"][0], len(row_idx)),
            "day": days[row_idx],
            "other_day": days[col_idx],
            "weight": weights[row_idx, col_idx],
            "total": np.where(row_idx == col_idx, totals[row_idx], 0.0),
            "units": np.where(row_idx == col_idx, np.bincount(day_idx)[row_idx], 0),
        }
    )


def _compute_terms_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_codes = pc.dictionary_encode(
            batch["group"], null_encoding="encode"
        ).indices.to_numpy()
        for row_indices in np.split(
            np.argsort(group_codes), np.cumsum(np.bincount(group_codes))
        )[:-1]:
            yield _compute_equation_terms(batch.take(row_indices))


def _connected_to_first_day(weights: np.ndarray) -> np.ndarray:
    """Return a mask of the days reachable from day 0 through shared units, using breadth-first search."""
    visited = frontier = np.arange(len(weights)) == 0
    while frontier.any():
        frontier = (weights[frontier] > 0).any(axis=0) & ~visited
        visited = visited | frontier
    return visited


def _solve_day_effects(system: pa.Table) -> pa.Table:
    diagonal = system.filter(pc.equal(system["day"], system["other_day"])).sort_by(
        "day"
    )
    days = diagonal["day"].to_numpy()
    row_idx, col_idx = (
        np.searchsorted(days, system[name].to_numpy()) for name in ("day", "other_day")
    )
    weights = np.zeros((len(days), len(days)))
    weights[row_idx, col_idx] = weights[col_idx, row_idx] = system["weight"].to_numpy()
    laplacian = np.diag(weights.sum(axis=1)) - weights

    is_connected = _connected_to_first_day(weights)
    unknown_idx = np.flatnonzero(is_connected)[1:]
    effects = np.zeros(len(days))
    effects[unknown_idx] = np.linalg.solve(
        laplacian[np.ix_(unknown_idx, unknown_idx)],
        diagonal["total"].to_numpy()[unknown_idx],
    )
    return diagonal.select(["group", "day", "units"]).append_column(
        "effect", pa.array(effects, mask=~is_connected)
    )


def estimate_day_effects(
    df: DataFrame, group_col: str, unit_col: str, day_col: str, value_col: str
) -> DataFrame:
    """Return the number of ``units`` and the ``effect`` for each group and day, relative to the group's first day.

    ``df`` must have one row per unit and day. The effect is null for days that are not connected to the first day
    through shared units.
    """
    group_type = df.schema[group_col].dataType.simpleString()
    # The collected list is bounded: each unit has at most one element per calendar day.
    unit_series_df = (
        df.groupBy(F.col(group_col).alias("group"), unit_col)
        .agg(
            F.collect_list(
                F.struct(
                    F.unix_date(day_col).alias("days"), F.col(value_col).alias("values")
                )
            ).alias("series")
        )
        .select("group", "series.days", "series.values")
    )
    terms_df = unit_series_df.mapInArrow(
        _compute_terms_by_group,
        f"group {group_type}, day int, other_day int, weight double, total double, units bigint",
    )
    systems_df = terms_df.groupBy("group", "day", "other_day").agg(
        *(F.sum(name).alias(name) for name in ("weight", "total", "units"))
    )
    effects_df = systems_df.groupBy("group").applyInArrow(
        _solve_day_effects, f"group {group_type}, day int, units bigint, effect double"
    )
    return effects_df.select(
        F.col("group").alias(group_col),
        F.date_from_unix_date("day").alias(day_col),
        "units",
        "effect",
    )
