"""Distributed exact quantiles. Spark's ``percentile`` holds all of a group's distinct values in one task's memory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The sketch's relative rank error is at most 1 / accuracy. A bracket extends three times that far on each side.
_SKETCH_ACCURACY = 2_000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute each named quantile ``p`` of the non-null values per group, interpolating at position ``p * (n - 1)``.

    ``weight`` optionally names a column of frequency weights. The data is reduced to value counts before sorting.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    value_counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_by, value_col)
        .agg(frequency.alias("n"))
    )
    ranked_df = with_running_totals(value_counts_df, group_by, value_col, ["n"])
    numeric_value = F.col(value_col).cast("double")
    first_rank = F.col("n_before")

    def interpolate_quantile(p: float) -> Column:
        position = (F.col("n_total") - 1) * p
        lower = F.max(F.when(first_rank <= F.floor(position), numeric_value))
        upper = F.max(F.when(first_rank <= F.ceil(position), numeric_value))
        fraction = F.max(position % 1)
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return ranked_df.groupBy(*group_by).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )


def quantile_brackets(value: Column, probabilities: Iterable[float]) -> Column:
    """Return a sketch-based aggregate of the lower and upper bounds around each quantile, in ascending order.

    The result is null when there are so few values that a bracket might not contain both interpolation endpoints.
    """
    bound_probabilities = [
        min(max(p + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for p in sorted(probabilities)
        for sign in (-1, 1)
    ]
    return F.when(
        F.count(value) >= _SKETCH_ACCURACY,
        F.percentile_approx(value, bound_probabilities, _SKETCH_ACCURACY),
    )


def clamp_to_brackets(value: Column, brackets: Sequence[float] | None) -> Column:
    """Clamp values that fall outside the ``quantile_brackets`` to a bracket boundary.

    This preserves ordering and all ranks inside the brackets, so ``exact_quantiles`` returns the same result while
    shuffling and sorting only a small fraction of the distinct values.
    """
    if brackets is None:
        return value
    clamped = F.when(F.isnull(value), None)
    for low, high in reversed(list(batched(brackets, 2))):
        clamped = clamped.when(value >= low, F.least(value, F.lit(high)))
    return clamped.otherwise(brackets[0])
