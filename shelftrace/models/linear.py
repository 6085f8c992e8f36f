"""Ordinary least squares in a single pass over the data.

One aggregation computes the means and covariances of the features and the label. Any subset of those features, or any
union of folds, can then be fitted from matrices whose size depends only on the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Singular values of the scatter matrix below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model: ``intercept`` plus each feature times its slope. Without slopes it predicts a constant."""

    intercept: float
    slopes: dict[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return df.withColumn("prediction", sum(terms, F.lit(self.intercept)))


@dataclass(frozen=True)
class Moments:
    """Row count, min, max, mean and scatter matrix of non-null columns. Adding two gives the pooled statistics."""

    columns: tuple[str, ...]
    count: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        mean_delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(mean_delta, mean_delta) * (self.count * other.count / count)
        )
        mins = np.minimum(self.low, other.low)
        maxs = np.maximum(self.high, other.high)
        return Moments(
            self.columns,
            count,
            mins,
            maxs,
            self.mean + mean_delta * (other.count / count),
            scatter,
        )

    def varies(self, column: str) -> bool:
        """Return whether the column is non-constant. Uses min and max, as a constant's variance can round above 0."""
        index = self.columns.index(column)
        return bool(self.low[index] < self.high[index])

    def standardized(self, column: str) -> Column:
        """Return the column's z-score using the population standard deviation, or 0 if it is constant."""
        index = self.columns.index(column)
        stddev = float(np.sqrt(self.scatter[index, index] / self.count))
        return (
            (F.col(column) - float(self.mean[index])) / stddev
            if self.varies(column)
            else F.lit(0.0)
        )

    def fit(self, feature_cols: Sequence[str], label_col: str) -> LinearModel:
        """Fit ordinary least squares. If features are collinear, return the minimum-norm solution."""
        non_constant_cols = [name for name in feature_cols if self.varies(name)]
        x = [self.columns.index(name) for name in non_constant_cols]
        y = self.columns.index(label_col)
        pseudo_inverse = np.linalg.pinv(
            self.scatter[np.ix_(x, x)], rcond=_RANK_TOLERANCE, hermitian=True
        )
        slopes = pseudo_inverse @ self.scatter[x, y]
        intercept = float(self.mean[y] - slopes @ self.mean[x])
        return LinearModel(
            intercept,
            {
                **dict.fromkeys(feature_cols, 0.0),
                **dict(zip(non_constant_cols, slopes.tolist())),
            },
        )

    def fit_near(
        self, prior: Mapping[str, float], label_col: str, reg_strength: float
    ) -> LinearModel:
        """Fit a ridge regression that shrinks each slope towards its ``prior``. Shrinkage weakens with more rows."""
        x = [self.columns.index(name) for name in prior]
        y = self.columns.index(label_col)
        prior_term = reg_strength * np.array(list(prior.values()))
        slopes = np.linalg.solve(
            self.scatter[np.ix_(x, x)] + reg_strength * np.eye(len(x)),
            self.scatter[x, y] + prior_term,
        )
        return LinearModel(
            float(self.mean[y] - slopes @ self.mean[x]),
            dict(zip(prior, slopes.tolist())),
        )

    def r_squared(self, feature_cols: Sequence[str], label_col: str) -> float:
        """Return the fraction of label variance explained by ``fit``. The label must not be constant."""
        y = self.columns.index(label_col)
        slopes = self.fit(feature_cols, label_col).slopes
        explained_ss = sum(
            slope * self.scatter[self.columns.index(name), y]
            for name, slope in slopes.items()
        )
        return float(explained_ss / self.scatter[y, y])


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[object, Moments]:
    """Collect the moments for each value of ``group_key``, which must have low cardinality (e.g. fold numbers)."""
    num_cols = len(columns)
    stats_df = df.groupBy(group_key).agg(
        F.count("*"),
        *(F.array(*map(agg_func, columns)) for agg_func in (F.min, F.max, F.avg)),
        F.array(
            *(F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
        ),
    )
    moments_by_group = {}
    for key, count, mins, maxs, means, covariances in stats_df.collect():
        upper_triangle = np.zeros((num_cols, num_cols))
        upper_triangle[np.triu_indices(num_cols)] = covariances
        scatter = (upper_triangle + np.triu(upper_triangle, 1).T) * count
        moments_by_group[key] = Moments(
            tuple(columns),
            count,
            np.array(mins),
            np.array(maxs),
            np.array(means),
            scatter,
        )
    return moments_by_group


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments over all rows, or return ``None`` if ``df`` is empty."""
    return compute_moments_by_group(df, columns, F.lit("all")).get("all")


def forward_selection(
    moments: Moments,
    feature_cols: Sequence[str],
    label_col: str,
    tolerance: float = 1e-9,
) -> list[tuple[str, float]]:
    """Rank features by greedy forward selection, returning each with the cumulative R squared.

    Scores within ``tolerance`` of the best count as ties, which are broken by order in ``feature_cols``.
    """
    steps: list[tuple[str, float]] = []
    selected, cumulative_r2 = [], 0.0
    while len(selected) < len(feature_cols):
        scores = {
            name: moments.r_squared([*selected, name], label_col)
            for name in feature_cols
            if name not in selected
        }
        best_feature = next(
            name
            for name, score in scores.items()
            if score >= max(scores.values()) - tolerance
        )
        selected.append(best_feature)
        cumulative_r2 = max(cumulative_r2, scores[best_feature])
        steps.append((best_feature, cumulative_r2))
    return steps
