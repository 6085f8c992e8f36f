"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

The log odds are a sum of *terms*, each a lookup table over the bins of one or two features. Cyclic boosting adds a
shallow tree to each term in turn. The interaction pairs are those that best explain the residuals of the main effects.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from shelftrace.llm.training import logistic

Term = tuple[int, ...]

# Added to each leaf's hessian sum to shrink the values of leaves with few rows.
_LEAF_L2_PENALTY = 1.0
_MAX_LEAF_VALUE = 4.0


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters."""

    bins: int = 48
    pairs: int = 6
    cycles: int = 50
    depth: int = 2
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``edges`` holds each feature's bin edges, and ``tables`` the scores each term adds to ``intercept``."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (n_features, n_samples)."""
        return np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        margins = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            margins += table[tuple(bins[list(term)])]
        return logistic(margins)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and in the widest gaps, which quantiles may miss."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantile_idx = np.searchsorted(
        distinct,
        np.quantile(values, np.linspace(0, 1, max_bins * 3 // 4), method="lower"),
    )
    lower_idx = np.union1d(
        np.minimum(quantile_idx, len(distinct) - 2),
        np.argsort(np.diff(distinct))[1 - max_bins // 4 :],
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return the clipped Newton step for the residual sums ``sums[0]`` and hessian sums ``sums[1]``."""
    return np.clip(
        sums[0] / (sums[1] + _LEAF_L2_PENALTY), -_MAX_LEAF_VALUE, _MAX_LEAF_VALUE
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)


def _fit_univariate_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    if depth == 0 or histogram.shape[1] == 1:
        return np.repeat(_leaf_value(total), histogram.shape[1])
    left = histogram.cumsum(axis=1)[:, :-1]
    split = np.argmax(_gain(left) + _gain(total - left)) + 1
    return np.append(
        _fit_univariate_tree(histogram[:, :split], depth - 1),
        _fit_univariate_tree(histogram[:, split:], depth - 1),
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features. Return the leaf value per bin pair, and the gain."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    gains = _gain(quadrants).sum(axis=0)
    best_row, best_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(gains.shape)
    return (
        _leaf_value(quadrants[:, :, best_row, best_col])[
            2 * (rows > best_row) + (cols > best_col)
        ],
        gains.max(),
    )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to binary (0/1) labels. With no training samples, every predicted probability is 0.5."""
    edges = [_compute_bin_edges(column, params.bins) for column in features.T]
    model = AdditiveModel(
        edges, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), {}
    )
    bins = model.bins(features)
    margins = np.full(len(labels), model.intercept)

    def build_histogram(term: Term) -> np.ndarray:
        shape = [len(edges[feature]) + 1 for feature in term]
        probs = logistic(margins)
        flat_bins = np.ravel_multi_index(bins[list(term)], shape)
        sums = [
            np.bincount(flat_bins, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *shape))

    def boost(terms: list[Term]) -> None:
        for term in terms * params.cycles:
            histogram = build_histogram(term)
            tree = (
                _fit_univariate_tree(histogram, params.depth)
                if len(term) == 1
                else _fit_interaction_tree(histogram)[0]
            )
            model.tables[term] = model.tables.get(term, 0) + params.learning_rate * tree
            margins[:] += params.learning_rate * tree[tuple(bins[list(term)])]

    nonconstant_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    boost([(feature,) for feature in nonconstant_features])
    boost(
        sorted(
            combinations(nonconstant_features, 2),
            key=lambda pair: -_fit_interaction_tree(build_histogram(pair))[1],
        )[: params.pairs]
    )
    return model
