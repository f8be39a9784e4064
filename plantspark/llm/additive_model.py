"""Generalised additive model with pairwise interactions, trained by cyclic boosting.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013.
Each tree splits on a single feature or feature pair, so a term's trees sum to one lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from plantspark.llm.arrays import sigmoid

# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: `rounds` per term, learning `rate`, number of `pairs` and bin counts."""

    rounds: int = 60
    rate: float = 0.1
    bins: int = 256
    pairs: int = 6
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup `table` of log-odds with one axis per feature, binned by that feature's `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of feature values."""
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(values))
        return sigmoid(logits)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges at midpoints between observed values: half at quantiles, half in the widest gaps."""
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, bins // 2), method="lower")
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: bins // 2]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's loss reduction from its residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _fit_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree to a histogram of residuals (`sums[0]`) and Hessians (`sums[1]`); return its lookup table."""
    axes = range(1, sums.ndim)
    total = sums.sum(axis=tuple(axes))
    best_split = (0.0, 0, 0)
    for axis in (axis for axis in axes if depth and sums.shape[axis] > 1):
        left = sums.sum(axis=tuple(other for other in axes if other != axis)).cumsum(
            axis=1
        )[:, :-1]
        gains = _leaf_gain(left) + _leaf_gain(total[:, None] - left) - _leaf_gain(total)
        best_split = max(best_split, (gains.max(), axis, gains.argmax() + 1))
    gain, axis, split_index = best_split
    if gain <= 0:
        return np.full(sums.shape[1:], total[0] / (total[1] + _L2_PENALTY))
    return np.concatenate(
        [_fit_tree(child, depth - 1) for child in np.split(sums, [split_index], axis)],
        axis - 1,
    )


def _interaction_strength(sums: np.ndarray) -> float:
    """Return the gain of the best four-quadrant split of a feature pair's histogram."""
    cumulative = sums.cumsum(axis=1).cumsum(axis=2)
    rows = cumulative[:, :, -1:]
    columns = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    quadrants = (
        cumulative,
        rows - cumulative,
        columns - cumulative,
        total - rows - columns + cumulative,
    )
    return float(sum(map(_leaf_gain, quadrants)).max())


def fit(
    values: np.ndarray, labels: np.ndarray, boosting: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit one main effect per column of `values`, then the strongest pairwise interactions."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)

    def init_terms(n_features: int, bins: int) -> list[Term]:
        edges = [_compute_bin_edges(column, bins) for column in values.T]
        return [
            Term(
                features,
                tuple(edges[i] for i in features),
                np.zeros([len(edges[i]) + 1 for i in features]),
            )
            for features in combinations(range(len(edges)), n_features)
        ]

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        probs = sigmoid(logits)
        sums = [
            np.bincount(cells, weights, term.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(terms: list[Term]) -> list[Term]:
        term_cells = [(term, term.cells(values)) for term in terms]
        for term, cells in term_cells * boosting.rounds:
            update = boosting.rate * _fit_tree(build_histogram(term, cells))
            term.table[...] += update
            logits[...] += update.take(cells)
        return terms

    main_effects = boost(init_terms(1, boosting.bins))
    interactions = init_terms(2, boosting.pair_bins)
    interactions.sort(
        key=lambda term: -_interaction_strength(
            build_histogram(term, term.cells(values))
        )
    )
    return AdditiveModel(
        intercept, (*main_effects, *boost(interactions[: boosting.pairs]))
    )
