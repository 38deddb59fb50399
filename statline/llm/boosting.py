"""Gradient-boosted trees for yes-or-no labels, and the calibration of their margins.

A model is fitted on a bounded table of labelled rows. It is then applied at scale, either by numpy
inside tasks or as a SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 5
_MIN_GAIN = 0.05


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Log odds as probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees in heap order, a row each. A row goes right if it exceeds the threshold.

    A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
    ) -> BoostedTrees:
        """Minimise the logistic loss by Newton steps, with splits found from histograms."""
        cuts = np.column_stack([_compute_bin_edges(column) for column in rows.T])
        bins = np.column_stack(list(map(np.searchsorted, cuts.T, rows.T)))
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
        margins, grown = np.full(len(rows), bias), []
        for _ in range(trees):
            chances = sigmoid(margins)
            slopes, curvatures = labels - chances, chances * (1 - chances)
            features, last_bins, reached = _grow_tree(bins, slopes, curvatures, depth)
            pulls, weights = (
                np.bincount(reached, one, 1 << depth) for one in (slopes, curvatures)
            )
            leaves = rate * pulls / (weights + _L2_PENALTY)
            margins += leaves[reached]
            grown.append((features, cuts[last_bins, features], leaves))
        return cls(bias, *map(np.array, zip(*grown, strict=True)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The uncalibrated log odds of each row."""
        total = np.full(len(rows), self.bias)
        index = np.arange(len(rows))
        for features, limits, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            nodes = np.zeros(len(rows), np.int64)
            for _ in range(len(limits).bit_length()):
                nodes = 2 * nodes + 1 + (rows[index, features[nodes]] > limits[nodes])
            total += leaves[nodes - len(limits)]
        return total

    def as_sql(self, feature: Callable[[int], str]) -> str:
        """The margin as nested conditions, given the SQL of each feature by its index."""
        inner = self.thresholds.shape[1]

        def below(tree: int, node: int) -> str:
            if node >= inner:
                return f"{self.leaves[tree, node - inner]:.17g}D"
            limit = self.thresholds[tree, node]
            left = below(tree, 2 * node + 1)
            if np.isinf(limit):
                return left
            test = f"{feature(self.features[tree, node])} > {limit:.17g}D"
            return f"if({test}, {below(tree, 2 * node + 2)}, {left})"

        def total(terms: list[str]) -> str:
            half = len(terms) // 2
            return (
                f"({total(terms[:half])} + {total(terms[half:])})" if half else terms[0]
            )

        return total(
            [
                f"{self.bias:.17g}D",
                *(below(tree, 0) for tree in range(len(self.leaves))),
            ]
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """The upper bounds of a feature's bins: midpoints between its values, then infinity."""
    seen = np.unique(values)
    midpoints = (seen[1:] + seen[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(
        midpoints.astype(float), (0, _NUM_BINS - len(midpoints)), constant_values=np.inf
    )


def _grow_tree(
    bins: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree, level by level: each node's feature and last left bin, and each row's leaf."""
    count, width = bins.shape
    weights = [np.repeat(slopes, width), np.repeat(curvatures, width), None]
    own_cells = np.arange(width) * _NUM_BINS + bins
    nodes = np.zeros(count, np.int64)
    features = []
    last_bins = []
    for level in range(depth):
        cells, shape = (own_cells + nodes[:, None] * width * _NUM_BINS).ravel(), (
            -1,
            width,
            _NUM_BINS,
        )
        slope, curvature, rows = (
            np.bincount(cells, one, width * _NUM_BINS << level)
            .reshape(shape)
            .cumsum(axis=2)
            for one in weights
        )
        left = slope**2 / (curvature + _L2_PENALTY)
        right = (slope[..., -1:] - slope) ** 2 / (
            curvature[..., -1:] - curvature + _L2_PENALTY
        )
        allowed = np.minimum(rows, rows[..., -1:] - rows) >= _MIN_LEAF_ROWS
        gains = ((left + right - left[..., -1:]) * allowed).reshape(1 << level, -1)
        feature, last_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
        last_bin[gains.max(axis=1) < _MIN_GAIN] = _NUM_BINS - 1
        nodes = 2 * nodes + (bins[np.arange(count), feature[nodes]] > last_bin[nodes])
        features.append(feature)
        last_bins.append(last_bin)
    return np.concatenate(features), np.concatenate(last_bins), nodes


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A rising map from margins to probabilities, linear between its knots."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Pool adjacent violators, with a knot at each pool's mean. Without rows, all is 0."""
        seen, places, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[np.ndarray] = []
        for pool in np.column_stack(
            [counts, np.bincount(places, labels), seen * counts]
        ):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        sizes, positives, margin_sums = np.transpose(pools or [(1, 0, 0)])
        return cls(margin_sums / sizes, positives / sizes)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and intercept that turn margins into calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(50):
        chances = sigmoid(design @ line)
        curvature = (design.T * chances * (1 - chances)) @ design + 1e-6 * np.eye(2)
        line += np.linalg.solve(curvature, design.T @ (targets - chances))
    return float(line[0]), float(line[1])
