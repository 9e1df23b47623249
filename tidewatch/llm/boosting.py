"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample and applied to any number of rows.

The model is a few small arrays, so a task can apply it to a matrix and Catalyst can apply it as an expression.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

_BINS = 48
_LEARNING_RATE = 0.3
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row, with nodes in heap order. A value above a node's cut goes right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, values: np.ndarray) -> np.ndarray:
        """The sum of the leaves that each row of a feature matrix reaches."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(values))[:, None]
        nodes = np.zeros((len(values), len(trees)), np.int64)
        for _ in range(self._depth()):
            nodes = (
                2 * nodes
                + 1
                + (values[rows, self.features[trees, nodes]] > self.cuts[trees, nodes])
            )
        return self.leaves[trees, nodes - self.cuts.shape[1]].sum(axis=1)

    def margin(self, values: Column) -> Column:
        """:meth:`margins` for an array column, in built-in functions alone."""
        arrays = zip(self.features.tolist(), self.cuts.tolist(), self.leaves.tolist())
        text = json.dumps(
            [
                {"features": features, "cuts": cuts, "leaves": leaves}
                for features, cuts, leaves in arrays
            ]
        )
        trees = from_json(
            lit(text),
            "array<struct<features array<int>, cuts array<double>, leaves array<double>>>",
        )

        def leaf(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            return tree["leaves"][
                aggregate(lit([0] * self._depth()), lit(0), descend)
                - self.cuts.shape[1]
            ]

        return aggregate(trees, lit(0.0), lambda total, tree: total + leaf(tree))

    def _depth(self) -> int:
        return self.cuts.shape[1].bit_length()


@dataclass(frozen=True)
class Calibration:
    """A rising, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)

    def threshold(self, probability: float) -> float:
        """The least margin that is given this probability."""
        above = int(np.searchsorted(self.probabilities, probability))
        if above in (0, len(self.margins)):
            return np.inf if above else -np.inf
        around = slice(above - 1, above + 1)
        return float(
            np.interp(probability, self.probabilities[around], self.margins[around])
        )


def fit_calibrated(
    values: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    count: int = 40,
    depth: int = 3,
) -> tuple[TreeEnsemble, Calibration]:
    """Trees from all rows, calibrated on the margins that each fold gets from trees that have not seen it."""
    unseen = np.zeros(len(labels))
    for fold in np.unique(folds):
        held = folds == fold
        unseen[held] = fit_trees(values[~held], labels[~held], count, depth).margins(
            values[held]
        )
    return fit_trees(values, labels, count, depth), fit_isotonic(unseen, labels)


def fit_trees(
    values: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> TreeEnsemble:
    """Newton boosting of the logistic loss, with splits chosen from histograms."""
    edges = np.array([_bin_edges(column) for column in values.T])
    bins = np.array(
        [np.searchsorted(own, column) for own, column in zip(edges, values.T)]
    )
    margins = np.zeros(len(labels))
    rows = np.arange(len(labels))
    trees = []
    for _ in range(count):
        predicted = 1 / (1 + np.exp(-margins))
        residuals, weights = labels - predicted, predicted * (1 - predicted)
        nodes, features, cuts = np.zeros(len(labels), np.int64), [], []
        for level in range(depth):
            feature, last_left = _best_splits(bins, nodes, 2**level, residuals, weights)
            nodes = 2 * nodes + (bins[feature[nodes], rows] > last_left[nodes])
            features.extend(feature)
            cuts.extend(edges[feature, last_left])
        pull, mass = (
            np.bincount(nodes, terms, 2**depth) for terms in (residuals, weights)
        )
        leaves = _LEARNING_RATE * pull / (mass + _LEAF_PENALTY)
        margins += leaves[nodes]
        trees.append((features, cuts, leaves))
    return TreeEnsemble(*map(np.array, zip(*trees)))


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Pool adjacent violators. Without examples, every margin gets the probability 0."""
    if not len(margins):
        return Calibration(np.zeros(1), np.zeros(1))
    distinct, groups, sizes = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for margin, positives, size in zip(
        distinct.tolist(), np.bincount(groups, labels).tolist(), sizes.tolist()
    ):
        low = margin
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, earlier_positives, earlier_size = pools.pop()
            positives = positives + earlier_positives
            size = size + earlier_size
        pools.append((low, margin, positives, size))
    table = np.array(pools)
    return Calibration(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Upper edges between distinct values, so that a mostly constant feature still resolves its other values."""
    distinct = np.unique(column)
    between = np.append((distinct[1:] + distinct[:-1]) / 2, np.finfo(np.float32).max)
    return between[np.linspace(0, len(between) - 1, _BINS).round().astype(int)]


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    residuals: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the feature to split on and its last bin that goes left."""
    gains = []
    for column in bins:
        cells = nodes * _BINS + column
        pull, mass = (
            np.bincount(cells, terms, node_count * _BINS)
            .reshape(-1, _BINS)
            .cumsum(axis=1)
            for terms in (residuals, weights)
        )
        right = (pull[:, -1:] - pull) ** 2 / (mass[:, -1:] - mass + _LEAF_PENALTY)
        gains.append(pull**2 / (mass + _LEAF_PENALTY) + right)
    return np.divmod(np.hstack(gains).argmax(axis=1), _BINS)
