"""Gradient-boosted decision trees for binary classification, evaluated as a Spark expression.

The model is trained on a small labelled sample (Friedman 2001, with Newton steps on the logistic loss). The fitted
trees are embedded in the query plan as a literal, so inference needs no Python on the executors.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_L2_REGULARIZATION = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Tree:
    """A complete binary decision tree.

    Node ``i`` branches to ``2i + 2`` if its feature exceeds the split threshold ``cut[i]``, otherwise to ``2i + 1``.
    """

    feature: list[int]
    cut: list[float]
    leaf: list[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        node = np.zeros(len(features), np.int64)
        for _ in range(len(self.cut).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, np.take(self.feature, node)]
                    > np.take(self.cut, node)
                )
            )
        return np.take(self.leaf, node - len(self.cut))


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. The positive class has log-odds ``slope * sum of leaf values + intercept``."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with slope and intercept fitted to held-out data by Platt scaling (Platt 1999)."""
        targets = np.where(
            labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        inputs = np.column_stack([self.margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(50):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-9 * np.eye(2)
            weights -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return replace(self, slope=float(weights[0]), intercept=float(weights[1]))

    def probability(self, features: Column) -> Column:
        """Return `predict` as a Spark expression over an array column.

        `features` should be a plain column reference, since it is evaluated at every node.
        """
        schema = "array<struct<feature: array<int>, cut: array<double>, leaf: array<double>>>"
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), schema
        )
        n_splits = len(self.trees[0].cut)

        def add_leaf_value(margin: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["feature"][node]] > tree["cut"][node]).cast("int")
                )

            leaf_node = F.aggregate(
                F.array_repeat(F.lit(0), n_splits.bit_length()), F.lit(0), descend
            )
            return margin + tree["leaf"][leaf_node - n_splits]

        return 1 / (
            1
            + F.exp(
                -self.slope * F.aggregate(trees, F.lit(0.0), add_leaf_value)
                - self.intercept
            )
        )


def _fit_tree(
    bin_values: list[np.ndarray],
    bins: np.ndarray,
    grad_hess: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow one tree level by level from histograms of the loss gradients and Hessians in `grad_hess`."""
    rows = np.arange(len(bins))
    n_bins = max(map(len, bin_values))
    flat_bins = np.arange(len(bin_values)) * n_bins + bins
    node, features, thresholds = np.zeros(len(bins), np.int64), [], []
    for n_nodes in 2 ** np.arange(depth):
        shape = (n_nodes, len(bin_values), n_bins)
        hist_idx = (node[:, None] * len(bin_values) * n_bins + flat_bins).ravel()
        g, h = (
            np.bincount(hist_idx, np.repeat(d, len(bin_values)), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for d in grad_hess
        )
        gain = g**2 / (h + _L2_REGULARIZATION) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_REGULARIZATION
        )
        feature, split_bin = np.divmod(gain.reshape(n_nodes, -1).argmax(1), n_bins)
        features += feature.tolist()
        thresholds += [
            float(bin_values[f].take([b, b + 1], mode="clip").mean())
            for f, b in zip(feature, split_bin)
        ]
        node = 2 * node + (bins[rows, feature[node]] > split_bin[node])
    g, h = (np.bincount(node, d, 2**depth) for d in grad_hess)
    return Tree(
        features, thresholds, (-learning_rate * g / (h + _L2_REGULARIZATION)).tolist()
    )


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Train an ensemble to predict the boolean `labels` from `features`, which has one row per sample."""
    bin_values = [np.unique(column) for column in features.T]
    bins = np.column_stack(
        [
            np.searchsorted(values, column)
            for values, column in zip(bin_values, features.T)
        ]
    )
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        trees.append(
            _fit_tree(
                bin_values,
                bins,
                np.array([probs - labels, probs * (1 - probs)]),
                depth,
                learning_rate,
            )
        )
        margins += trees[-1].predict(features)
    return BoostedTrees(tuple(trees))
