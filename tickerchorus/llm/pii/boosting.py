"""Gradient-boosted trees on integer features, trained on a small sample and evaluated as a Spark expression."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerchorus.llm.batches import sigmoid

# Feature values are clipped to this maximum.
MAX_FEATURE_VALUE = 63
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A row goes right if its feature exceeds the node's split threshold."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log-odds of the positive class."""

    trees: list[Tree]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble using Newton boosting with logistic loss (Friedman, Annals of Statistics 2001)."""
        features = np.minimum(features, MAX_FEATURE_VALUE)
        margins, trees = np.zeros(len(features)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            tree, leaf_indices = _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
            margins += np.take(tree.leaves, leaf_indices)
            trees.append(tree)
        return cls(trees, depth)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        total = np.zeros(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), int)
            for _ in range(self.depth):
                values = features[
                    np.arange(len(features)), np.take(tree.features, nodes)
                ]
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        np.minimum(values, MAX_FEATURE_VALUE)
                        > np.take(tree.cuts, nodes)
                    )
                )
            total += np.take(tree.leaves, nodes - len(tree.cuts))
        return total

    def margin(self, features: Column) -> Column:
        """Predict the log-odds for a feature array column. All trees are embedded in the query plan as one literal."""
        schema = "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), schema
        )

        def get_leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                value = F.least(
                    features[tree["features"][node]], F.lit(MAX_FEATURE_VALUE)
                )
                return 2 * node + F.when(value > tree["cuts"][node], 2).otherwise(1)

            return tree["leaves"][
                F.aggregate(F.lit([0] * self.depth), F.lit(0), descend)
                - (2**self.depth - 1)
            ]

        return F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
        )


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> tuple[Tree, np.ndarray]:
    """Grow one tree level by level using histogram-based splits. Return the tree and each row's leaf index."""
    num_rows, num_features = features.shape
    split_features = []
    thresholds = []
    nodes = np.zeros(num_rows, int)
    for level in range(depth):
        shape = (2**level, num_features, MAX_FEATURE_VALUE + 1)
        bin_indices = np.ravel_multi_index(
            (nodes[:, None], np.arange(num_features), features), shape
        ).ravel()
        cum_residual, cum_hessian = (
            np.bincount(bin_indices, np.repeat(values, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        left_score = cum_residual**2 / (cum_hessian + L2_PENALTY)
        right_score = (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + L2_PENALTY
        )
        feature, threshold = np.divmod(
            (left_score + right_score).reshape(2**level, -1).argmax(axis=1),
            MAX_FEATURE_VALUE + 1,
        )
        nodes = 2 * nodes + (
            features[np.arange(num_rows), feature[nodes]] > threshold[nodes]
        )
        split_features += feature.tolist()
        thresholds += threshold.tolist()
    leaves = (
        learning_rate
        * np.bincount(nodes, residuals, 2**depth)
        / (np.bincount(nodes, hessians, 2**depth) + L2_PENALTY)
    )
    return Tree(split_features, thresholds, leaves.round(4).tolist()), nodes


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return tuple(coefficients.tolist())
