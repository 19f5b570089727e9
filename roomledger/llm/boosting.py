"""Gradient-boosted decision trees, fitted on a bounded sample and evaluated as a Spark expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit

from roomledger.llm.columns import let

CUTS_PER_FEATURE = 24
# Added to each leaf's Hessian sum to keep leaves with few samples from taking large values.
L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees.

    Node ``n`` branches to ``2n + 2`` if its ``feature`` exceeds the ``cut`` threshold, otherwise to ``2n + 1``.
    """

    depth: int
    trees: list[dict[str, list]]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        total = np.zeros(len(features))
        row_idx = np.arange(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (
                        features[row_idx, np.take(tree["feature"], node)]
                        > np.take(tree["cut"], node)
                    )
                )
            total += np.take(tree["leaf"], node - len(tree["cut"]))
        return total

    def margin(self, features: Column) -> Column:
        """Predict the log-odds for an array column. The trees are a single literal, so the plan doesn't grow with them."""
        schema = "array<struct<feature: array<int>, cut: array<double>, leaf: array<double>>>"
        trees = from_json(lit(json.dumps(self.trees)), schema)

        def predict_tree(tree: Column, values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["feature"][node]] > tree["cut"][node]).cast("int")
                )

            node = aggregate(array_repeat(lit(0), self.depth), lit(0), select_child)
            return tree["leaf"][node - (2**self.depth - 1)]

        return let(
            features,
            lambda values: aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, values)
            ),
        )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, choosing each split from a fixed set of quantile thresholds."""
    quantile_levels = np.linspace(0, 1, CUTS_PER_FEATURE)
    quantiles = [
        np.unique(np.quantile(values, quantile_levels, method="lower"))
        for values in features.T
    ]
    feature_idx = np.repeat(np.arange(len(quantiles)), [len(q) for q in quantiles])
    thresholds = np.concatenate(quantiles)
    right_mask = (features[:, feature_idx] > thresholds).astype(float)

    margins, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        node_idx, splits = np.zeros(len(labels), int), []
        for level in range(depth):
            node_mask = node_idx == np.arange(2**level)[:, None]
            right_residual = (node_mask * residuals) @ right_mask
            right_hessian = (node_mask * hessians) @ right_mask
            left_residual = (node_mask @ residuals)[:, None] - right_residual
            left_hessian = (node_mask @ hessians)[:, None] - right_hessian
            gains = right_residual**2 / (
                right_hessian + L2_REGULARIZATION
            ) + left_residual**2 / (left_hessian + L2_REGULARIZATION)
            best_splits = gains.round(9).argmax(axis=1)
            node_idx = 2 * node_idx + right_mask[
                np.arange(len(labels)), best_splits[node_idx]
            ].astype(int)
            splits.extend(best_splits)
        leaf_values = (
            learning_rate
            * np.bincount(node_idx, residuals, 2**depth)
            / (np.bincount(node_idx, hessians, 2**depth) + L2_REGULARIZATION)
        )
        margins += leaf_values[node_idx]
        trees.append(
            {
                "feature": feature_idx[splits].tolist(),
                "cut": thresholds[splits].tolist(),
                "leaf": leaf_values.round(5).tolist(),
            }
        )
    return BoostedTrees(depth, trees)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins by damped Newton steps, returning slope and intercept."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * (probs * (1 - probs))
        ) @ inputs + L2_REGULARIZATION * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(weights[0]), float(weights[1])
