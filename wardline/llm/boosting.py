"""Gradient-boosted trees for binary classification, evaluated as a single SQL expression.

Trees are fitted to a small table of distinct feature rows and their counts, using Newton steps on
the logistic loss (Friedman, Hastie and Tibshirani, "Additive Logistic Regression", 2000).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm import logistic

L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with `feature` <= `threshold` to `low`. Leaves are floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    num_trees: int = 24,
    max_depth: int = 3,
    learning_rate: float = 0.5,
) -> list[Tree]:
    """Fit trees that sum to the positive-class log odds. Row `i` represents `totals[i]` examples."""

    def grow_tree(indices: np.ndarray, remaining_depth: int) -> Tree:
        def score_node(node_indices: np.ndarray) -> float:
            return residuals[node_indices].sum() ** 2 / (
                hessians[node_indices].sum() + L2_PENALTY
            )

        best_split = None
        best_score = score_node(indices) + MIN_SPLIT_GAIN
        for feature, values in enumerate(
            features[indices].T if remaining_depth else ()
        ):
            for threshold in np.unique(values)[:-1]:
                low = indices[values <= threshold]
                high = indices[values > threshold]
                if (split_score := score_node(low) + score_node(high)) > best_score:
                    best_split = (feature, float(threshold), low, high)
                    best_score = split_score
        if best_split is None:
            return float(
                learning_rate
                * residuals[indices].sum()
                / (hessians[indices].sum() + L2_PENALTY)
            )
        feature, threshold, low, high = best_split
        return Split(
            feature,
            threshold,
            grow_tree(low, remaining_depth - 1),
            grow_tree(high, remaining_depth - 1),
        )

    trees: list[Tree] = []
    for _ in range(num_trees):
        probs = logistic.sigmoid(predict_margins(trees, features))
        residuals, hessians = positives - totals * probs, totals * probs * (1 - probs)
        trees.append(grow_tree(np.arange(len(features)), max_depth))
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the margin (sum of tree outputs) for each row of `features`."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        is_low = features[:, tree.feature] <= tree.threshold
        return np.where(is_low, predict_tree(tree.low), predict_tree(tree.high))

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def build_margin_column(trees: list[Tree], features: Column) -> Column:
    """Build an expression that sums the tree outputs for an array column of features."""

    def build_tree_expr(tree: Tree) -> Column:
        if not isinstance(tree, Split):
            return F.lit(tree)
        is_low = features[tree.feature] <= tree.threshold
        return F.when(is_low, build_tree_expr(tree.low)).otherwise(
            build_tree_expr(tree.high)
        )

    return F.aggregate(
        F.array(*map(build_tree_expr, trees)), F.lit(0.0), lambda acc, x: acc + x
    )
