"""Gradient-boosted trees, trained on aggregated counts of small integer features and scored as a SQL expression.

Splits and leaf values follow the second-order method of Chen and Guestrin (2016) for the logistic loss.
"""

from dataclasses import dataclass

import numpy as np

_L2 = 1.0


@dataclass(frozen=True)
class Examples:
    """Distinct feature vectors with their total and positive label counts."""

    features: np.ndarray
    counts: np.ndarray
    positives: np.ndarray

    def where(self, mask: np.ndarray) -> "Examples":
        """Return the examples selected by ``mask``."""
        return Examples(self.features[mask], self.counts[mask], self.positives[mask])


@dataclass(frozen=True)
class SplitNode:
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    at_most: int
    then: "Tree"
    otherwise: "Tree"


Tree = SplitNode | float


def fit_boosted_trees(
    examples: Examples, n_trees: int, max_depth: int, learning_rate: float
) -> list[Tree]:
    """Fit gradient-boosted trees whose outputs sum to the log odds of the positive class."""
    trees = []
    log_odds = np.zeros(len(examples.counts))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        gradient = examples.counts * probs - examples.positives
        hessian = examples.counts * probs * (1 - probs)
        trees.append(
            _grow_tree(examples.features, gradient, hessian, max_depth, learning_rate)
        )
        log_odds += predict_margins(trees[-1:], examples.features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (sum of tree outputs) for each row of features."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, SplitNode):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.at_most,
            predict_tree(tree.then),
            predict_tree(tree.otherwise),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: list[Tree], features: str) -> str:
    """Build the SQL equivalent of ``predict_margins`` over the array expression ``features``."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, SplitNode):
            return f"{tree!r}D"
        return f"if({features}[{tree.feature}] <= {tree.at_most}, {to_sql(tree.then)}, {to_sql(tree.otherwise)})"

    return " + ".join(["0D", *map(to_sql, trees)])


def fit_platt_scaling(margins: np.ndarray, examples: Examples) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log odds, using smoothed targets (Platt 1999)."""
    negatives = examples.counts - examples.positives
    targets = examples.positives * (
        1 - 1 / (examples.positives.sum() + 2)
    ) + negatives / (negatives.sum() + 2)
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (examples.counts * probs * (1 - probs)) @ inputs
        coefs -= np.linalg.solve(
            hessian + np.eye(2), inputs.T @ (examples.counts * probs - targets)
        )
    return float(coefs[0]), float(coefs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + _L2) + 1e-9
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else []):
        left_grad = np.bincount(values, gradient).cumsum()
        left_hess = np.bincount(values, hessian).cumsum()
        gains = left_grad**2 / (left_hess + _L2) + (grad_sum - left_grad) ** 2 / (
            hess_sum - left_hess + _L2
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(-learning_rate * grad_sum / (hess_sum + _L2))
    left = features[:, best_split[0]] <= best_split[1]
    children = [
        _grow_tree(features[x], gradient[x], hessian[x], max_depth - 1, learning_rate)
        for x in (left, ~left)
    ]
    return SplitNode(*best_split, *children)
