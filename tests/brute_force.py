"""Brute-force reference implementations used to verify the operators."""

from collections.abc import Iterable, Mapping
from math import factorial

import numpy as np

from riskloom.models.model import FOREST, RiskModel


def impute_inputs(model: RiskModel, rows: Iterable[Mapping]) -> np.ndarray:
    x = np.array(
        [[row.get(name) for name in model.features] for row in rows], dtype=float
    )
    return np.where(
        np.isnan(x), [model_input.fill_value for model_input in model.inputs], x
    )


def _coalition_outputs(
    model: RiskModel, x: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Compute the model output per coalition and row, where ``masks[coalition]`` flags the observed features."""
    if model.is_linear:
        terms = [
            term.coef * (x[:, i] - term.center) / term.spread
            for i, term in enumerate(model.inputs)
        ]
        return model.intercept + masks @ np.array(terms)
    nodes = {
        (node["tree_no"], node["node_no"]): node for node in model.nodes.to_pylist()
    }

    def evaluate_node(tree_no: int, node_no: int) -> np.ndarray | float:
        node = nodes[tree_no, node_no]
        if node["feature"] is None:
            return node["leaf_value"]
        feature_index = model.features.index(node["feature"])
        left_cover_ratio = nodes[tree_no, node["left_no"]]["cover"] / node["cover"]
        p_left = np.where(
            masks[:, [feature_index]],
            x[:, feature_index] <= node["threshold"],
            left_cover_ratio,
        )
        return p_left * evaluate_node(tree_no, node["left_no"]) + (
            1 - p_left
        ) * evaluate_node(tree_no, node["right_no"])

    trees = [tree_no for tree_no, node_no in sorted(nodes) if node_no == 0]
    total = sum(
        (evaluate_node(tree_no, 0) for tree_no in trees), np.zeros((len(masks), len(x)))
    )
    return total / len(trees) if model.family == FOREST else model.intercept + total


def conditional_output(
    model: RiskModel, x: np.ndarray, feature_indices: Iterable[int]
) -> np.ndarray:
    """Compute the expected model output when only the features at ``feature_indices`` are observed."""
    return _coalition_outputs(
        model, x, np.isin([range(x.shape[1])], list(feature_indices))
    )[0]


def probability(model: RiskModel, x: np.ndarray) -> np.ndarray:
    output = conditional_output(model, x, range(x.shape[1]))
    return output if model.family == FOREST else 1 / (1 + np.exp(-output))


def shapley_values(model: RiskModel, x: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by summing each feature's weighted marginal contributions over all coalitions."""
    n_features = x.shape[1]
    outputs = _coalition_outputs(
        model,
        x,
        np.array(
            [
                [mask >> i & 1 for i in range(n_features)]
                for mask in range(1 << n_features)
            ]
        ),
    )
    values = np.zeros_like(x)
    for i in range(n_features):
        for mask in (mask for mask in range(1 << n_features) if not mask >> i & 1):
            weight = (
                factorial(mask.bit_count())
                * factorial(n_features - mask.bit_count() - 1)
                / factorial(n_features)
            )
            values[:, i] += weight * (outputs[mask | 1 << i] - outputs[mask])
    return values


def roc_auc(labels: Iterable, scores: Iterable) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.array(list(labels))
    scores = np.array(list(scores), dtype=float)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def _balanced_weights(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.bincount(y)[y])


def logistic_objective(
    x: np.ndarray, y: np.ndarray, intercept: float, coefs: np.ndarray, c: float = 1.0
) -> float:
    margin = intercept + x @ coefs
    return coefs @ coefs / 2 + c * _balanced_weights(y) @ (
        np.logaddexp(0, margin) - y * margin
    )


def fit_logistic_newton(
    x: np.ndarray, y: np.ndarray, c: float = 1.0
) -> tuple[float, np.ndarray]:
    """Minimize ``logistic_objective`` with Newton's method and return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(x)), x])
    weights = c * _balanced_weights(y)
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (weights * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (p - y)) + penalty @ beta
        )
    return beta[0], beta[1:]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def min_kmeans_cost(points: np.ndarray, n_clusters: int, n_init: int = 100) -> float:
    """Return the lowest k-means cost across ``n_init`` runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < n_clusters:
            min_sq_distances = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [
                    centers,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        previous_labels = None
        while not np.array_equal(
            previous_labels, labels := squared_distances(points, centers).argmin(axis=1)
        ):
            previous_labels = labels
            centers = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)
