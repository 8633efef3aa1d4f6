"""Brute-force reference implementations used to verify the model computations."""

from itertools import combinations
from math import factorial

import numpy as np

from stayscope.schema import ATTRIBUTES, FEATURES, INDICATORS, NUMERIC_COLUMNS


def logistic(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


def feature_matrix(rows: list[dict]) -> np.ndarray:
    return np.array(
        [
            [row[name] for name in NUMERIC_COLUMNS]
            + [row[category] == level for category, level in INDICATORS.values()]
            for row in rows
        ],
        dtype=float,
    )


def labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["churn"] for row in rows], dtype=float)


def balanced_sample_weights(y: np.ndarray) -> np.ndarray:
    return np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))


def auc(y, scores, margin: float = 0.0) -> float:
    """Compute pairwise AUC, requiring a score difference above ``margin``; ties count half."""
    y, scores = np.asarray(y), np.asarray(scores)
    score_diffs = scores[y == 1][:, None] - scores[y == 0]
    return (score_diffs > margin).mean() + (score_diffs == margin).mean() / 2


def f1(y: np.ndarray, scores: np.ndarray) -> float:
    return 2 * (y * (scores > 0.5)).sum() / (y.sum() + (scores > 0.5).sum())


def fit_logistic(rows: list[dict], c: float):
    """Fit L2-regularised logistic regression with Newton's method.

    Return the coefficients (intercept last) and a function that scores rows.
    """
    x, y = feature_matrix(rows), labels(rows)
    mean = x.mean(axis=0)
    std = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack([(features - mean) / std, np.ones(len(features))])

    z = build_design_matrix(x)
    weight = c * balanced_sample_weights(y)
    beta, penalty = np.zeros(z.shape[1]), np.diag([1.0] * len(FEATURES) + [0.0])
    for _ in range(30):
        p = logistic(z @ beta)
        hessian = z.T @ (z * (weight * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hessian, z.T @ (weight * (p - y)) + penalty @ beta)
    return beta, lambda new_rows: logistic(
        build_design_matrix(feature_matrix(new_rows)) @ beta
    )


def greedy_leaves(
    x: np.ndarray, max_depth: int, score_fn, is_valid=np.any
) -> list[np.ndarray]:
    """Grow a tree by exact greedy split search and return its leaves as row masks."""

    def grow(mask: np.ndarray, depth: int) -> list[np.ndarray]:
        best, best_score = None, score_fn(mask) + 1e-6
        for column in x.T if depth else []:
            for threshold in np.unique(column[mask])[:-1]:
                split = mask & (column <= threshold), mask & (column > threshold)
                if (
                    all(map(is_valid, split))
                    and sum(map(score_fn, split)) > best_score + 1e-9
                ):
                    best, best_score = split, sum(map(score_fn, split))
        return (
            [leaf for child in best for leaf in grow(child, depth - 1)]
            if best
            else [mask]
        )

    return grow(np.ones(len(x), dtype=bool), max_depth)


def gini_quality(y: np.ndarray, weight: np.ndarray):
    def score_node(mask: np.ndarray) -> float:
        positive_rate = np.average(y[mask], weights=weight[mask])
        return -weight[mask].sum() * 2 * positive_rate * (1 - positive_rate)

    return score_node


def predict_from_saved_model(model: dict, rows: list[dict]) -> np.ndarray:
    """Predict probabilities directly from a saved model record."""
    x = dict(zip(FEATURES, feature_matrix(rows).T))
    z = {
        t["feature"]: (x[t["feature"]] - t["center"]) / t["spread"]
        for t in model["terms"]
    }
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}

    def walk(tree_no: int, node_no: int):
        node = nodes[tree_no, node_no]
        if node.get("feature") is None:
            return np.full(len(rows), node["leaf_value"])
        goes_left = z[node["feature"]] <= node["threshold"]
        return np.where(
            goes_left, walk(tree_no, node["left_no"]), walk(tree_no, node["right_no"])
        )

    leaf_values = [walk(tree_no, 0) for tree_no, node_no in nodes if node_no == 0]
    if model["link_kind"] == "mean":
        return np.mean(leaf_values, axis=0)
    terms = sum(
        t["weight"] * z[t["feature"]] + t["square_weight"] * z[t["feature"]] ** 2
        for t in model["terms"]
    )
    return logistic(model["intercept"] + terms + sum(leaf_values))


def shapley_values(model: dict, row: dict, background: list[dict]) -> dict[str, float]:
    """Compute exact Shapley values by scoring every attribute subset on each background row."""
    n = len(ATTRIBUTES)
    subsets = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(ATTRIBUTES, size)
    ]
    samples = [
        base | {name: row[name] for name in subset}
        for subset in subsets
        for base in background
    ]
    coalition_values = dict(
        zip(
            subsets,
            predict_from_saved_model(model, samples)
            .reshape(len(subsets), -1)
            .mean(axis=1),
        )
    )
    return {
        name: sum(
            factorial(len(subset))
            * factorial(n - len(subset) - 1)
            / factorial(n)
            * (coalition_values[subset | {name}] - coalition_values[subset])
            for subset in subsets
            if name not in subset
        )
        for name in ATTRIBUTES
    }
