"""Naive reference implementations of the isolation forest calculations, used to verify the optimized versions."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np


def path_length_correction(n: int) -> float:
    return (
        0.0
        if n <= 1
        else 1.0 if n == 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
    )


def group_nodes_by_tree(nodes: list[dict]) -> list[dict[int, dict]]:
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_id"]][node["node_no"]] = node
    return list(trees.values())


def _expected_tree_output(tree: dict, node_no: int, row, feature_masks):
    node = tree[node_no]
    if node["feature_index"] is None or node["cut"] is None:
        return node["depth"] + path_length_correction(node["n_rows"])
    branch = int(row[node["feature_index"]] > node["cut"])
    if feature_masks is None:
        return _expected_tree_output(tree, 2 * node_no + branch, row, feature_masks)
    child_outputs = [
        _expected_tree_output(tree, 2 * node_no + side, row, feature_masks)
        for side in (0, 1)
    ]
    n_left, n_right = (tree[2 * node_no + side]["n_rows"] for side in (0, 1))
    weighted_mean = (n_left * child_outputs[0] + n_right * child_outputs[1]) / (
        n_left + n_right
    )
    return np.where(
        feature_masks[node["feature_index"]], child_outputs[branch], weighted_mean
    )


def mean_path_length(trees: list[dict], row) -> float:
    return sum(_expected_tree_output(tree, 1, row, None) for tree in trees) / len(trees)


def shapley_values(trees: list[dict], row) -> tuple[list[float], float]:
    """Return each feature's Shapley value, computed over all feature subsets, and the base (empty subset) value."""
    n = len(row)
    subsets = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(range(n), size)
    ]
    feature_masks = np.array(
        [[feature in subset for subset in subsets] for feature in range(n)]
    )
    totals = sum(
        (_expected_tree_output(tree, 1, row, feature_masks) for tree in trees),
        np.zeros(len(subsets)),
    )
    subset_values = dict(zip(subsets, totals / len(trees), strict=True))
    contributions = [
        sum(
            (subset_values[s | {feature}] - subset_values[s])
            / (n * math.comb(n - 1, len(s)))
            for s in subsets
            if feature not in s
        )
        for feature in range(n)
    ]
    return contributions, subset_values[frozenset()]


def asymptotic_scores(
    train_data: np.ndarray, rows: np.ndarray, n_trees: int = 1000
) -> np.ndarray:
    """Score ``rows`` with an isolation forest large enough that sampling variance is negligible."""
    rng = np.random.default_rng(1)
    sample_size = min(256, len(train_data))
    max_depth = math.ceil(math.log2(max(sample_size, 2)))
    path_length_sums = np.zeros(len(rows))

    def split_node(sample, row_indices, depth):
        splittable_features = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
        if depth == max_depth or not len(splittable_features):
            path_length_sums[row_indices] += depth + path_length_correction(len(sample))
            return
        feature = rng.choice(splittable_features)
        values = sample[:, feature]
        threshold = min(
            rng.uniform(values.min(), values.max()), np.nextafter(values.max(), -np.inf)
        )
        left_mask = rows[row_indices, feature] <= threshold
        split_node(sample[values <= threshold], row_indices[left_mask], depth + 1)
        split_node(sample[values > threshold], row_indices[~left_mask], depth + 1)

    for _ in range(n_trees):
        split_node(
            train_data[rng.choice(len(train_data), sample_size, replace=False)],
            np.arange(len(rows)),
            0,
        )
    return (
        2 ** (-path_length_sums / n_trees / path_length_correction(sample_size))
        if sample_size > 1
        else np.full(len(rows), 0.5)
    )


def clean_feature_matrix(rows, features) -> np.ndarray:
    matrix = np.array([[row[name] for name in features] for row in rows], dtype=float)
    return np.where(np.isfinite(matrix), matrix, 0.0)


def assert_near_asymptotic_scores(
    scores, train_data: np.ndarray, rows: np.ndarray
) -> None:
    abs_errors = np.abs(np.array(scores) - asymptotic_scores(train_data, rows))
    assert abs_errors.max() < 0.06 and abs_errors.mean() < 0.02, (
        abs_errors.max(),
        abs_errors.mean(),
    )


def assign_risk_levels(risk_scores) -> list[str]:
    alert_scores = [score for score in risk_scores if score > 0]
    q1, q3 = np.quantile(alert_scores or [0], [0.25, 0.75])
    return [
        "NORMAL" if s <= 0 else "HIGH" if s >= q3 else "MEDIUM" if s >= q1 else "LOW"
        for s in risk_scores
    ]
