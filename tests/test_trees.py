"""Check the executor-side tree routines against naive reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from riskgrove.errors import ModelError
from riskgrove.functions import trees
from riskgrove.operators.forest import NODE_COLUMNS, Forest
from tests import plain_forest


def build_forest_nodes(sample: np.ndarray, n_trees: int) -> list[dict]:
    return [
        dict(zip(NODE_COLUMNS, (tree_id, *node), strict=True))
        for tree_id in range(n_trees)
        for node in trees.build_tree(sample, np.random.default_rng(tree_id))
    ]


def extract_leaves(nodes: list[dict], n_features: int) -> trees.Leaves:
    return trees.Leaves.of(Forest.of(pa.Table.from_pylist(nodes)).arrays(), n_features)


def test_expected_depth():
    depths = [trees.expected_depth(n) for n in (0, 1, 2, 3, 4, 256)]
    assert depths == pytest.approx([0, 0, 1, 1.207392, 1.851656, 10.244771], abs=1e-6)


def test_splits_are_uniform_over_non_constant_features():
    sample = np.random.default_rng(0).uniform(size=(4, 5)) * [1, 0, 1e6, 0, 1e-6]
    roots = [node for node in build_forest_nodes(sample, 3000) if node["node_no"] == 1]
    split_frequencies = np.bincount([node["feature_index"] for node in roots]) / 3000
    assert split_frequencies == pytest.approx([1 / 3, 0, 1 / 3, 0, 1 / 3], abs=0.03)
    scaled_thresholds = [
        (node["cut"] - sample[:, 0].min()) / np.ptp(sample[:, 0])
        for node in roots
        if node["feature_index"] == 0
    ]
    assert np.quantile(scaled_thresholds, [0, 0.25, 0.5, 0.75, 1]) == pytest.approx(
        [0, 0.25, 0.5, 0.75, 1], abs=0.05
    )


def test_identical_rows_produce_single_leaf():
    assert list(trees.build_tree(np.ones((9, 3)), np.random.default_rng(0))) == [
        (1, 0, 9, None, None)
    ]


def test_path_lengths_match_tree_traversal_including_at_split_thresholds():
    rng = np.random.default_rng(1)
    # Uniformly distributed rows produce trees with more than 64 leaves, and 150 trees span multiple blocks.
    nodes = build_forest_nodes(rng.uniform(size=(256, 4)), 150)
    boundary_rows = [
        [node["cut"]] * 4 for node in nodes[:60] if node["cut"] is not None
    ]
    rows = np.vstack([rng.uniform(-0.5, 1.5, size=(300, 4)), boundary_rows])
    forest = plain_forest.group_nodes_by_tree(nodes)
    assert trees.PathLengths(extract_leaves(nodes, 4))(rows) == pytest.approx(
        [plain_forest.mean_path_length(forest, row) for row in rows], abs=1e-11
    )


def test_path_lengths_are_independent_of_batching():
    rows = np.random.default_rng(2).normal(size=(700, 3))
    path_lengths = trees.PathLengths(
        extract_leaves(build_forest_nodes(rows[:256], 20), 3)
    )
    assert list(path_lengths(rows)[::50]) == [
        path_lengths(row[None])[0] for row in rows[::50]
    ]


def test_shapley_values_match_brute_force():
    rows = np.random.default_rng(3).lognormal(size=(256, 10)) * ([1] * 9 + [0])
    nodes = build_forest_nodes(rows, 12)
    explainer = trees.ShapleyValues(extract_leaves(nodes, 10))
    for row, actual in zip(rows[:4], explainer(rows[:4]), strict=True):
        expected, expected_base = plain_forest.shapley_values(
            plain_forest.group_nodes_by_tree(nodes), row
        )
        assert (*actual, explainer.base) == pytest.approx(
            (*expected, expected_base), abs=1e-11
        )
        assert actual[9] == 0


@pytest.mark.parametrize("lost_node", [1, 3])
def test_rejects_forest_with_missing_node(lost_node):
    nodes = build_forest_nodes(np.random.default_rng(4).uniform(size=(16, 2)), 2)
    with pytest.raises(ModelError, match="incomplete"):
        extract_leaves(
            [
                node
                for node in nodes
                if (node["tree_id"], node["node_no"]) != (1, lost_node)
            ],
            2,
        )
