"""Executor-side routines to build an isolation tree from a sample, and to score and explain Arrow batches.

The algorithm is from Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Leaf lookup uses bitmasks,
following Lucchese et al., "QuickScorer" (SIGIR 2015). SHAP values follow Lundberg et al.,
"From local explanations to global understanding with explainable AI for trees" (2020).
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
# Path lengths are summed in fixed point with this resolution, so that equal totals are bitwise identical.
PATH_UNIT = 2.0**-40

_WORD_BITS = 64
# Process leaves and rows in chunks small enough for their bitmasks to fit in the CPU cache.
_WORDS_PER_BLOCK = 128
_ROWS_PER_CHUNK = 256


def expected_depth(n_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(max(n_rows - 1, 0))
    depth = 2 * (math.log(n_rows - 1) + EULER_GAMMA) - 2 * (n_rows - 1) / n_rows
    return round(depth / PATH_UNIT) * PATH_UNIT


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """View an Arrow column of equal-length lists as a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _sample_split(
    rows: np.ndarray, rng: np.random.Generator
) -> tuple[int, float] | tuple[None, None]:
    """Sample a non-constant feature and a threshold that leaves rows on both sides of the split."""
    mins, maxs = rows.min(axis=0), rows.max(axis=0)
    (candidates,) = (maxs > mins).nonzero()
    if not len(candidates):
        return None, None
    feature = int(candidates[int(rng.random() * len(candidates))])
    low = float(mins[feature])
    high = float(maxs[feature])
    return feature, min(low + rng.random() * (high - low), math.nextafter(high, low))


def build_tree(sample: np.ndarray, rng: np.random.Generator) -> Iterator[tuple]:
    """Build an isolation tree from a sample, yielding (node_no, depth, n_rows, feature_index, cut) per node."""
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    stack = [(1, 0, sample)]
    while stack:
        node_no, depth, rows = stack.pop()
        can_split = depth < max_depth and len(rows) > 1
        feature, threshold = _sample_split(rows, rng) if can_split else (None, None)
        if feature is not None:
            left_mask = rows[:, feature] <= threshold
            stack.append((2 * node_no, depth + 1, rows[left_mask]))
            stack.append((2 * node_no + 1, depth + 1, rows[~left_mask]))
        yield node_no, depth, len(rows), feature, threshold


class Leaves(NamedTuple):
    """The leaves of a forest, ordered by tree.

    ``low``, ``high`` and ``cover`` have one column per feature. A row reaches a leaf if ``low < value <= high``
    for every feature. ``cover`` is the fraction of training rows that pass the splits on that feature.
    """

    tree: np.ndarray
    path_length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cover: np.ndarray

    @classmethod
    def of(cls, nodes: dict[str, np.ndarray], n_features: int) -> "Leaves":
        """Extract the leaves by traversing all trees breadth-first, narrowing the bounds at each split."""
        n_rows = nodes["n_rows"]
        is_leaf = nodes["feature_index"] < 0
        low, high, cover = (
            np.full((len(n_rows), n_features), initial)
            for initial in (-np.inf, np.inf, 1.0)
        )
        frontier = np.flatnonzero(nodes["node_no"] == 1)
        leaves_by_level = []
        while len(frontier):
            leaves_by_level.append(frontier[is_leaf[frontier]])
            parent = frontier[~is_leaf[frontier]]
            feature = nodes["feature_index"][parent]
            threshold = nodes["cut"][parent]
            left = nodes["left"][parent]
            right = left + 1
            for values in (low, high, cover):
                values[left] = values[right] = values[parent]
            high[left, feature] = np.minimum(high[left, feature], threshold)
            low[right, feature] = np.maximum(low[right, feature], threshold)
            left_fraction = n_rows[left] / np.maximum(n_rows[left] + n_rows[right], 1)
            cover[left, feature] *= left_fraction
            cover[right, feature] *= 1 - left_fraction
            frontier = np.concatenate([left, right])

        leaf = np.sort(np.concatenate(leaves_by_level))
        sizes, size_indices = np.unique(n_rows[leaf], return_inverse=True)
        path_length = (
            nodes["depth"][leaf]
            + np.array([expected_depth(int(size)) for size in sizes])[size_indices]
        )
        return cls(
            nodes["tree"][leaf],
            path_length,
            low[leaf],
            np.maximum(low[leaf], high[leaf]),
            cover[leaf],
        )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(np.unique(self.tree))


class _LeafBlock:
    """Bitmask index with one ``bit`` per leaf. A ``word`` holds leaves of one tree, so a row matches at most one."""

    def __init__(self, leaves: Leaves, word: np.ndarray, bit: np.ndarray):
        n_words = word[-1] + 1
        mask = np.uint64(1) << bit.astype(np.uint64)
        # Each word has a trailing sentinel entry, which is read when none of its leaves match.
        self._units = np.zeros((n_words, _WORD_BITS + 1), np.int64)
        self._units[word, bit] = leaves.path_length / PATH_UNIT
        # For each feature: the sorted bin edges, and a bitmask of the leaves reachable from each bin.
        self._edges, self._allowed = [], []
        for low, high in zip(leaves.low.T, leaves.high.T, strict=True):
            edges = np.union1d(low, high)
            toggle_masks = np.zeros((len(edges) + 1, n_words), np.uint64)
            for bound in (low, high):
                np.bitwise_xor.at(
                    toggle_masks, (np.searchsorted(edges, bound, "right"), word), mask
                )
            self._edges.append(edges)
            self._allowed.append(np.bitwise_xor.accumulate(toggle_masks))

    def path_units(self, rows: np.ndarray) -> np.ndarray:
        """Sum the path lengths of the leaves that each row reaches, in multiples of ``PATH_UNIT``."""
        feature_bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self._edges, rows.T, strict=True)
        ]
        word_offsets = np.arange(0, self._units.size, _WORD_BITS + 1)
        total = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            leaf_mask = self._allowed[0].take(feature_bins[0][chunk], axis=0)
            for bin_masks, bins in zip(
                self._allowed[1:], feature_bins[1:], strict=True
            ):
                leaf_mask &= bin_masks.take(bins[chunk], axis=0)
            bit = np.bitwise_count(leaf_mask - np.uint64(1))
            total[chunk] = self._units.take(word_offsets + bit).sum(axis=1)
        return total


class PathLengths:
    """Compute each row's mean path length by intersecting per-feature leaf bitmasks instead of traversing trees."""

    def __init__(self, leaves: Leaves):
        index_in_tree = np.arange(len(leaves.tree)) - np.searchsorted(
            leaves.tree, leaves.tree
        )
        bit = index_in_tree % _WORD_BITS
        block_ids, word = np.divmod(np.cumsum(bit == 0) - 1, _WORDS_PER_BLOCK)
        self._n_trees = leaves.n_trees
        self._blocks = []
        for block_id in np.unique(block_ids):
            mask = block_ids == block_id
            self._blocks.append(
                _LeafBlock(
                    Leaves(*(values[mask] for values in leaves)), word[mask], bit[mask]
                )
            )

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (
            sum(block.path_units(rows) for block in self._blocks)
            * PATH_UNIT
            / self._n_trees
        )


class ShapleyValues:
    """Compute exact SHAP values: each feature's contribution to a row's mean path length.

    A leaf's contribution depends only on which of its few constraints the row satisfies, so it is
    precomputed for every such pattern. The Shapley weights are a Beta integral of a polynomial, which
    Gauss-Legendre quadrature evaluates exactly.
    """

    def __init__(self, leaves: Leaves):
        leaf_values = leaves.path_length / leaves.n_trees
        self.base = float(leaf_values @ leaves.cover.prod(axis=1))
        constrained = (
            (leaves.low > -np.inf) | (leaves.high < np.inf) | (leaves.cover < 1)
        )
        constraint_counts = constrained.sum(axis=1)
        self._leaves = []
        for n_constraints in np.unique(constraint_counts[constraint_counts > 0]):
            points, weights = np.polynomial.legendre.leggauss((n_constraints + 1) // 2)
            # Axes: (explained feature, quadrature point, other feature, pattern).
            p_known = ((points + 1) / 2)[:, None, None]
            satisfied = (
                np.arange(2**n_constraints) >> np.arange(n_constraints)[:, None]
            ) & 1
            is_other = ~np.eye(n_constraints, dtype=bool)[:, None, :, None]
            for leaf in np.flatnonzero(constraint_counts == n_constraints):
                features = np.flatnonzero(constrained[leaf])
                low, high, cover = (
                    values[leaf, features, None]
                    for values in (leaves.low, leaves.high, leaves.cover)
                )
                p_pass_others = np.where(
                    is_other, p_known * satisfied + (1 - p_known) * cover, 1
                ).prod(axis=2)
                contributions = (
                    leaf_values[leaf]
                    * (satisfied - cover)
                    * (weights / 2 @ p_pass_others)
                )
                self._leaves.append((features, low, high, contributions))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)
        shap_values = np.zeros_like(columns)
        bit_weights = 2.0 ** np.arange(len(columns))
        for features, low, high, contributions in self._leaves:
            values = columns[features]
            pattern = bit_weights[: len(features)] @ ((values > low) & (values <= high))
            shap_values[features] += contributions.take(pattern.astype(np.intp), axis=1)
        return shap_values.T
