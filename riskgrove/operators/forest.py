"""Distributed isolation forest: sampling, training, scoring and feature attribution.

Sampling uses hashes of the random state and the row key, so the trained forest is independent of
row order, partitioning and task retries.
"""

import math
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgrove.config import ScreeningConfig
from riskgrove.errors import ModelError
from riskgrove.functions import sql, trees
from riskgrove.operators.scaling import POPULATION_COLUMN, VECTOR_COLUMN

NODE_SCHEMA = "tree_id bigint, node_no bigint, depth int, n_rows int, feature_index int, cut double"
NODE_COLUMNS = ("tree_id", "node_no", "depth", "n_rows", "feature_index", "cut")
# Forests are broadcast in blocks of whole trees. This caps the nodes per block, excluding its last tree.
NODES_PER_BROADCAST = 1_000_000
# CDF of a Poisson distribution with mean _DRAWS_PER_RANGE.
_DRAWS_PER_RANGE = 2
_POISSON_CDF = list(
    accumulate(
        math.exp(-_DRAWS_PER_RANGE) * _DRAWS_PER_RANGE**n / math.factorial(n)
        for n in range(22)
    )
)


def _lot(hash_column: str) -> str:
    """Return a SQL expression that maps a 64-bit hash to a uniform value in [0, 1)."""
    return f"shiftrightunsigned({hash_column}, 11) * {sql.number(2.0**-53)}"


def _with_candidate_trees(pool: DataFrame, probability: str, n_trees: int) -> DataFrame:
    """Explode each row by candidate ``tree_id``, selecting each tree independently with at least ``probability``.

    Tree IDs are split into ranges, and each row makes a Poisson-distributed number of draws per range. The
    range width is derived from the probability, so cost scales with output rows rather than rows times trees.
    """
    width = f"IF({probability} < 0.6, floor(-{_DRAWS_PER_RANGE} / log1p(-{probability})), 1)"
    draws = (
        f"filter({sql.array(map(sql.number, _POISSON_CDF))}, share -> share <= _luck)"
    )
    offsets = f"array_distinct(transform({draws}, (share, draw) -> pmod(xxhash64(_hash, _first, draw), _width)))"
    return (
        pool.selectExpr("*", f"{width} AS _width")
        .selectExpr("*", f"explode(sequence(0L, {n_trees - 1}L, _width)) AS _first")
        .selectExpr("*", f"{_lot('xxhash64(_hash, _first, -1)')} AS _luck")
        .selectExpr("*", f"explode(IF(_width = 1, array(0L), {offsets})) AS _offset")
        .selectExpr(*map(sql.identifier, pool.columns), "_first + _offset AS tree_id")
        .where(f"tree_id < {n_trees}")
    )


def draw_samples(
    rows: DataFrame, key: str, config: ScreeningConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Draw a uniform sample without replacement for each tree, adding ``tree_id`` and ``slot``.

    Rows are downsampled by hash to a pool the size of all samples combined. Each pooled row is assigned
    to a few candidate trees, and each tree keeps the candidates with the lowest per-tree hashes. All but
    the last step run during the scan, so shuffle volume scales with forest size rather than input size.

    Args:
        rows: One row per ``key``, with its group's row count in ``population``.
        by: Grouping columns. Each group is sampled separately.
    """
    # Oversample so that the probability of a tree getting too few candidates is below 1e-25.
    n_candidates = 2 * config.max_samples + 128
    pool_size = max(config.n_estimators * config.max_samples, n_candidates)
    row_hash = f"xxhash64({sql.number(config.random_state)}, {sql.identifier(key)})"
    tree_window = Window.partitionBy(*by, "tree_id").orderBy("_lot", key)
    pool = rows.selectExpr("*", f"{row_hash} AS _hash").where(
        f"{_lot('_hash')} * {POPULATION_COLUMN} < {pool_size}"
    )
    return (
        _with_candidate_trees(
            pool,
            f"try_divide({n_candidates}, least({POPULATION_COLUMN}, {pool_size}))",
            config.n_estimators,
        )
        .selectExpr("*", f"{_lot('xxhash64(_hash, tree_id)')} AS _lot")
        .withColumn("slot", F.row_number().over(tree_window))
        .where(f"slot <= {config.max_samples:d}")
        .drop("_hash", "_lot")
    )


def train_trees(
    rows: DataFrame, key: str, config: ScreeningConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Train one forest per group and return the nodes. Each tree is built in its own ``applyInArrow`` group.

    Args:
        rows: One row per ``key``, with its ``feature_vector`` and its group's row count in ``population``.
        by: Grouping columns. Each group gets a separate forest.
    """
    random_state = config.random_state % 2**64
    tree_key = [*by, "tree_id"]
    schema = StructType(
        [*(rows.schema[name] for name in by), *StructType.fromDDL(NODE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def train_tree(key_values: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        *group, tree_id = (value.as_py() for value in key_values)
        vectors = trees.as_matrix(sample[VECTOR_COLUMN].combine_chunks())
        nodes = trees.build_tree(
            vectors, np.random.default_rng([random_state, tree_id])
        )
        columns = zip(*((*group, tree_id, *node) for node in nodes), strict=True)
        return pa.table(list(columns), schema=arrow_schema)

    samples = draw_samples(
        rows.select(*by, key, POPULATION_COLUMN, VECTOR_COLUMN), key, config, by
    )
    return (
        samples.select(*tree_key, VECTOR_COLUMN)
        .groupBy(*tree_key)
        .applyInArrow(train_tree, schema)
    )


@dataclass(frozen=True)
class Forest:
    """A fitted forest. Node k has children 2k and 2k + 1; a node with a null ``feature_index`` or ``cut`` is a leaf."""

    nodes: pa.Table
    sample_size: int

    @classmethod
    def of(cls, nodes: pa.Table, sample_size: int | None = None) -> "Forest":
        """Build a forest from nodes in any order. ``sample_size`` defaults to the largest root row count."""
        nodes = nodes.select(NODE_COLUMNS).sort_by(
            [("tree_id", "ascending"), ("node_no", "ascending")]
        )
        roots = nodes.filter(pc.equal(nodes["node_no"], 1))
        n_trees = pc.count_distinct(nodes["tree_id"]).as_py()
        if not n_trees or roots.num_rows != n_trees:
            raise ModelError(
                "The forest is incomplete: it has no trees, or a tree has no root."
            )
        return cls(
            nodes.combine_chunks(), sample_size or pc.max(roots["n_rows"]).as_py()
        )

    @classmethod
    def from_frame(cls, nodes: DataFrame, sample_size: int | None = None) -> "Forest":
        """Collect a DataFrame of nodes into a forest. A tree always has fewer than ``2 * max_samples`` nodes."""
        return cls.of(nodes.select(*NODE_COLUMNS).toArrow(), sample_size)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the forest as a DataFrame with one row per node."""
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)

    def first_trees(self, n: int) -> "Forest":
        """Return a forest containing the ``n`` trees with the lowest IDs."""
        mask = pc.is_in(self.nodes["tree_id"], pc.unique(self.nodes["tree_id"])[:n])
        return Forest(self.nodes.filter(mask), self.sample_size)

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the nodes as arrays for executors. Leaves have feature index -1; ``left`` is the left child's index."""
        nodes = self.nodes
        node_no = nodes["node_no"].to_numpy()
        feature = (
            pc.if_else(nodes["cut"].is_valid(), nodes["feature_index"], None)
            .fill_null(-1)
            .to_numpy()
        )
        tree = np.cumsum(node_no == 1)
        # Global IDs increase in node order, with room in each tree's range for the children of its last node.
        global_ids = tree * (2 * node_no.max() + 2) + node_no
        left_child_ids = global_ids + node_no
        required_left_ids = left_child_ids[feature >= 0]
        if not np.isin([required_left_ids, required_left_ids + 1], global_ids).all():
            raise ModelError("The forest is incomplete: an inner node lacks a child.")
        return {
            "tree": tree,
            "node_no": node_no,
            "depth": nodes["depth"].to_numpy(),
            "n_rows": nodes["n_rows"].to_numpy(),
            "feature_index": feature,
            # Treat a NaN split value as infinity, since Spark SQL orders NaN above every number.
            "cut": np.fmin(nodes["cut"].fill_null(0.0).to_numpy(), np.inf),
            "left": np.searchsorted(global_ids, left_child_ids),
        }

    def broadcast(self) -> list[tuple[Broadcast, float]]:
        """Broadcast ``arrays`` in blocks of whole trees and return each block with its fraction of the trees."""
        roots = np.flatnonzero(self.nodes["node_no"].to_numpy() == 1)
        _, block_starts = np.unique(roots // NODES_PER_BROADCAST, return_index=True)
        bounds = np.append(roots, self.nodes.num_rows)
        sc = SparkSession.active().sparkContext
        blocks = []
        for start, stop in pairwise([*block_starts, len(roots)]):
            block = Forest(self.nodes[bounds[start] : bounds[stop]], self.sample_size)
            blocks.append((sc.broadcast(block.arrays()), (stop - start) / len(roots)))
        return blocks

    def score(self, vector: Column) -> Column:
        """Compute a feature vector's isolation score in (0, 1]; higher is more anomalous."""
        return score_by_group({0: self}, F.lit(0), vector)

    def path_length_of(self, score: str) -> Column:
        """Convert an isolation score back to its mean path length."""
        return -F.log2(score) * trees.expected_depth(self.sample_size)

    def explain(self, vector: Column) -> Column:
        """Return a struct of ``base_path_length`` and per-feature Shapley ``contributions`` to the mean path length."""
        blocks = self.broadcast()

        @F.arrow_udf("struct<base_path_length: double, contributions: array<double>>")
        def shapley_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            explainers = []
            for rows in map(trees.as_matrix, batches):
                explainers = explainers or [
                    (
                        trees.ShapleyValues(
                            trees.Leaves.of(nodes.value, rows.shape[1])
                        ),
                        weight,
                    )
                    for nodes, weight in blocks
                ]
                base = sum(weight * explainer.base for explainer, weight in explainers)
                contributions = sum(
                    weight * explainer(rows) for explainer, weight in explainers
                )
                fields = pa.repeat(base, len(rows)), pa.array(list(contributions))
                yield pa.StructArray.from_arrays(
                    fields, names=["base_path_length", "contributions"]
                )

        return shapley_values(vector)


def score_by_group(
    forests: Mapping[Hashable, Forest], group: Column, vector: Column
) -> Column:
    """Score each feature vector with its group's forest.

    Multiple score columns in one projection share a single pass over the Arrow batches.
    """
    models = {
        name: (forest.broadcast(), trees.expected_depth(forest.sample_size))
        for name, forest in forests.items()
    }
    # Per-task cache, populated lazily for the groups that the task processes.
    scorers = {}

    @F.arrow_udf("double")
    def relative_path_length(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        rows = trees.as_matrix(vectors)
        groups = groups.dictionary_encode()
        lengths = np.ones(len(rows))
        for index, name in enumerate(groups.dictionary.to_pylist()):
            blocks, expected_length = models[name]
            if not expected_length:
                # A forest trained on one row can't distinguish rows, so keep the neutral length of 1.
                continue
            if name not in scorers:
                scorers[name] = [
                    (
                        trees.PathLengths(trees.Leaves.of(nodes.value, rows.shape[1])),
                        weight,
                    )
                    for nodes, weight in blocks
                ]
            mask = groups.indices.to_numpy() == index
            lengths[mask] = (
                sum(weight * scorer(rows[mask]) for scorer, weight in scorers[name])
                / expected_length
            )
        return pa.array(lengths)

    return F.pow(0.5, relative_path_length(group, vector))
