"""Byte-level context-tree weighting (CTW), computed level by level from corpus-wide counts.

See Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties", 1995. A byte is
decomposed into eight binary decisions. Each decision has a tree whose nodes are the preceding bytes, most recent
first. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of its
children's. Both depend only on counts, so the trees can be built by aggregation and in any order.

An n-gram is packed into one long: a byte in the lowest eight bits, and its context in the higher bits. A node has
the same layout, but replaces the byte with a leading 1 followed by the bits decided so far. Dropping its oldest
byte gives its parent, which has at most 256 children, so no aggregation or join here has a hot key.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.llm.arrays import flatten_bytes, wrap_strings, numbered
from riskgrove.workspace import materialize

MAX_DEPTH = 6
# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end of the text.
_BOUNDARY = b"\xff"
_BIT_POSITIONS_SQL = "explode(sequence(0, 7)) AS decided"
_NODE_SQL = "(unit & -256) | shiftright(256 | (unit & 255), 8 - decided) AS node"
_BIT_SQL = "shiftright(unit, 7 - decided) & 1 AS bit"


def extract_byte_ngrams(
    texts: pa.Array, depth: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Extract an n-gram per byte and end-of-text marker. Return (distinct n-grams, indices into them, text offsets)."""
    data, offsets = flatten_bytes(wrap_strings(texts, _BOUNDARY * 7, _BOUNDARY))
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    in_text = np.ones(len(byte_windows), bool)
    in_text[offsets[1:-1, None] - np.arange(1, 8)] = False
    ngrams = (byte_windows & (256 ** (depth + 1) - 1))[in_text]
    return *numbered(pa.array(ngrams)), offsets - 7 * np.arange(len(offsets))


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted by eight for ten-decimal accuracy when x >= 0.5."""
    y = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (y * y)) / (y * y)) / (y * y)
    ) / y
    rising_factorial = math.prod((x + i for i in range(1, 8)), start=x)
    return (
        (y - 0.5) * F.log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )


def _with_weighted_probability(nodes: DataFrame, is_deepest: bool) -> DataFrame:
    """Add each node's log mixture probability (``weighted``) and the posterior weight of its KT estimate (``own``)."""
    zeros = F.col("zeros").cast("double")
    ones = F.col("ones").cast("double")
    estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    mixture_exprs = [
        "greatest(estimate, split) + log1p(exp(-abs(estimate - split))) - ln(2) AS weighted",
        "1 / (1 + exp(split - estimate)) AS own",
    ]
    columns = ["estimate AS weighted", "1D AS own"] if is_deepest else mixture_exprs
    return materialize(
        nodes.withColumn("estimate", estimate).selectExpr(
            "node", "zeros", "ones", *columns
        ),
        "nodes",
    )


def _parent_node(depth: int) -> Column:
    return F.col("node").bitwiseAND(256**depth - 1).alias("parent")


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram (``unit``) with its ``n_all`` and its byte's ``log_prob``, given all ``n_train`` counts.

    This is the next-byte probability predicted by the weighted trees. A context unseen in
    training has zero counts, so its estimates are 0.5.
    """
    decisions = ngrams.selectExpr("*", _BIT_POSITIONS_SQL).selectExpr(
        "*", _NODE_SQL, _BIT_SQL
    )
    counts = [
        F.expr("sum(n_train * (1 - bit)) AS zeros"),
        F.expr("sum(n_train * bit) AS ones"),
    ]
    levels = {
        depth: _with_weighted_probability(
            decisions.groupBy("node").agg(*counts), is_deepest=True
        )
    }
    for level in range(depth, 0, -1):
        parents = (
            levels[level].groupBy(_parent_node(level)).sum("zeros", "ones", "weighted")
        )
        levels[level - 1] = _with_weighted_probability(
            parents.toDF("node", "zeros", "ones", "split"), is_deepest=False
        )

    # Top-down pass: each node adds its estimate, scaled by the weight remaining after its ancestors (``left``).
    mix_exprs = [
        "node AS parent",
        "p_zero + left * own * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
        "p_one + left * own * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
        "left * (1 - own) AS left",
    ]
    mixed = (
        levels[0]
        .selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS left")
        .selectExpr(*mix_exprs)
    )
    # Force sort-merge joins, or Spark would broadcast these tables based on their compressed file size. They are
    # many times larger in memory, especially ``decisions``, which Spark estimates at one row per n-gram, not eight.
    for level in range(1, depth + 1):
        mixed = (
            levels[level]
            .select("*", _parent_node(level))
            .join(mixed.hint("merge"), "parent")
            .selectExpr(*mix_exprs)
        )
    predictions = decisions.join(
        mixed.withColumnRenamed("parent", "node").hint("merge"), "node"
    )
    return predictions.groupBy("unit", "n_all").agg(
        F.expr("sum(ln(IF(bit = 1, p_one, p_zero))) AS log_prob")
    )
