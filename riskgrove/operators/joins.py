"""Join helpers that handle skewed keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one side is aggregated on the join key. These joins salt hot keys explicitly.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.session import broadcast_limit, estimated_bytes, shuffle_partitions
from riskgrove.workspace import materialize

# The random suffix avoids collisions with columns of the joined tables.
_SALT_COLUMN = f"_salt_{uuid.uuid4().hex[:8]}"
# Salts can hash to the same partition, so many small salt buckets are needed to balance the partitions.
_SALTS_PER_PARTITION = 64
# Hot key detection samples about this many bytes or this fraction of the rows, whichever is larger.
_SAMPLE_BYTES = 8 << 20
_MIN_SAMPLE_FRACTION = 0.001
# A lookup estimated at up to this multiple of the broadcast limit may still fit once materialized.
_MATERIALIZE_SIZE_RATIO = 100
# Materializing keys takes several passes, so it only pays off if the table to filter is this many times larger.
_PREFILTER_SIZE_RATIO = 10
# AQE can't coalesce cached partitions, so limit the partition count of small tables up front.
_MIN_PARTITION_BYTES = 1 << 20
# Above this count, the overhead of tracking partitions outweighs the cost of spilling larger ones.
_MAX_PARTITIONS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast limit."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def materialize_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup if its actual size may allow a broadcast. Size estimates ignore filters and aggregations."""
    limit = broadcast_limit(lookup.sparkSession)
    return (
        materialize(lookup, "lookup")
        if limit < estimated_bytes(lookup) <= _MATERIALIZE_SIZE_RATIO * limit
        else lookup
    )


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys, each with more than half the rows of an average shuffle partition.

    The number of hot keys is below twice the partition count, and their total salt count is bounded by a
    fixed multiple of it. The choice of hot keys affects only load distribution, never the join result.

    Attributes:
        on: Join key columns.
        salts: Mapping from each hot key's hash to its salt count, proportional to its row count.
        partitions_needed: Partition count needed to meet the ``partition_rows`` passed to ``find``.
    """

    on: Sequence[str]
    salts: Mapping[int, int]
    partitions_needed: int = 1

    @classmethod
    def find(
        cls, facts: DataFrame, on: Sequence[str], partition_rows: float = math.inf
    ) -> "HotKeys":
        """Detect hot keys from a sample to keep the shuffle small.

        Args:
            partition_rows: Target maximum rows per partition. If this requires more partitions than
                the session's shuffle setting, skew is measured against the higher count.
        """
        fraction = max(
            _SAMPLE_BYTES / max(estimated_bytes(facts), _SAMPLE_BYTES),
            _MIN_SAMPLE_FRACTION,
        )
        counts = (
            facts.sample(fraction, seed=0)
            .groupBy(F.expr(f"{_key_hash(on)} AS key"))
            .count()
        )
        counts = counts.withColumn("total", counts.agg(F.sum("count")).scalar())
        required_partitions = F.least(
            F.ceil(F.col("total") / fraction / partition_rows), F.lit(_MAX_PARTITIONS)
        )
        key_partitions = F.try_divide("count", "total") * F.greatest(
            required_partitions, F.lit(shuffle_partitions(facts.sparkSession))
        )
        hot_key_struct = F.when(
            key_partitions > 0.5, F.struct(key_partitions.alias("partitions"), "key")
        )
        hot_keys, n_partitions = counts.agg(
            F.collect_list(hot_key_struct), F.max(required_partitions)
        ).first()
        salts = {
            row.key: math.ceil(row.partitions * _SALTS_PER_PARTITION)
            for row in sorted(hot_keys, reverse=True)
        }
        return cls(on, salts, n_partitions or 1)

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        return sql.is_in(_key_hash(self.on), map(sql.number, self.salts))

    def _n_salts(self) -> str:
        if not self.salts:
            return "1"
        entries = ", ".join(
            f"{sql.number(key)}, {n_salts}" for key, n_salts in self.salts.items()
        )
        return f"IF({self.condition}, map({entries})[{_key_hash(self.on)}], 1)"

    def scatter(self, facts: DataFrame, spread_by: str) -> DataFrame:
        """Add a salt column. The salt is a hash of ``spread_by``, so it is deterministic across task retries."""
        return facts.selectExpr(
            "*",
            f"int(pmod(xxhash64({spread_by}), {self._n_salts()})) AS {_SALT_COLUMN}",
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return lookup.selectExpr(
            "*", f"explode(sequence(0, {self._n_salts()} - 1)) AS {_SALT_COLUMN}"
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a large ``facts`` table to a ``lookup`` that has few rows per key.

    Uses a broadcast join if the lookup fits the broadcast limit. Otherwise uses a shuffle join, salting
    the hot keys of ``facts`` to spread them across partitions.

    Args:
        on: Join key columns, which must have the same types on both sides.
        spread_by: Comma-separated ``facts`` columns to hash for the salt. They should vary within a key.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    hot_keys = HotKeys.find(facts, on)
    return (
        hot_keys.scatter(facts, spread_by)
        .join(hot_keys.replicate(lookup), [*on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def filter_by_keys(
    df: DataFrame, filter_df: DataFrame, on: Sequence[str], if_cheaper: bool = False
) -> DataFrame:
    """Semi-join a large ``df`` to the keys of ``filter_df``.

    If the keys can be broadcast, unmatched rows are dropped during the scan. Otherwise the keys are
    materialized, so both sides come directly from a shuffle and AQE can split skewed partitions.

    Args:
        if_cheaper: Return ``df`` unfiltered if materializing the keys would cost more than it saves.
            Use when ``df`` has one row per key and will be joined to ``filter_df`` anyway.
    """
    keys = filter_df.select(*on)
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys.distinct()), list(on), "left_semi")
    if if_cheaper and estimated_bytes(df) < _PREFILTER_SIZE_RATIO * estimated_bytes(
        keys
    ):
        return df
    return df.join(materialize(keys.distinct(), "keys"), list(on), "left_semi")


@contextmanager
def repeated_join(
    facts: DataFrame, on: Sequence[str], spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Salt, partition and cache ``facts`` once, and yield a function that joins them to a lookup.

    Iterative algorithms that repeatedly join the same facts then shuffle only the lookup side.
    """
    hot_keys = HotKeys.find(facts, on)
    join_keys = [*on, _SALT_COLUMN]
    n_partitions = min(
        shuffle_partitions(facts.sparkSession),
        1 + estimated_bytes(facts) // _MIN_PARTITION_BYTES,
    )
    cached_facts = (
        hot_keys.scatter(facts, spread_by)
        .repartition(n_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        cached_facts.count()
        yield lambda lookup: cached_facts.join(
            hot_keys.replicate(lookup), join_keys
        ).drop(_SALT_COLUMN)
    finally:
        cached_facts.unpersist()
