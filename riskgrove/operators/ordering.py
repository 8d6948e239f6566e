"""Distributed global ranking, running totals and top-N selection.

An unpartitioned window would move every row into a single task. Instead, the data is range-partitioned
and sorted, each partition is processed locally, and only per-partition subtotals are exchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.operators.quantiles import OrderStatistics
from riskgrove.workspace import local_table, materialize, with_group_values

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def _sort_into_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort ``df`` and add partition IDs and row indexes. Range boundaries are nondeterministic; materialize before reuse."""
    return df.orderBy(*order).selectExpr(
        "*", "spark_partition_id() AS _slice", f"{ROW_INDEX_IN_PARTITION} AS _place"
    )


def with_rank(df: DataFrame, order: Order, rank_column: str) -> DataFrame:
    """Add a 1-based global row number in the given order, which must have no ties."""
    sorted_df = materialize(_sort_into_partitions(df, order), "sorted")
    start_ranks, next_rank = {}, 1
    for partition_id, n_rows in sorted(sorted_df.groupBy("_slice").count().collect()):
        start_ranks[partition_id] = [next_rank]
        next_rank += n_rows
    with_start_ranks = with_group_values(
        sorted_df, "_slice", start_ranks, "_first bigint"
    )
    return with_start_ranks.selectExpr(
        "* EXCEPT (_slice, _place, _first)", f"_first + _place AS {rank_column}"
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, value_exprs: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute ``<name>_before`` for each group and partition: the group's total over preceding partitions.

    Groups are contiguous, so the result has fewer rows than the partition count plus the group count.
    """
    sums = (
        F.expr(f"sum({expr}) AS {name}_before") for name, expr in value_exprs.items()
    )
    subtotals = sorted_df.groupBy("_slice", *by).agg(*sums)
    running_totals, offset_rows = {}, []
    for partition_id, *values in sorted(subtotals.collect()):
        group, partition_totals = tuple(values[: len(by)]), values[len(by) :]
        offsets = running_totals.get(group, [0] * len(partition_totals))
        offset_rows.append((partition_id, *group, *offsets))
        running_totals[group] = [
            offset + subtotal
            for offset, subtotal in zip(offsets, partition_totals, strict=True)
        ]
    return local_table(sorted_df.sparkSession, offset_rows, subtotals.schema)


def with_running_totals(
    df: DataFrame, order: Order, value_exprs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add running totals up to and including each row.

    Args:
        order: Sort order within each group, which must have no ties.
        value_exprs: Mapping from output column to the SQL expression to sum. Values must be non-null integers.
        by: Non-null grouping columns that define a few large groups. Totals reset for each group.
    """
    sorted_df = materialize(_sort_into_partitions(df, [*by, *order]), "sorted")
    window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(F.expr(expr)).over(window) + F.col(f"{name}_before")
        for name, expr in value_exprs.items()
    }
    offsets = F.broadcast(_compute_partition_offsets(sorted_df, value_exprs, by))
    return (
        sorted_df.join(offsets, ["_slice", *by])
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows
    per group. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        f"{rank_column} <= {k:d}"
    )


def first_rows(df: DataFrame, n: int | None, order: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by integer columns that form a unique key, or all rows if ``n`` is None.

    Looks up the key of the nth row and applies it as a filter that can be pushed down to the scan.
    ``orderBy().limit()`` would move all ``n`` rows into a single task.
    """
    return first_rows_by_size(df, [n], order)[n]


def first_rows_by_size(
    df: DataFrame, sizes: Sequence[int | None], order: Sequence[str]
) -> dict[int | None, DataFrame]:
    """Return ``first_rows`` for each size in ``sizes``, sharing passes over the data."""
    positive_sizes = [n for n in sizes if n is not None and n > 0]
    conditions = {
        None: F.lit(True),
        **(_top_n_conditions(df, positive_sizes, order) if positive_sizes else {}),
    }
    return {n: df.filter(conditions.get(n, F.lit(False))) for n in sizes}


def _top_n_conditions(
    df: DataFrame, sizes: Sequence[int], order: Sequence[str]
) -> dict[int, Column]:
    sort_column, *tie_breakers = order
    stats = OrderStatistics(df, sort_column)
    conditions = dict.fromkeys(sizes, F.lit(True))
    limits = [n for n in sizes if n < stats.sizes.get(None, 0)]
    for n, cutoff in zip(
        limits, stats.values_at({None: [n - 1 for n in limits]})[None], strict=True
    ):
        conditions[n] = F.col(sort_column) <= cutoff
        if tie_breakers:
            n_tied = n - stats.counts_up_to({None: [cutoff - 1]})[None][0]
            tie_condition = _top_n_conditions(
                df.filter(F.col(sort_column) == cutoff), [n_tied], tie_breakers
            )[n_tied]
            conditions[n] &= (F.col(sort_column) < cutoff) | tie_condition
    return conditions
