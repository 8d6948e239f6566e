"""Lookup tables with one row per distinct unit of a corpus, such as a word, and per-document sums of their values.

These tables grow with the corpus, so they can't be broadcast, and their frequent units would be hot keys in
a join. Instead, a bounded number of the most frequent units is broadcast and looked up during the scan. Only
the remaining units are shuffled, and each of them is rarer than any broadcast unit.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.llm.arrays import split_batches, list_array, sums
from riskgrove.workspace import materialize

# Tokenizes texts into units. Returns the distinct units, each occurrence's index into them, and per-text offsets.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray, np.ndarray]]

_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class UnitTable:
    """A lookup table of values for every unit that ``split`` finds in a corpus.

    Attributes:
        split: Function that tokenizes texts into units.
        rows: DataFrame with ``unit``, its occurrence count ``n_all``, and any double columns to sum.
    """

    split: Splitter
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        """Names of the value columns to sum."""
        return [name for name in self.rows.columns if name not in ("unit", "n_all")]


def count_units(texts: DataFrame, split: Splitter, unit_type: str) -> DataFrame:
    """Count each ``unit`` of ``text`` in all rows (``n_all``) and in rows that aren't ``held_out`` (``n_train``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_BYTES):
            units, unit_ids, offsets = split(batch["text"])
            held_out_ids = unit_ids[
                np.repeat(
                    batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
                )
            ]
            n_all, n_held_out = (
                np.bincount(ids, minlength=len(units))
                for ids in (unit_ids, held_out_ids)
            )
            yield pa.record_batch(
                {"unit": units, "n_all": n_all, "n_train": n_all - n_held_out}
            )

    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_partition, f"unit {unit_type}, n_all long, n_train long"
    )
    return partial_counts.groupBy("unit").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def _collect_frequent_units(table: UnitTable, limit_bytes: int) -> pa.Table:
    """Collect the rows of as many frequency bins as fit in ``limit_bytes``, starting with the most frequent."""
    frequency_bin = F.floor(4 * F.log2("n_all"))
    row_bytes = F.octet_length(F.col("unit").cast("string")) + 8 * len(table.values) + 4
    min_bin = None
    for bin_index, n_bytes in sorted(
        table.rows.groupBy(frequency_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        if (limit_bytes := limit_bytes - n_bytes) >= 0:
            min_bin = bin_index
    return table.rows.filter(frequency_bin >= min_bin).drop("n_all").toArrow()


def _lookup_frequent_units(
    texts: pa.Array, split: Splitter, frequent_units: pa.Table
) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Return each text's value sums over its frequent units, and the list of its unmatched units."""
    units, unit_ids, offsets = split(texts)
    unit_values = frequent_units.drop_columns("unit").take(
        pc.index_in(units, frequent_units["unit"])
    )
    totals = {
        name: sums(unit_values[name].fill_null(0).to_numpy().take(unit_ids), offsets)
        for name in unit_values.column_names
    }
    rare_positions = np.flatnonzero(unit_values[0].is_null().to_numpy().take(unit_ids))
    return totals, list_array(
        units.take(unit_ids[rare_positions]), np.searchsorted(rare_positions, offsets)
    )


def sum_unit_values(
    texts: DataFrame, tables: Mapping[str, UnitTable], broadcast_bytes: int
) -> DataFrame:
    """Replace ``text`` with each table's values summed over its units. Keys of ``tables`` may be any unused column names."""
    sc = texts.sparkSession.sparkContext
    passthrough = texts.drop("text")
    lookups = {
        name: (
            table.split,
            sc.broadcast(_collect_frequent_units(table, broadcast_bytes)),
        )
        for name, table in tables.items()
    }

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_BYTES):
            columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            for name, (split, frequent_units) in lookups.items():
                totals, columns[name] = _lookup_frequent_units(
                    batch["text"], split, frequent_units.value
                )
                columns |= totals
                # Otherwise Arrow's pool retains the memory of its hash tables, and NumPy can't reuse it.
                pa.default_memory_pool().release_unused()
            yield pa.record_batch(columns)

    fields = [passthrough.schema.toDDL()]
    for name, table in tables.items():
        fields += [
            f"{name} array<{dict(table.rows.dtypes)['unit']}>",
            *(f"{value_col} double" for value_col in table.values),
        ]
    # The generated row IDs are only safe to use as a join key once materialized.
    partial_sums = texts.mapInArrow(lookup_partition, ", ".join(fields)).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_sums = materialize(partial_sums, "sums")

    terms = partial_sums.drop(*tables)
    for name, table in tables.items():
        # Force a sort-merge join: both sides are far larger in memory than the file sizes Spark uses to choose a broadcast.
        rare_units = partial_sums.select("row", F.explode(name).alias("unit")).join(
            table.rows.hint("merge"), "unit"
        )
        terms = terms.unionByName(
            rare_units.select("row", *table.values), allowMissingColumns=True
        )
    totals = [
        F.sum(value_col).alias(value_col)
        for table in tables.values()
        for value_col in table.values
    ]
    return (
        terms.groupBy("row")
        .agg(*(F.max(name).alias(name) for name in passthrough.columns), *totals)
        .drop("row")
    )
