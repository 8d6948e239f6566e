"""Exact quantiles over any number of rows, without a global sort or a shuffle to a single partition."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql

Number = float | int
UNIT_RANGE = (0.0, 1.0)


class _Bin(NamedTuple):
    """A histogram bin with its minimum value, maximum value and row count."""

    low: Number
    high: Number
    n_rows: int


class _Histogram:
    """The current histogram of one group. A query that needs a finer resolution returns the bin to split."""

    def __init__(self):
        self.cells: list[_Bin] = []
        self._starts = [0]

    @property
    def n_rows(self) -> int:
        return self._starts[-1]

    def add(self, cells: Iterable[_Bin]) -> None:
        self.cells = sorted([*self.cells, *cells])
        self._starts = list(accumulate((bin_.n_rows for bin_ in self.cells), initial=0))

    def value_at(self, rank: int) -> Number | _Bin:
        index = bisect_right(self._starts, rank) - 1
        bin_ = self.cells[index]
        rank_in_bin = rank - self._starts[index]
        if rank_in_bin == 0 or bin_.low == bin_.high:
            return bin_.low
        return bin_.high if rank_in_bin == bin_.n_rows - 1 else bin_

    def interpolated_at(self, position: Fraction) -> float | _Bin:
        lower = self.value_at(math.floor(position))
        upper = self.value_at(math.ceil(position))
        for neighbour in (lower, upper):
            if isinstance(neighbour, _Bin):
                return neighbour
        return lower + float(position % 1) * (upper - lower)

    def count_up_to(self, value: Number) -> int | _Bin:
        index = bisect_right(self.cells, value, key=lambda bin_: bin_.low)
        if index and value < self.cells[index - 1].high:
            return self.cells[index - 1]
        return self._starts[index]


class OrderStatistics:
    """Finds the values at given ranks by iteratively refining a histogram.

    Each pass computes the row count, minimum and maximum of ``cells`` equal-width bins.
    Only bins that contain an unresolved rank are split again, so three passes are enough for
    10^12 uniformly distributed values. A pass shuffles and collects only the bin aggregates, and
    equal values always fall into a single bin.

    Args:
        df: Input that returns the same rows on every pass, such as a stored table.
        column: A double or integer column without nulls, NaN or infinities.
        by: A low-cardinality grouping column; groups are ranked separately. If omitted, the only group key is None.
        within: Lower and upper bounds of the values, if known; providing them saves a pass.
        cells: The number of bins that a range is split into.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        by: str | None = None,
        within: tuple[Number, Number] | None = None,
        cells: int = 1 << 14,
    ):
        self._rows = df.selectExpr(
            f"{by or 'int(NULL)'} AS cohort", f"{column} AS value"
        )
        self._n_cells = cells
        self._histograms: dict[Hashable, _Histogram] = defaultdict(_Histogram)
        self._count(F.expr(self._cell_no(*within)) if within else F.lit(0))

    @property
    def sizes(self) -> dict[Hashable, int]:
        """The row count of each non-empty group."""
        return {
            group: histogram.n_rows for group, histogram in self._histograms.items()
        }

    def values_at(
        self, ranks: Mapping[Hashable, Sequence[int]]
    ) -> dict[Hashable, list[Number]]:
        """Return each group's values at the given zero-based ranks, ranking by ascending value."""
        return self._answer(_Histogram.value_at, ranks)

    def counts_up_to(
        self, values: Mapping[Hashable, Sequence[Number]]
    ) -> dict[Hashable, list[int]]:
        """Count the rows of each group that are at or below each of the given values."""
        return self._answer(_Histogram.count_up_to, values)

    def quantiles(
        self, levels: Sequence[Fraction], skip: Mapping[Hashable, int] | None = None
    ) -> dict[Hashable, list[float]]:
        """Compute each group's quantiles, excluding its ``skip`` lowest rows. Groups with no rows left are omitted.

        The quantile q of m values lies at zero-based position q * (m - 1), interpolated linearly.
        Levels are fractions so that integer positions are detected exactly.
        """
        positions = {}
        for group, size in self.sizes.items():
            offset = skip[group] if skip else 0
            if offset < size:
                positions[group] = [
                    offset + level * (size - 1 - offset) for level in levels
                ]
        return self._answer(_Histogram.interpolated_at, positions)

    def _answer(
        self, query: Callable, args_by_group: Mapping[Hashable, Sequence]
    ) -> dict[Hashable, list]:
        """Run ``query`` on each group's histogram, splitting bins until every result is resolved."""
        while True:
            results = {
                group: [query(self._histograms[group], arg) for arg in args]
                for group, args in args_by_group.items()
            }
            coarse_bins = {
                (group, item)
                for group, items in results.items()
                for item in items
                if isinstance(item, _Bin)
            }
            if not coarse_bins:
                return results
            self._split(coarse_bins)

    def _split(self, coarse_bins: set[tuple[Hashable, _Bin]]) -> None:
        """Replace the given bins with finer ones in a single pass."""
        bin_exprs = []
        for index, (group, bin_) in enumerate(coarse_bins):
            self._histograms[group].cells.remove(bin_)
            in_range = F.expr(
                f"value >= {sql.number(bin_.low)} AND value <= {sql.number(bin_.high)}"
            )
            bin_id = F.expr(
                f"({self._cell_no(bin_.low, bin_.high)}) * {len(coarse_bins)} + {index}"
            )
            bin_exprs.append(
                F.when(F.equal_null("cohort", F.lit(group)) & in_range, bin_id)
            )
        self._count(F.coalesce(*bin_exprs))

    def _cell_no(self, low: Number, high: Number) -> str:
        if isinstance(low, int):
            # Bit shifting avoids precision loss for integers too large to represent exactly as doubles.
            shift = ((high - low) // self._n_cells).bit_length()
            return f"shiftright(bigint(value), {shift}) - {sql.number(low >> shift)}"
        return f"floor((value - {sql.number(low)}) / {sql.number(high - low)} * {self._n_cells})"

    def _count(self, bin_id: Column) -> None:
        """Aggregate rows by ``bin_id`` and add the bins to each group's histogram. Null bin IDs are skipped."""
        bin_stats = (
            self._rows.withColumn("cell", bin_id)
            .filter("cell IS NOT NULL")
            .groupBy("cohort", "cell")
            .agg(F.min("value"), F.max("value"), F.count("value"))
            .drop("cell")
            .toArrow()
        )
        bins_by_group = defaultdict(list)
        for group, *stats in zip(*bin_stats.to_pydict().values(), strict=True):
            bins_by_group[group].append(_Bin(*stats))
        for group, bins in bins_by_group.items():
            self._histograms[group].add(bins)
