"""Suffix array for one shard of text, with binary search vectorised over many patterns."""

from dataclasses import dataclass

import numpy as np

from riskgrove.llm.arrays import changes


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. Symbols must be non-negative, and the last must be unique.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that
    are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied, depth = np.arange(size), 2
    keys = symbols.astype(np.int64) * (int(symbols.max()) + 1) + np.roll(symbols, -1)
    while len(tied):
        sort_indices = np.argsort(keys)
        starts = order[tied] = order[tied][sort_indices]
        is_group_start = changes(keys[sort_indices])
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + depth]
        depth *= 2
    return order


@dataclass(frozen=True)
class Matches:
    """Substrings of a pattern that occur in the shard.

    Attributes:
        start: Start offset of the substring in the pattern.
        length: Length of the substring in symbols.
        low: First index in the suffix array whose suffix starts with the substring.
        high: Exclusive end of the matching suffix array range.
    """

    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A symbol sequence indexed for substring search.

    Attributes:
        symbols: The indexed sequence.
        order: Start offsets of its lexicographically sorted suffixes.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = build_suffix_array(symbols)

    def _first_from(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find each target symbol's lower bound at ``depth``, in a range of suffixes that share a prefix of that length."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
            active = active[low[active] < high[active]]
        return low

    def search(
        self, pattern: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[Matches, Matches]:
        """Search for the suffixes of ``pattern`` at the ascending offsets ``starts``, extending one symbol at a time.

        Negative symbols never match, and the pattern must end with one as a sentinel.

        Returns:
            The matches of exactly ``min_lengths`` symbols for each start; and matches of at least that length,
            shortest first, which include every maximal match (one that can't be extended at either end).
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        shortest = [np.empty((4, 0), np.int64)]
        longest = [np.empty((4, 0), np.int64)]
        depth = 0
        while len(starts):
            targets = pattern[starts + depth]
            next_low = self._first_from(low, high, depth, targets)
            next_high = self._first_from(next_low, high, depth, targets + 1)
            n_matches = high - low
            n_extended = next_high - next_low

            matches = np.stack([starts, np.full(len(starts), depth), low, high])
            shortest.append(matches[:, depth == min_lengths])
            longest.append(
                matches[:, (depth >= min_lengths) & (n_extended < n_matches)]
            )

            # Prune a suffix if every occurrence also matches the preceding symbol: the previous suffix covers them all.
            redundant = np.zeros(len(starts), bool)
            redundant[1:] = (
                (np.diff(starts) == 1)
                & (n_extended[:-1] == n_matches[1:])
                & (depth >= min_lengths[1:])
            )
            active = (n_extended > 0) & ~redundant
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            depth += 1
        return Matches(*np.hstack(shortest)), Matches(*np.hstack(longest))
