"""Per-task partial aggregates for computing a correlation matrix."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_SCALE = sys.float_info.min


class PairMoments:
    """Running count, mean, min, max and centred sums. Entry [a, b] describes column a where both a and b are finite.

    Means and sums are scaled by ``unit``, a power of two near the largest magnitude, so squares can't overflow.
    """

    def __init__(self, n_columns: int):
        self.n, self.mean, self.squares, self.products = np.zeros(
            (4, n_columns, n_columns)
        )
        self.unit = np.full_like(self.n, _MIN_SCALE)
        self.low, self.high = np.full_like(self.n, np.inf), np.full_like(
            self.n, -np.inf
        )

    def add(self, columns: np.ndarray) -> None:
        """Accumulate a batch, using one matrix product per missing-value pattern. Rows are usually complete."""
        finite = np.isfinite(columns)
        is_complete = finite.all(axis=0)
        if is_complete.any():
            self._add_alike(columns.compress(is_complete, axis=1))
        incomplete = np.flatnonzero(~is_complete)
        _, pattern_ids = np.unique(finite[:, incomplete], axis=1, return_inverse=True)
        for pattern_id in np.unique(pattern_ids):
            self._add_alike(columns[:, incomplete[pattern_ids == pattern_id]])

    def _add_alike(self, columns: np.ndarray) -> None:
        finite = np.isfinite(columns[:, :1])
        pair_mask = finite & finite.T
        values = np.where(finite, columns, 0)
        _, exponent = np.frexp(
            np.abs(values).max(axis=1, keepdims=True, initial=_MIN_SCALE)
        )
        batch_scale = np.ldexp(0.5, exponent)
        centred = values / batch_scale
        batch_mean = centred.mean(axis=1, keepdims=True)
        centred -= batch_mean
        products = np.einsum("ik,jk->ij", centred, centred)

        scale = np.maximum(self.unit, pair_mask * batch_scale)
        old_ratio, new_ratio, self.unit = (
            self.unit / scale,
            pair_mask * batch_scale / scale,
            scale,
        )
        self.mean, self.squares, self.products = (
            self.mean * old_ratio,
            self.squares * old_ratio * old_ratio,
            self.products * old_ratio * old_ratio.T,
        )

        # Correct the centred sums for the difference between the running and batch means (Chan, Golub and LeVeque).
        batch_count = pair_mask * values.shape[1]
        delta = batch_mean * new_ratio - self.mean
        weight = batch_count / np.maximum(self.n + batch_count, 1)
        self.products += (
            products * new_ratio * new_ratio.T + self.n * weight * delta * delta.T
        )
        self.squares += (
            products.diagonal()[:, None] * new_ratio * new_ratio
            + self.n * weight * delta * delta
        )
        self.mean += weight * delta
        self.n += batch_count
        np.minimum(
            self.low, values.min(axis=1, keepdims=True), out=self.low, where=pair_mask
        )
        np.maximum(
            self.high, values.max(axis=1, keepdims=True), out=self.high, where=pair_mask
        )
