"""Mergeable means and covariances that avoid catastrophic cancellation for large values."""

from typing import NamedTuple, Self

import numpy as np


class Moments(NamedTuple):
    """The row count, column `means` and sums of centered cross-products (`products`)."""

    n_rows: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Compute the moments of a matrix, ignoring rows with any non-finite value."""
        values = values[np.isfinite(values).all(axis=1)]
        # Shift by the first row so that a constant column has exactly zero deviation.
        means = (
            values[0] + (values - values[0]).mean(axis=0)
            if len(values)
            else values.sum(axis=0)
        )
        deviations = values - means
        return cls(len(values), means, deviations.T @ deviations)

    @property
    def covariance(self) -> np.ndarray:
        return self.products / max(self.n_rows, 1)

    def merge(self, other: Self) -> Self:
        if not (self.n_rows and other.n_rows):
            return self if self.n_rows else other
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        weight = other.n_rows / n_rows
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * self.n_rows * weight
        )
        return type(self)(n_rows, self.means + delta * weight, products)
