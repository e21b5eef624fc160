"""Single-pass ridge regression using exact arithmetic.

With large or nearly collinear features, floating-point error in the Gram matrix dominates the loss
and weights. The Gram matrix and solution are therefore computed with integers and rounded once at
the end, which also makes the result independent of row order.
"""

from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from snaptrain.training.common import FEATURES, fit_linear_models
from snaptrain.training.learner import Learner, TrainingSpec

_MANTISSA_BITS = 53


class _GramMatrix(NamedTuple):
    """An exact Gram matrix, stored as Python integer `cells` scaled by 2 ** `exponent`."""

    cells: np.ndarray
    exponent: int


def _compute_exact_gram_matrix(columns: np.ndarray) -> _GramMatrix:
    """Compute the Gram matrix by splitting values into digits small enough to multiply exactly."""
    digit_bits = (_MANTISSA_BITS - len(columns).bit_length()) // 2
    digits, exponents = [], []
    while columns.any():
        exponents.append(np.frexp(np.abs(columns).max(axis=0))[1] - digit_bits)
        digits.append(np.trunc(np.ldexp(columns, -exponents[-1])))
        columns = columns - np.ldexp(digits[-1], exponents[-1])
    stacked = np.hstack(digits)
    min_exponent = int(np.min(exponents))
    shifts = (np.concatenate(exponents) - min_exponent).astype(object)
    cells = (stacked.T @ stacked).astype(np.int64).astype(object) << np.add.outer(
        shifts, shifts
    )
    return _GramMatrix(
        cells.reshape(2 * np.shape(exponents)).sum(axis=(0, 2)), 2 * min_exponent
    )


@dataclass(frozen=True)
class Ridge(Learner):
    """Minimize `loss`: the sum of squared errors plus `penalty` times the sum of squared weights.

    The penalty must be positive. The intercept is not regularized and features are not scaled.
    Features must be finite.
    """

    penalty: float = 1.0
    min_rows: int = 1

    def summarize(
        self, state: None, features: pd.DataFrame, labels: np.ndarray
    ) -> _GramMatrix:
        columns = np.column_stack(
            [np.ones(len(labels)), features.to_numpy(float), labels]
        )
        return _compute_exact_gram_matrix(np.asarray_chkfinite(columns))

    def merge(self, left: _GramMatrix, right: _GramMatrix) -> _GramMatrix:
        min_exponent = min(left.exponent, right.exponent)
        aligned = (
            cells << (exponent - min_exponent) for cells, exponent in (left, right)
        )
        return _GramMatrix(sum(aligned), min_exponent)

    def update(self, state: None, summary: _GramMatrix) -> tuple[dict[str, Any], bool]:
        scale = 1 << -summary.exponent
        if summary.cells[0, 0] < self.min_rows * scale:
            raise ValueError(f"fewer than {self.min_rows} usable rows")
        numerator, denominator = self.penalty.as_integer_ratio()
        system, weight_indices = summary.cells * denominator, range(
            1, len(summary.cells) - 1
        )
        system[weight_indices, weight_indices] += numerator * scale
        # Bareiss elimination divides exactly. The last column holds the solution, then the loss.
        divisor = 1
        for pivot in range(len(system) - 1):
            row = system[pivot]
            system = (system * row[pivot] - np.outer(system[:, pivot], row)) // divisor
            system[pivot], divisor = row, row[pivot]
        model = {
            "intercept": system[0, -1] / divisor,
            "weights": [system[i, -1] / divisor for i in weight_indices],
            "loss": system[-1, -1] / (divisor * scale * denominator),
        }
        return model, True

    def apply(self, model: dict[str, Any], features: pd.DataFrame) -> np.ndarray:
        return model["intercept"] + features.to_numpy(float) @ model["weights"]


def ridge_models(assets: DataFrame, rows: DataFrame, **spec_kwargs: int) -> DataFrame:
    """Fit a ridge regression of `y` per group in each asset's latest pinned version.

    Each group needs more usable rows than features. `spec_kwargs` are passed to `TrainingSpec`.
    """
    spec = TrainingSpec(Ridge(min_rows=len(FEATURES) + 1), FEATURES, "y", **spec_kwargs)
    return fit_linear_models(assets, rows, spec)
