"""The interface for custom trainers, and an example implementation."""

from abc import ABC, abstractmethod
from typing import Any, NamedTuple

import numpy as np
import pandas as pd

from snaptrain.training.common import FEATURES
from snaptrain.training.moments import Moments


class TrainingRun(NamedTuple):
    """The inputs to a single training run.

    `rows` (append-only tables) and `records` (keyed tables) map each input slot that has data to
    its summary. `main_slot` is the first slot that the config watches.
    """

    group_name: str
    asset_version: str
    settings: dict[str, Any]
    main_slot: str | None
    rows: dict[str, Any]
    records: dict[str, Any]


class Trainer(ABC):
    """Base class for trainers that never load a whole group into memory.

    Data arrives in batches of arbitrary size and order. Each is reduced to a small picklable
    summary, such as sufficient statistics, a histogram or a model to be averaged. The summaries are
    merged, and `fit` is called once per run. An exception in any method fails only affected runs.
    """

    # The columns required for the summaries, and the run settings that `summarize_rows` depends on.
    # Runs with the same values for those settings share a snapshot's summary.
    row_columns: tuple[str, ...] = ()
    record_columns: tuple[str, ...] = ()
    summary_settings: tuple[str, ...] = ()

    @abstractmethod
    def summarize_rows(self, rows: pd.DataFrame, settings: dict[str, Any]) -> Any:
        """Summarize a batch of one group's rows from an append-only table."""

    def summarize_records(self, records: pd.DataFrame) -> Any:
        """Summarize a batch of keyed-table records. Called only if `record_columns` is set."""
        raise NotImplementedError

    @abstractmethod
    def merge(self, left: Any, right: Any) -> Any:
        """Combine two summaries of the same input."""

    @abstractmethod
    def fit(self, run: TrainingRun) -> dict[str, Any]:
        """Return the fitted model as a JSON-serializable dict."""


class GradientDescentTrainer(Trainer):
    """Fit a linear model of `y` by gradient descent, using the template's `rate` setting.

    Each entry in the `steps` setting adds `epochs_per_step` epochs. The model records its RMSE on
    every input, so slots with other data act as holdout sets. It also records lookup table totals.
    """

    row_columns = (*FEATURES, "y")
    record_columns = ("quantity",)

    def __init__(self, epochs_per_step: int = 1000, default_rate: float = 0.1):
        self.epochs_per_step = epochs_per_step
        self.default_rate = default_rate

    def summarize_rows(self, rows: pd.DataFrame, settings: dict[str, Any]) -> Moments:
        return Moments.of(rows.to_numpy(dtype=float))

    def summarize_records(self, records: pd.DataFrame) -> np.ndarray:
        return np.array([len(records), np.nansum(records.to_numpy(dtype=float))])

    def merge(self, left: Any, right: Any) -> Any:
        return left.merge(right) if isinstance(left, Moments) else left + right

    def fit(self, run: TrainingRun) -> dict[str, Any]:
        inputs = {slot: moments for slot, moments in run.rows.items() if moments.n_rows}
        n_rows = inputs[run.main_slot].n_rows if run.main_slot in inputs else 0
        if n_rows <= len(FEATURES):
            raise ValueError(f"the main input has {n_rows} usable rows")
        intercept, weights = self._descend(inputs[run.main_slot], run.settings)
        residual_coefs = np.append(-weights, 1)

        def rmse(moments: Moments) -> float:
            bias = residual_coefs @ moments.means - intercept
            return (
                max(residual_coefs @ moments.covariance @ residual_coefs, 0) + bias**2
            ) ** 0.5

        return {
            "n_rows": n_rows,
            "intercept": intercept,
            "weights": weights.tolist(),
            "rmse": {slot: rmse(moments) for slot, moments in inputs.items()},
            "lookups": {
                slot: {"n_records": int(n_records), "quantity": int(quantity)}
                for slot, (n_records, quantity) in run.records.items()
            },
        }

    def _descend(
        self, moments: Moments, settings: dict[str, Any]
    ) -> tuple[float, np.ndarray]:
        means = moments.means
        covariance = moments.covariance
        variance = covariance.diagonal()[:-1]
        scale = np.append(np.sqrt(np.where(variance > 0, variance, np.inf)), 1)
        # An epoch on standardized features is a linear map of (weights, -1), so running all
        # epochs reduces to a single matrix power.
        update_matrix = np.eye(len(means))
        learning_rate = settings.get("rate", self.default_rate)
        update_matrix[:-1] -= learning_rate * (covariance / np.outer(scale, scale))[:-1]
        n_epochs = self.epochs_per_step * max(len(settings.get("steps", ())), 1)
        weights = -np.linalg.matrix_power(update_matrix, n_epochs)[:-1, -1] / scale[:-1]
        return means[-1] - weights @ means[:-1], weights
