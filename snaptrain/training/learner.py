"""The multi-pass learner interface, learner pipelines and per-group training configuration."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd


class Learner(ABC):
    """An estimator or feature transformer that can be fitted without collecting all rows.

    Each pass receives the rows in chunks of arbitrary size and order. Chunk summaries are merged,
    and `update` turns the result into the state for the next pass. The initial state is None.
    States and summaries must be picklable. An exception during fitting fails only that group.
    """

    @abstractmethod
    def summarize(self, state: Any, features: pd.DataFrame, labels: np.ndarray) -> Any:
        """Aggregate a non-empty chunk of rows into a partial summary for the current pass."""

    @abstractmethod
    def merge(self, left: Any, right: Any) -> Any:
        """Combine two summaries from the same pass."""

    @abstractmethod
    def update(self, state: Any, summary: Any) -> tuple[Any, bool]:
        """Return (next state, False), or (JSON-serializable model, True) once fitted."""

    @abstractmethod
    def apply(self, model: Any, features: pd.DataFrame) -> np.ndarray | pd.DataFrame:
        """Return one prediction per row, or the transformed features for a transformer."""


class LearnerPipeline(Learner):
    """Fit `learners` in sequence, each on the features transformed by the preceding stages."""

    def __init__(self, *learners: Learner):
        self.learners = learners

    def summarize(
        self, state: Any, features: pd.DataFrame, labels: np.ndarray
    ) -> tuple[int, Any]:
        models, stage_state = state or ([], None)
        learner = self.learners[len(models)]
        return len(models), learner.summarize(
            stage_state, self.apply(models, features), labels
        )

    def merge(self, left: tuple[int, Any], right: tuple[int, Any]) -> tuple[int, Any]:
        return left[0], self.learners[left[0]].merge(left[1], right[1])

    def update(self, state: Any, summary: tuple[int, Any]) -> tuple[Any, bool]:
        models, stage_state = state or ([], None)
        stage_state, is_fitted = self.learners[len(models)].update(
            stage_state, summary[1]
        )
        if is_fitted:
            models, stage_state = [*models, stage_state], None
        return (
            (models, True)
            if len(models) == len(self.learners)
            else ((models, stage_state), False)
        )

    def apply(self, model: list, features: pd.DataFrame) -> np.ndarray | pd.DataFrame:
        for learner, stage_model in zip(self.learners, model):
            features = learner.apply(stage_model, features)
        return features


@dataclass(frozen=True)
class TrainingSpec:
    """Configuration for predicting a numeric or boolean `label` from `features` per `group`.

    Groups with at most `max_task_rows` rows are fitted within a single task. Larger groups run
    each pass as a distributed aggregation. Both produce the same model up to rounding error.
    """

    learner: Learner
    features: Sequence[str]
    label: str
    group: str = "model_group"
    max_task_rows: int = 200_000
