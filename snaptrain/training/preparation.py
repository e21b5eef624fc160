"""Feature transformers fitted on each group's training rows, for use in a `LearnerPipeline`."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from snaptrain.training.learner import Learner
from snaptrain.training.moments import Moments


def _numbers(column: pd.Series) -> np.ndarray:
    return column.to_numpy(float, na_value=np.nan)


@dataclass(frozen=True)
class Standardize(Learner):
    """Scale `columns` to mean 0 and population standard deviation 1 over their finite values.

    Missing values, non-finite values and columns with zero training variance are mapped to 0.
    """

    columns: Sequence[str]

    def summarize(
        self, state: None, features: pd.DataFrame, labels: np.ndarray
    ) -> list[Moments]:
        return [Moments.of(_numbers(features[name])[:, None]) for name in self.columns]

    def merge(self, left: list[Moments], right: list[Moments]) -> list[Moments]:
        return list(map(Moments.merge, left, right))

    def update(self, state: None, summary: list[Moments]) -> tuple[dict, bool]:
        stats = [
            (moments.means.item(), moments.covariance.item() ** 0.5)
            for moments in summary
        ]
        return dict(zip(self.columns, stats)), True

    def apply(self, model: dict, features: pd.DataFrame) -> pd.DataFrame:
        scaled = {}
        for name, (mean, stddev) in model.items():
            values = np.nan_to_num(
                _numbers(features[name]), nan=mean, posinf=mean, neginf=mean
            )
            scaled[name] = (values - mean) / (stddev or np.inf)
        return features.assign(**scaled)


@dataclass(frozen=True)
class OneHot(Learner):
    """Replace `column` with a 0/1 indicator for each non-null category seen in training.

    Fitting fails for a group with more than `max_values` categories.
    """

    column: str
    max_values: int = 1000

    def summarize(
        self, state: None, features: pd.DataFrame, labels: np.ndarray
    ) -> set[str]:
        return self.merge(set(), set(map(str, features[self.column].dropna().unique())))

    def merge(self, left: set[str], right: set[str]) -> set[str]:
        if len(categories := left | right) > self.max_values:
            raise ValueError(f"{self.column} has more than {self.max_values} values")
        return categories

    def update(self, state: None, summary: set[str]) -> tuple[list[str], bool]:
        return sorted(summary), True

    def apply(self, model: list[str], features: pd.DataFrame) -> pd.DataFrame:
        indices = pd.Index(model).get_indexer(
            features[self.column].map(str, na_action="ignore")
        )
        names = [f"{self.column}={value}" for value in model]
        encoded = pd.DataFrame(
            indices[:, None] == np.arange(len(model)), features.index, names, float
        )
        return pd.concat([features.drop(columns=self.column), encoded], axis=1)
