"""L2-regularized logistic regression using Newton's method, with one pass per loss evaluation.

Convergence is based on a bound on the optimality gap, not an iteration limit. Extreme outliers
would dominate the Hessian, so they are first clipped by rescaling the row, which preserves its
predicted class under any model. The duality gap bounds the error from clipping, and optimization
continues on the unclipped rows only if that error is significant.
"""

from dataclasses import dataclass, replace
from math import inf, log
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from snaptrain.training.common import FEATURES, fit_linear_models
from snaptrain.training.learner import Learner, TrainingSpec

LABEL = "converted"

# Relative to the loss: the convergence tolerance and the maximum error from clipping outliers.
_TOLERANCE = 1e-11
_MAX_DUALITY_GAP = 1e-4
# Rounding error thresholds, relative to the gradient's absolute terms and the loss respectively.
_GRADIENT_NOISE = 1e-10
_LOSS_NOISE = 1e-14
_GROWTH_FACTOR = 1e3
_DAMPING = 1e-7
_OUTLIER_SPREADS = 1e8
_MEDIAN_SAMPLE_SIZE = 501


class _InitialStats(NamedTuple):
    """First-pass counts and a sample of the lowest-hash rows, used to estimate medians."""

    n_rows: int
    n_true: int
    sample: np.ndarray


class _LossEvaluation(NamedTuple):
    """The unregularized loss, gradient and Hessian factor `root` (R in R'R) at a trial point.

    `true_loss` is the loss without clipping, and `doubt` is the duality gap from clipped rows.
    """

    loss: float
    true_loss: float
    doubt: float
    gradient: np.ndarray
    gradient_terms: np.ndarray
    root: np.ndarray


@dataclass(frozen=True)
class _LineSearchState:
    """The `best` coefficients so far, with the search direction `step` and step size `length`.

    Features are centered on `centre`, and rows are clipped to `reach` times the feature `spread`.
    `slope` is the loss evaluation at `best`, and `pull` is the L1 norm of the weight gradient at
    that point, excluding rounding error.
    """

    n_rows: int
    centre: np.ndarray
    spread: np.ndarray
    reach: float
    best: np.ndarray
    step: np.ndarray | float = 0.0
    length: float = 0.5
    loss: float = inf
    pull: float = inf
    slope: _LossEvaluation | None = None

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.length * self.step


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Minimize `loss`: negative log-likelihood plus `penalty` / 2 times the sum of squared weights.

    The penalty must be positive. The intercept is not regularized and features are not scaled.
    Features must be finite, and both classes must be present.
    """

    penalty: float = 1.0

    def summarize(
        self, state: _LineSearchState | None, features: pd.DataFrame, labels: np.ndarray
    ) -> _InitialStats | _LossEvaluation:
        values = features.to_numpy(float)
        if state is None:
            sample = _sample_rows(np.asarray_chkfinite(values))
            return _InitialStats(len(labels), np.count_nonzero(labels), sample)
        with np.errstate(all="ignore"):
            return _compute_loss_derivatives(
                state, values - state.centre, np.where(labels, 1, -1)
            )

    def merge(
        self,
        left: _InitialStats | _LossEvaluation,
        right: _InitialStats | _LossEvaluation,
    ) -> _InitialStats | _LossEvaluation:
        sums = (a + b for a, b in zip(left[:-1], right[:-1]))
        stacked = np.vstack([left[-1], right[-1]])
        if isinstance(left, _InitialStats):
            return _InitialStats(*sums, _sample_rows(stacked))
        return _LossEvaluation(*sums, np.linalg.qr(stacked, "r"))

    def update(
        self, state: _LineSearchState | None, summary: _InitialStats | _LossEvaluation
    ) -> tuple[Any, bool]:
        if state is None:
            return _initial_search_state(summary), False
        with np.errstate(all="ignore"):
            next_state, is_done = self._advance(state, summary)
        if not is_done:
            return next_state, False
        weights = next_state.best[1:]
        loss = next_state.slope.true_loss + self.penalty * weights @ weights / 2
        if next_state.slope.doubt > _MAX_DUALITY_GAP * next_state.loss:
            restart_point = next_state.best * (loss < next_state.n_rows * log(2))
            return (
                _LineSearchState(
                    next_state.n_rows,
                    next_state.centre,
                    next_state.spread,
                    inf,
                    restart_point,
                ),
                False,
            )
        intercept = next_state.best[0] - weights @ next_state.centre
        return {"intercept": intercept, "weights": weights.tolist(), "loss": loss}, True

    def apply(self, model: dict[str, Any], features: pd.DataFrame) -> np.ndarray:
        log_odds = model["intercept"] + features.to_numpy(float) @ model["weights"]
        return np.exp(-np.logaddexp(0, -log_odds))

    def _advance(
        self, state: _LineSearchState, evaluation: _LossEvaluation
    ) -> tuple[_LineSearchState, bool]:
        """Take a Newton step from an improved trial, or backtrack. Return (state, is_done)."""
        trial = state.trial
        penalties = np.append(0.0, np.full(len(trial) - 1, self.penalty))
        loss = evaluation.loss + penalties @ trial**2 / 2
        gradient = evaluation.gradient + penalties * trial
        gradient_norm = np.maximum(
            np.abs(gradient) - _GRADIENT_NOISE * evaluation.gradient_terms, 0
        )[1:].sum()
        # If the loss is flat within rounding error, count a smaller gradient norm or rapid
        # coefficient growth along a descent direction as progress.
        is_large_descent_step = (
            np.abs(trial) > _GROWTH_FACTOR * np.abs(state.best)
        ).any() and gradient @ state.step < 0
        is_loss_flat = loss <= state.loss * (1 + _LOSS_NOISE)
        if not (
            loss < state.loss
            or is_loss_flat
            and (gradient_norm < state.pull or is_large_descent_step)
        ):
            step_size = (
                1.0 if state.length > 1 else min(state.length / 2, state.length**1.5)
            )
            backtracked = replace(state, length=step_size)
            return backtracked, not np.abs(backtracked.trial - state.best).max() > 0

        step = _solve_newton_step(evaluation.root, penalties, gradient)
        # The L2 penalty gives a lower bound on the curvature, regardless of the local Hessian.
        optimality_gap = gradient_norm**2 / (2 * self.penalty) - gradient @ step
        # With separable classes the loss keeps halving, so larger steps speed up convergence.
        step_size = max(2 * state.length, 1.0) if loss < state.loss / 2 else 1.0
        updates = {
            "best": trial,
            "loss": min(loss, state.loss),
            "pull": gradient_norm,
            "slope": evaluation,
        }
        return (
            replace(state, step=step, length=step_size, **updates),
            optimality_gap <= _TOLERANCE * loss,
        )


def _sample_rows(rows: np.ndarray) -> np.ndarray:
    if len(rows) <= _MEDIAN_SAMPLE_SIZE:
        return rows
    hashes = pd.util.hash_pandas_object(pd.DataFrame(rows), index=False).to_numpy()
    return rows[np.argpartition(hashes, _MEDIAN_SAMPLE_SIZE)[:_MEDIAN_SAMPLE_SIZE]]


def _initial_search_state(stats: _InitialStats) -> _LineSearchState:
    if stats.n_true in (0, stats.n_rows):
        raise ValueError("the usable rows lack a class")
    medians = np.median(stats.sample, axis=0)
    spread = np.maximum(np.median(np.abs(stats.sample - medians), axis=0), 1)
    clip_threshold = max(_OUTLIER_SPREADS, 100.0 * stats.n_rows)
    return _LineSearchState(
        stats.n_rows, medians, spread, clip_threshold, np.zeros(len(medians) + 1)
    )


def _compute_loss_derivatives(
    state: _LineSearchState, centered_features: np.ndarray, signs: np.ndarray
) -> _LossEvaluation:
    clip_factors = np.minimum(
        state.reach / np.abs(centered_features / state.spread).max(axis=1, initial=1), 1
    )
    design = (
        np.column_stack([np.ones(len(signs)), centered_features])
        * (signs * clip_factors)[:, None]
    )
    margins = design @ state.trial
    losses = np.logaddexp(0, -margins)
    unclipped_losses = np.logaddexp(0, -margins / clip_factors)
    error_probs = np.exp(-np.logaddexp(0, margins))
    return _LossEvaluation(
        loss=losses.sum(),
        true_loss=unclipped_losses.sum(),
        doubt=(unclipped_losses + error_probs * margins)[clip_factors < 1].sum(),
        gradient=-error_probs @ design,
        gradient_terms=error_probs @ np.abs(design),
        root=np.linalg.qr(
            design * np.sqrt(error_probs * np.exp(-losses))[:, None], "r"
        ),
    )


def _solve_newton_step(
    hessian_factor: np.ndarray, penalties: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using the Hessian's factor, which needs half the precision."""
    regularized = np.vstack([hessian_factor, np.diag(np.sqrt(penalties))])
    scale = np.maximum(np.abs(regularized).max(axis=0), np.finfo(float).tiny ** 0.5)
    hessian_factor = np.linalg.qr(
        np.vstack([regularized / scale, _DAMPING * np.eye(len(scale))]), "r"
    )
    return (
        -np.linalg.solve(
            hessian_factor, np.linalg.solve(hessian_factor.T, gradient / scale)
        )
        / scale
    )


def classifier_models(
    assets: DataFrame, rows: DataFrame, penalty: float = 1.0, **spec_kwargs: int
) -> DataFrame:
    """Fit a logistic regression of `converted` per group in each asset's latest pinned version.

    `spec_kwargs` are passed to `TrainingSpec`.
    """
    return fit_linear_models(
        assets,
        rows,
        TrainingSpec(LogisticLearner(penalty), FEATURES, LABEL, **spec_kwargs),
    )
