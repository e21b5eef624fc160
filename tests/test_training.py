"""Test the trainers against NumPy reference implementations on the same data."""

from collections import defaultdict

import numpy as np
import pytest

from snaptrain.plans import models
from snaptrain.sources.tables import ASSETS, TRAINING_ROWS
from snaptrain.sources.workspace import Workspace
from snaptrain.training import lines, logistic, ridge
from snaptrain.training.pooled import score_rows_after_cutoff
from tests.rows import MONDAY, at, entry, example, values

FEATURES = ["x1", "x2", "x3", "x4"]
COEFFICIENTS = ["intercept", "w1", "w2", "w3", "w4"]
OUTLIERS = [1e12, 1e15, 1e18]
PENALTY = np.diag([0.0, 1, 1, 1, 1])


def _read_training_inputs(workspace):
    return workspace.read(ASSETS), workspace.read(TRAINING_ROWS)


def _get_latest_examples(tables, label_col):
    """Return the design matrix and labels for each asset and model group.

    Uses each asset's latest pinned version and drops rows with null or non-finite values.
    """
    pinned = sorted(
        (e for e in tables["assets"] if e["as_of"]), key=lambda e: e["asset_version"]
    )
    groups = defaultdict(list)
    for name, latest in {e["asset_name"]: e for e in pinned}.items():
        for row in tables["training_rows"]:
            if (
                row["table_uri"] != latest["table_uri"]
                or row["committed_at"] > latest["as_of"]
            ):
                continue
            if row["model_group"] is not None:
                groups[name, row["model_group"]].append(
                    [1, *(row[c] for c in [*FEATURES, label_col])]
                )
    matrices = {key: np.array(rows, dtype=float) for key, rows in groups.items()}
    finite_matrices = {
        key: m[np.isfinite(m).all(axis=1)] for key, m in matrices.items()
    }
    return {key: (m[:, :-1], m[:, -1]) for key, m in finite_matrices.items()}


def _collect_by_group(models_df):
    return {(row.asset_name, row.model_group): row for row in models_df.collect()}


def _log_loss(design, labels, coefficients, penalty=PENALTY):
    margins = design @ coefficients * (2 * labels - 1)
    return np.logaddexp(0, -margins).sum() + coefficients @ penalty @ coefficients / 2


def _fit_reference_logistic(design, labels, penalty=PENALTY):
    """Fit a reference logistic regression by majorisation-minimisation.

    Each step minimises a quadratic upper bound on the loss, so convergence is slow but monotonic.
    """
    inverse_hessian_bound = np.linalg.inv(design.T @ design / 4 + penalty)
    coefficients = np.zeros(5)
    for _ in range(3000):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        coefficients -= inverse_hessian_bound @ (
            design.T @ (probs - labels) + penalty @ coefficients
        )
    return coefficients


def _random_examples(n_rows, seed, offset=0.0, **overrides):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 4)) * [1, 5, 0.1, 50]
    converted = features @ [1, -0.2, 3, 0.01] + 0.5 > rng.logistic(size=n_rows)
    return [
        example(
            x1 + offset,
            None,
            x2=x2,
            x3=x3,
            x4=x4,
            converted=label,
            row_id=i,
            **overrides,
        )
        for i, ((x1, x2, x3, x4), label) in enumerate(zip(features, converted.tolist()))
    ]


def test_linear_models_are_accurate_at_large_offsets_and_ignore_rows_after_cutoff(
    workspace_with,
):
    rows = [example(1e9 + i / 8, 5 + i / 4, committed_at=at(-i % 3)) for i in range(30)]
    workspace = workspace_with(
        assets=[entry("a", "1", at(2)), entry("a", "2", at(3)), entry("a", "3", at(4))],
        training_rows=[*rows, example(-1e300, 1e300, committed_at=at(4))],
    )

    first, second, overflowed = sorted(models.backfill_models(workspace).collect())
    assert (first.slope, first.intercept) == pytest.approx((2, 5 - 2e9), rel=1e-12)
    assert second[2:] == first[2:]
    assert (overflowed.n_rows, overflowed.status, overflowed.slope) == (
        31,
        "Failed",
        None,
    )
    models.backfill_models(workspace)
    assert workspace.read(models.BACKFILLED_MODELS).count() == 3


def test_retrain_gain_uses_rows_held_out_from_both_versions(workspace_with):
    points = [(0, 0, 0), (1, 0, 0), (0, 2, 1), (1, 2, 1), (7, 1, 2), (9, 1, 2)]
    workspace = workspace_with(
        assets=[entry("a", "1"), entry("a", "2", at(1))],
        training_rows=[example(x1, y, committed_at=at(t)) for x1, y, t in points],
    )

    assert values(lines.retrain_gain(*_read_training_inputs(workspace))) == [
        ("a", "model", "1", "2", 2, 1.0, 0.0)
    ]


def test_ridge_matches_penalised_least_squares(spark, awkward_dir, awkward_tables):
    fitted = _collect_by_group(
        ridge.ridge_models(*_read_training_inputs(Workspace(spark, awkward_dir)))
    )

    expected = _get_latest_examples(awkward_tables, "y")
    assert fitted.keys() == expected.keys()
    assert {model.status for model in fitted.values()} == {"Completed", "Failed"}
    for key, (design, labels) in expected.items():
        model = fitted[key]
        assert model.n_rows == len(labels)
        assert model.status == ("Completed" if len(labels) > 4 else "Failed")
        if model.status == "Failed":
            assert model.error and all(
                model[name] is None for name in [*COEFFICIENTS, "loss"]
            )
            continue
        augmented_system = np.vstack([design, PENALTY]), np.r_[labels, np.zeros(5)]
        reference_coefficients, (loss,), *_ = np.linalg.lstsq(*augmented_system)
        actual = [model[name] for name in [*COEFFICIENTS, "loss"]]
        assert actual == pytest.approx([*reference_coefficients, loss], abs=1e-9)


@pytest.mark.parametrize(
    "max_task_rows", [50_000, 25], ids=["inside tasks", "partly spread"]
)
def test_classifiers_minimise_log_loss(
    spark, awkward_dir, awkward_tables, max_task_rows
):
    tables = _read_training_inputs(Workspace(spark, awkward_dir))
    fitted = _collect_by_group(
        logistic.classifier_models(*tables, max_task_rows=max_task_rows)
    )

    expected = _get_latest_examples(awkward_tables, "converted")
    assert fitted.keys() == expected.keys()
    assert {model.status for model in fitted.values()} == {"Completed", "Failed"}
    for key, (design, labels) in expected.items():
        model, has_both_classes = fitted[key], len(set(labels)) == 2
        assert (model.n_rows, model.status) == (
            len(labels),
            "Completed" if has_both_classes else "Failed",
        )
        if not has_both_classes:
            assert model.error and all(
                model[name] is None for name in [*COEFFICIENTS, "loss"]
            )
            continue
        coefficients = np.array([model[name] for name in COEFFICIENTS])
        assert model.loss == pytest.approx(
            _log_loss(design, labels, coefficients), abs=1e-9
        )
        assert (
            model.loss
            <= _log_loss(design, labels, _fit_reference_logistic(design, labels)) + 1e-8
        )


@pytest.mark.parametrize("max_task_rows", [50_000, 1], ids=["inside tasks", "spread"])
def test_classifiers_handle_extreme_feature_values(workspace_with, max_task_rows):
    def make_separable_pair(group, x1):
        shared_fields = {"x2": 1, "x3": 1, "x4": 0, "model_group": group}
        return [example(x, None, converted=x > 0, **shared_fields) for x in (-x1, x1)]

    def make_examples_with_outlier(x1):
        return [
            *_random_examples(200, seed=1, model_group=str(x1)),
            make_separable_pair(str(x1), x1)[1],
        ]

    workspace = workspace_with(
        assets=[entry("a", "1")],
        training_rows=[
            *_random_examples(200, seed=1, model_group="near"),
            *_random_examples(200, seed=1, model_group="far", offset=1e9),
            *make_separable_pair("separable", 3.0),
            *make_separable_pair("overflowing", 1e300),
            *(
                row
                for outlier in OUTLIERS
                for row in make_examples_with_outlier(outlier)
            ),
        ],
    )

    fitted = _collect_by_group(
        logistic.classifier_models(
            *_read_training_inputs(workspace), max_task_rows=max_task_rows
        )
    )
    assert fitted["a", "far"].loss == pytest.approx(fitted["a", "near"].loss, rel=1e-6)
    weight = fitted["a", "separable"].w1
    assert weight * (1 + np.exp(3 * weight)) == pytest.approx(6, rel=1e-4)
    assert fitted["a", "overflowing"].status == "Completed"
    assert fitted["a", "overflowing"].loss == 0 < fitted["a", "overflowing"].w1
    for outlier in OUTLIERS:
        assert fitted["a", str(outlier)].loss == pytest.approx(
            fitted["a", "near"].loss, rel=1e-6
        )


def test_saved_pooled_classifier_matches_reference_on_rows_after_cutoff(workspace_with):
    train_rows = _random_examples(800, seed=2)
    holdout_rows = _random_examples(300, seed=3, committed_at=at(1e-6))
    edge_values = enumerate([1e9, -1e9, None, np.inf], start=1000)
    edge_rows = [
        {**holdout_rows[0], "row_id": row_id, "x1": x1} for row_id, x1 in edge_values
    ]
    workspace = workspace_with(
        training_rows=[
            *train_rows,
            {**train_rows[0], "converted": None},
            *holdout_rows,
            *edge_rows,
        ]
    )

    models.train_pooled_classifier(workspace, MONDAY)
    model_df = workspace.read(models.POOLED_MODELS)
    scores = sorted(
        score_rows_after_cutoff(model_df, workspace.read(TRAINING_ROWS)).collect()
    )

    matrix = np.array(
        [[1, *(row[name] for name in FEATURES)] for row in train_rows + holdout_rows]
    )
    train_design = matrix[: len(train_rows)]
    holdout_design = matrix[len(train_rows) :]
    coefficients = _fit_reference_logistic(
        train_design, np.array([row["converted"] for row in train_rows]), 0 * PENALTY
    )
    *holdout_probs, max_prob, min_prob = (score.probability for score in scores)
    assert values(model_df, "as_of", "n_rows") == [(MONDAY, 800)]
    assert holdout_probs == pytest.approx(
        1 / (1 + np.exp(-holdout_design @ coefficients)), abs=1e-4
    )
    assert 0 < min_prob < 1e-9 and 1 - 1e-9 < max_prob < 1


def test_pooled_classifier_returns_no_scores_when_trained_on_single_class(
    workspace_with,
):
    train_rows = [{**row, "converted": True} for row in _random_examples(5, seed=2)]
    workspace = workspace_with(
        training_rows=train_rows + _random_examples(5, seed=3, committed_at=at(1))
    )

    model_df = models.train_pooled_classifier(workspace, MONDAY)
    assert (
        values(score_rows_after_cutoff(model_df, workspace.read(TRAINING_ROWS))) == []
    )
