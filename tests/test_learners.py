"""Test learners against exact or exhaustive fits, with and without batching, locally and on Spark."""

import json
from dataclasses import replace
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pytest

from snaptrain.plans import models
from snaptrain.training.learner import LearnerPipeline
from snaptrain.training.logistic import LogisticLearner
from snaptrain.training.preparation import OneHot, Standardize
from snaptrain.training.ridge import Ridge
from snaptrain.training.trainer import GradientDescentTrainer, TrainingRun
from snaptrain.training.trees import TREE_RECIPE, RegressionTree
from tests.rows import at, entry, example, values


def _fit(learner, features, labels, n_pieces=3):
    features, state, is_fitted = pd.DataFrame(features), None, False
    batch_slices = [
        slice(start, None, n_pieces) for start in range(min(n_pieces, len(labels)))
    ]
    while not is_fitted:
        summaries = (
            learner.summarize(state, features[s], np.asarray(labels, float)[s])
            for s in batch_slices
        )
        state, is_fitted = learner.update(state, reduce(learner.merge, summaries))
    return json.loads(json.dumps(state, allow_nan=False))


def _exact_ridge(features, labels):
    to_fractions = np.vectorize(Fraction)
    design = to_fractions(np.column_stack([np.ones(len(labels)), features]))
    labels = to_fractions(labels)
    n_coefs = design.shape[1]
    system = np.column_stack(
        [design.T @ design + np.diag([0] + [1] * (n_coefs - 1)), design.T @ labels]
    )
    for pivot in range(n_coefs):
        row = system[pivot] / system[pivot, pivot]
        system = system - np.outer(system[:, pivot], row)
        system[pivot] = row
    coefs = system[:, -1]
    return [
        *map(float, coefs),
        float(sum((labels - design @ coefs) ** 2) + sum(coefs[1:] ** 2)),
    ]


def _reference_tree_error(features, labels, depth=5):
    """Return the sum of squared errors of a tree fitted by exhaustive threshold search."""

    def sse(y):
        return ((y - y.mean()) ** 2).sum()

    left_masks = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    valid_masks = [mask for mask in left_masks if 5 <= mask.sum() <= len(labels) - 5]
    if not (depth and valid_masks):
        return sse(labels)
    best_mask = min(
        valid_masks, key=lambda mask: sse(labels[mask]) + sse(labels[~mask])
    )
    return sum(
        _reference_tree_error(features[mask], labels[mask], depth - 1)
        for mask in (best_mask, ~best_mask)
    )


def _generate_nonlinear_data(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 4))
    labels = (
        np.sin(3 * features[:, 0]) + (features[:, 1] > 0.5) + rng.normal(0, 0.2, n_rows)
    )
    return features * [1, 1e-3, 1, 0] + [1.7e9, 0, 0, 0], labels


@pytest.mark.parametrize("scale", [1e-200, 1, 1e3, 1e5, 1e8, 1e100])
def test_ridge_matches_exact_solution_with_collinear_features(scale):
    rng = np.random.default_rng(1)
    x1 = rng.normal(0, scale, 200)
    features = np.column_stack([x1, x1, rng.normal(1e9, 1, 200), np.zeros(200)])
    labels = 2 * x1 + rng.normal(0, 0.1, 200)

    model = _fit(Ridge(), features, labels)
    assert [model["intercept"], *model["weights"], model["loss"]] == _exact_ridge(
        features, labels
    )


@pytest.mark.parametrize("far", [1e9, 1e12, 1e15, 1e18, 1e40])
def test_logistic_regression_reaches_optimal_loss_with_outliers(far):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(500, 3))
    labels = features @ [1.7, -0.5, 0.3] > rng.logistic(size=500)

    def loss(features, *outliers):
        extra_features = [row[:-1] for row in outliers]
        extra_labels = [row[-1] for row in outliers]
        return _fit(
            LogisticLearner(),
            np.vstack([features, *extra_features]),
            [*labels, *extra_labels],
        )["loss"]

    correctly_labeled = [far, 0, 0, True]
    mislabeled = [far, 0, 0, False]
    assert loss(features, correctly_labeled) == pytest.approx(loss(features), rel=1e-6)
    assert loss(features, mislabeled) == pytest.approx(loss(features[:, 1:]), rel=1e-6)
    projected = np.column_stack(
        [(features[:, 0] - features[:, 1]) / 2**0.5, features[:, 2]]
    )
    assert loss(features, [far, far, 0, False]) == pytest.approx(
        loss(projected), rel=1e-6
    )
    features[:50, 1] = far
    assert loss(features) <= loss(features[:, ::2])
    assert loss(features, correctly_labeled) == pytest.approx(loss(features), rel=1e-6)


@pytest.mark.parametrize(
    ("n_rows", "max_bins", "slack"), [(10, 4096, 0), (400, 4096, 0), (1500, 256, 0.05)]
)
def test_tree_error_matches_exhaustive_search(n_rows, max_bins, slack):
    features, labels = _generate_nonlinear_data(n_rows)
    learner = RegressionTree(max_bins=max_bins)

    model = _fit(learner, features, labels)
    predictions = learner.apply(model, pd.DataFrame(features))
    error = ((labels - predictions) ** 2).sum()
    assert error == pytest.approx(
        _reference_tree_error(features, labels), rel=slack + 1e-9
    )
    assert model["splits"] == _fit(learner, features, labels, n_pieces=1)["splits"]
    for node, mean in model["leaves"]:
        leaf_labels = labels[predictions == mean]
        assert (
            node < 2**6
            and len(leaf_labels) >= 5
            and leaf_labels.mean() == pytest.approx(mean)
        )


def test_preprocessors_are_fitted_on_training_data_only():
    train_data = {
        "a": [1, 3, np.inf, None],
        "flat": [0.1] * 4,
        "none": [None] * 4,
        "c": ["y", None, "x", "y"],
    }
    test_data = pd.DataFrame(
        {"a": [5, np.nan], "flat": [9, 9], "none": [1, 2], "c": ["new", "y"]}
    )
    learner = LearnerPipeline(Standardize(["a", "flat", "none"]), OneHot("c"))

    transformed = learner.apply(_fit(learner, train_data, [0] * 4), test_data)
    zeros = dict.fromkeys(["flat", "none", "c=x"], [0, 0])
    assert transformed.to_dict("list") == {"a": [3, 0], **zeros, "c=y": [0, 1]}


def test_gradient_descent_is_invariant_to_feature_shift():
    rng = np.random.default_rng(3)
    trainer = GradientDescentTrainer()
    features = rng.normal(size=(600, 4)) * [1000, 1, 1, 0] + 0.1
    rows = np.column_stack(
        [features, features @ [0.003, 1, 0, 0] + rng.normal(0, 0.1, 600)]
    )

    def fit(shift):
        batches = map(pd.DataFrame, np.array_split(rows + [shift, 0, 0, 0, 0], 7))
        summary = reduce(
            trainer.merge, (trainer.summarize_rows(batch, {}) for batch in batches)
        )
        model = trainer.fit(
            TrainingRun("group", "1", {}, "main", {"main": summary}, {})
        )
        return [*model["weights"], model["rmse"]["main"]]

    assert fit(1.7e9) == pytest.approx(fit(0), abs=1e-9)
    assert fit(0) == pytest.approx([0.003, 1, 0, 0, 0.1], abs=0.02)


@pytest.mark.parametrize(
    "max_task_rows", [1000, 50], ids=["inside tasks", "partly spread"]
)
def test_saved_trees_score_all_valid_rows(workspace_with, max_task_rows):
    groups = {
        "large": _generate_nonlinear_data(300),
        "small": _generate_nonlinear_data(30, 1),
        "tiny": _generate_nonlinear_data(9, 2),
    }
    rows = [
        example(x1, y, x2=x2, x3=x3, x4=x4, model_group=group, row_id=row_id)
        for group, data in groups.items()
        for row_id, ((x1, x2, x3, x4), y) in enumerate(zip(*data))
    ]
    post_snapshot_row = {**rows[0], "committed_at": at(1), "y": 1e6}
    edge_cases = [
        post_snapshot_row,
        {**post_snapshot_row, "model_group": "new"},
        {**rows[0], "x2": None},
        {**post_snapshot_row, "model_group": None},
    ]
    workspace_with(training_rows=rows[::2])
    workspace = workspace_with(
        assets=[entry("a", "1")], training_rows=rows[1::2] + edge_cases
    )

    saved_models, scored = models.train_latest(
        workspace, replace(TREE_RECIPE, max_task_rows=max_task_rows)
    )

    assert values(saved_models, "model_group", "n_rows", "status") == [
        ("large", 300, "Completed"),
        ("small", 30, "Completed"),
        ("tiny", 9, "Failed"),
    ]
    predictions = {
        row[:3]: row[3]
        for row in values(scored, "model_group", "row_id", "in_snapshot", "prediction")
    }
    assert len(predictions) == len(rows) + 2
    assert predictions["large", 0, False] == predictions["large", 0, True]
    assert predictions["tiny", 0, True] is predictions["new", 0, False] is None
    for group in ("large", "small"):
        error = sum(
            (y - predictions[group, n, True]) ** 2
            for n, y in enumerate(groups[group][1])
        )
        assert error == pytest.approx(_reference_tree_error(*groups[group]))
