"""Train models outside a submission and save them with their group and data version.

Models are keyed by group and data version, so rerunning a job creates no duplicates. A group that
cannot be trained is saved with status 'Failed' and its `error`.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snaptrain.functions.clock import timestamp_literal
from snaptrain.operators.catalog import latest_pinned
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.planning import planned_groups, with_template
from snaptrain.sources.scratch import materialize
from snaptrain.sources.tables import (
    ASSETS,
    RECORD_CHANGES,
    RETRAIN_CONFIGS,
    RUNS,
    TRAINING_ROWS,
    Table,
)
from snaptrain.sources.workspace import Workspace
from snaptrain.training import custom, lines, logistic, pooled, ridge
from snaptrain.training.common import fit_snapshots, is_usable
from snaptrain.training.groups import predict_groups
from snaptrain.training.learner import TrainingSpec
from snaptrain.training.trainer import Trainer

_CONFIG_MODEL_KEY = ("config_id", "group_name", "asset_version")
_ASSET_MODEL_KEY = ("asset_name", "asset_version", "model_group")
_LINEAR_FIT_DDL = (
    "n_rows bigint, status string, slope double, intercept double, error string"
)
_WEIGHTS_DDL = (
    "asset_name string, model_group string, asset_version string, n_rows bigint, status string,"
    " intercept double, w1 double, w2 double, w3 double, w4 double, loss double, error string"
)

GROUP_MODELS = Table(
    "group_models",
    f"config_id bigint, group_name string, asset_version string, {_LINEAR_FIT_DDL}",
    key=_CONFIG_MODEL_KEY,
)
BACKFILLED_MODELS = Table(
    "backfilled_models",
    f"asset_name string, asset_version string, model_group string, {_LINEAR_FIT_DDL}",
    key=_ASSET_MODEL_KEY,
)
RIDGE_MODELS = Table("ridge_models", _WEIGHTS_DDL, key=_ASSET_MODEL_KEY)
CLASSIFIER_MODELS = Table("classifier_models", _WEIGHTS_DDL, key=_ASSET_MODEL_KEY)
POOLED_MODELS = Table(
    "pooled_models",
    "as_of timestamp, n_rows bigint, intercept double, weights array<double>",
    key=("as_of",),
)
CUSTOM_MODELS = Table(
    "custom_models",
    "config_id bigint, group_name string, asset_version string, parent_run_id string,"
    " status string, model string, error string",
    key=_CONFIG_MODEL_KEY,
)
LEARNED_MODELS = Table(
    "learned_models",
    "asset_name string, asset_version string, model_group string, n_rows bigint, status string,"
    " model string, error string",
    key=_ASSET_MODEL_KEY,
)
ROW_PREDICTIONS = Table(
    "row_predictions",
    "asset_name string, row_id bigint, committed_at timestamp, model_group string,"
    " asset_version string, prediction double",
)


class TrainingResult(NamedTuple):
    """The saved models, and the scored rows with `prediction` and `in_snapshot` columns."""

    models: DataFrame
    predictions: DataFrame


def _build_plan(workspace: Workspace) -> DataFrame:
    return planned_groups(*map(workspace.read, (RETRAIN_CONFIGS, RUNS, ASSETS)))


def _read_training_data(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    return workspace.read(ASSETS), workspace.read(TRAINING_ROWS)


def train_planned_groups(workspace: Workspace) -> DataFrame:
    """Train and save a linear regression for each group in the retraining plan."""
    plan = _build_plan(workspace).select(*_CONFIG_MODEL_KEY, "watched")
    return workspace.upsert(
        GROUP_MODELS, lines.train_planned(plan, *_read_training_data(workspace))
    )


def backfill_models(workspace: Workspace) -> DataFrame:
    """Train and save a linear regression for each group in every pinned version."""
    return workspace.replace(
        BACKFILLED_MODELS, lines.backfill_models(*_read_training_data(workspace))
    )


def score_rows(workspace: Workspace) -> DataFrame:
    """Score each row with the latest backfilled model before its commit and save the results."""
    scored = lines.score_as_of(
        workspace.read(BACKFILLED_MODELS), *_read_training_data(workspace)
    )
    return workspace.replace(ROW_PREDICTIONS, scored)


def train_latest(workspace: Workspace, recipe: TrainingSpec) -> TrainingResult:
    """Train and save a model per group in each asset's latest pinned version, using `recipe`.

    Predictions cover all usable rows in the asset's table, including those after the snapshot.
    """
    assets, rows = _read_training_data(workspace)
    entries = materialize(latest_pinned(assets))
    models = workspace.upsert(LEARNED_MODELS, fit_snapshots(entries, rows, recipe))
    derived_cols = {
        "model_group": col(recipe.group).cast("string"),
        "in_snapshot": col("committed_at") <= col("as_of"),
    }
    usable_rows = skew_join(
        rows.filter(is_usable(recipe)), entries, ["table_uri"]
    ).withColumns(derived_cols)
    scored = predict_groups(
        usable_rows.drop("table_uri", "as_of"), models, _ASSET_MODEL_KEY, recipe
    )
    return TrainingResult(models, scored)


def train_ridge_models(workspace: Workspace) -> DataFrame:
    """Train and save a ridge regression per group in each asset's latest pinned version."""
    return workspace.upsert(
        RIDGE_MODELS, ridge.ridge_models(*_read_training_data(workspace))
    )


def train_classifiers(workspace: Workspace) -> DataFrame:
    """Train and save a logistic classifier per group in each asset's latest pinned version."""
    return workspace.upsert(
        CLASSIFIER_MODELS, logistic.classifier_models(*_read_training_data(workspace))
    )


def train_pooled_classifier(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Train and save a single classifier on all rows committed by `as_of`.

    Returns the model as read back from storage, or an empty DataFrame if none was fitted.
    """
    model = pooled.fit_pooled_model(
        workspace.read(TRAINING_ROWS), timestamp_literal(as_of)
    )
    if model is None:
        return workspace.read(POOLED_MODELS).limit(0)
    return workspace.upsert(POOLED_MODELS, model)


def train_with(workspace: Workspace, trainer: Trainer) -> DataFrame:
    """Train and save a model with a custom `trainer` for each group in the retraining plan."""
    plan = with_template(_build_plan(workspace), workspace.read(RUNS))
    runs = plan.withColumn("inputs", plan["new_inputs"])
    key_cols = [*_CONFIG_MODEL_KEY, "parent_run_id"]
    data = (*_read_training_data(workspace), workspace.read(RECORD_CHANGES))
    return workspace.upsert(
        CUSTOM_MODELS, custom.train_custom(runs, key_cols, *data, trainer)
    )
