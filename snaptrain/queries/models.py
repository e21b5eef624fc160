"""Model training on versioned data."""

from pyspark.sql import DataFrame, SparkSession

from snaptrain.plans import models
from snaptrain.queries import POOLED_TRAINING_TIME, read_tables
from snaptrain.sources.tables import ASSETS, TRAINING_ROWS
from snaptrain.sources.workspace import Workspace
from snaptrain.training import lines
from snaptrain.training.common import FEATURES
from snaptrain.training.pooled import score_rows_after_cutoff
from snaptrain.training.trainer import GradientDescentTrainer
from snaptrain.training.trees import TREE_RECIPE


def retrain_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a linear regression for each planned group on its new data version."""
    return models.train_planned_groups(Workspace.temporary(spark, folder))


def retrain_groups_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a ridge regression per group on each asset's latest pinned version."""
    return models.train_ridge_models(Workspace.temporary(spark, folder)).drop("error")


def retrain_groups_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a classifier per group on each asset's latest pinned version."""
    return models.train_classifiers(Workspace.temporary(spark, folder)).drop("error")


def retrain_tree_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and apply a decision tree per group on each asset's latest pinned version."""
    predictions = models.train_latest(
        Workspace.temporary(spark, folder), TREE_RECIPE
    ).predictions
    key_columns = ["asset_name", "asset_version", "model_group"]
    return predictions.select(
        *key_columns, "row_id", *FEATURES, "y", "in_snapshot", "prediction"
    )


def retrain_pooled_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a single classifier as of `POOLED_TRAINING_TIME`, then score later rows."""
    workspace = Workspace.temporary(spark, folder)
    saved_model = models.train_pooled_classifier(workspace, POOLED_TRAINING_TIME)
    return score_rows_after_cutoff(saved_model, workspace.read(TRAINING_ROWS))


def backfill_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a linear regression per group on the snapshot of every pinned version."""
    return models.backfill_models(Workspace.temporary(spark, folder)).drop("error")


def score_rows_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Score each row with its group's latest model as of the row's commit time."""
    workspace = Workspace.temporary(spark, folder)
    models.backfill_models(workspace)
    return models.score_rows(workspace)


def retrain_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the RMSE of each group's models trained on the latest and previous versions."""
    return lines.retrain_gain(*read_tables(spark, folder, ASSETS, TRAINING_ROWS))


def retrain_custom_trainer(spark: SparkSession, folder: str) -> DataFrame:
    """Run the example trainer for each planned group, using its template's settings and inputs."""
    return models.train_with(
        Workspace.temporary(spark, folder), GradientDescentTrainer()
    )
