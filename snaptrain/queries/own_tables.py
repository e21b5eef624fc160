"""Versioning and model training for external tables stored outside the workspace."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snaptrain.operators.profiling import profile_columns
from snaptrain.operators.registration import LIVE, PINNED
from snaptrain.plans import own_tables
from snaptrain.plans.own_tables import ExternalTable
from snaptrain.plans.steps import run_concurrently
from snaptrain.queries import POOLED_TRAINING_TIME
from snaptrain.sources.assets import read_asset
from snaptrain.sources.workspace import Workspace
from snaptrain.training.common import FEATURES
from snaptrain.training.learner import LearnerPipeline, TrainingSpec
from snaptrain.training.preparation import OneHot, Standardize
from snaptrain.training.ridge import Ridge

COMMIT_COLUMNS = {"orders": "o_orderdate", "lineitem": "l_shipdate", "events": "ts"}
REGISTRATION_TIMES = (
    datetime(1998, 1, 5, tzinfo=UTC),
    datetime(2024, 1, 15, 8, tzinfo=UTC),
)
PRICE_TRAINING_TIME = datetime(2000, 1, 3, tzinfo=UTC)


def _lake_table(folder: str, name: str, commit_column: str) -> ExternalTable:
    return ExternalTable(f"lake-{name}", f"{folder}/{name}.parquet", commit_column)


def open_registered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register three tables twice, read each entry by name and version, and profile its columns."""
    workspace = Workspace.temporary(spark, folder)
    tables = [_lake_table(folder, *table_spec) for table_spec in COMMIT_COLUMNS.items()]
    versions = [
        own_tables.register_tables(workspace, tables, now) for now in REGISTRATION_TIMES
    ]

    def profile_asset(name: str, kind: str, version: str) -> DataFrame:
        metadata = {
            "asset_name": lit(name),
            "asset_version": lit(version),
            "kind": lit(kind),
        }
        return profile_columns(read_asset(workspace, name, version)).withColumns(
            metadata
        )

    assets = [
        asset
        for t in tables
        for asset in ((t.pinned_name, PINNED), (t.live_name, LIVE))
    ]
    steps = (
        partial(profile_asset, *asset, version)
        for asset in assets
        for version in versions
    )
    key_columns = ["asset_name", "asset_version", "column_name"]
    profiles = reduce(DataFrame.union, run_concurrently(spark, *steps))
    return profiles.select(
        *key_columns, "kind", "position", "n_rows", "n_nulls", "n_distinct"
    )


def retrain_own_table(spark: SparkSession, folder: str) -> DataFrame:
    """Train a price model per supplier on line items shipped up to `PRICE_TRAINING_TIME`."""
    numeric_columns = ("l_quantity", "l_discount", "l_tax")
    categorical_column = "l_returnflag"
    learner = LearnerPipeline(
        Standardize(numeric_columns), OneHot(categorical_column), Ridge()
    )
    spec = TrainingSpec(
        learner,
        (*numeric_columns, categorical_column),
        label="l_extendedprice",
        group="l_suppkey",
    )
    table = _lake_table(folder, "lineitem", COMMIT_COLUMNS["lineitem"])
    workspace = Workspace.temporary(spark, folder)
    training_result = own_tables.retrain_table(
        workspace, table, spec, PRICE_TRAINING_TIME
    )
    return own_tables.evaluate_models(training_result, spec.label).select(
        col("model_group").cast("bigint").alias(spec.group),
        "asset_version",
        "status",
        "n_rows",
        "n_later",
        "train_rmse",
        "later_rmse",
    )


def retrain_estimator(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an MLlib pipeline on a pinned snapshot of all training rows, then score later rows."""
    workspace = Workspace.temporary(spark, folder)
    table = _lake_table(folder, "training_rows", "committed_at")
    version = own_tables.register_tables(workspace, [table], POOLED_TRAINING_TIME)
    is_finite = " AND ".join(
        f"abs({name}) < double('inf')" for name in (*FEATURES, "y")
    )
    stages = [
        SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE {is_finite}"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestRegressor(labelCol="y", numTrees=10, seed=0),
    ]
    own_tables.train_estimator(
        workspace, table.pinned_name, version, Pipeline(stages=stages)
    )
    model = own_tables.load_estimator_model(workspace, table.pinned_name, version)
    predictions = model.transform(
        own_tables.read_rows_after_snapshot(workspace, table, version)
    )
    return predictions.select(
        "row_id", lit(version).alias("asset_version"), "y", "prediction"
    )
