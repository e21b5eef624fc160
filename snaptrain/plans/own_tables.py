"""Version external tables of any schema in place and train models on them."""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from snaptrain.functions.clock import as_utc, timestamp_literal
from snaptrain.operators.registration import (
    LIVE_SUFFIX,
    PINNED_SUFFIX,
    build_catalog_entries,
)
from snaptrain.plans.models import LEARNED_MODELS, TrainingResult
from snaptrain.sources.assets import TABLE_DEFINITIONS, is_committed, read_asset
from snaptrain.sources.tables import ASSETS, Table
from snaptrain.sources.workspace import Workspace
from snaptrain.training.common import all_finite
from snaptrain.training.groups import fit_groups, predict_groups
from snaptrain.training.learner import TrainingSpec

ESTIMATOR_MODELS = Table(
    "estimator_models",
    "asset_name string, asset_version string, location string",
    key=ASSETS.key,
)


@dataclass(frozen=True)
class ExternalTable:
    """An append-only table that Spark can read, with each row's commit time in `commit_column`."""

    name: str
    location: str
    commit_column: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def pinned_name(self) -> str:
        return self.name + PINNED_SUFFIX

    @property
    def live_name(self) -> str:
        return self.name + LIVE_SUFFIX


def register_tables(
    workspace: Workspace, tables: Sequence[ExternalTable], now: datetime
) -> str:
    """Register a pinned and a live entry per table and return the version. No data is copied."""
    if not tables or len({table.name for table in tables}) < len(tables):
        raise ValueError("Name at least one table, and each only once.")
    version = f"{as_utc(now):%Y%m%d%H%M%S}"

    def build_request(table: ExternalTable) -> Column:
        options = (lit(text) for option in table.options.items() for text in option)
        return struct(
            lit(table.name).alias("asset_stem"),
            lit([table.pinned_name, table.live_name]).alias("names"),
            lit(table.location).alias("table_uri"),
            lit(table.file_format).alias("file_format"),
            create_map(*options).cast("map<string, string>").alias("options"),
            lit(table.commit_column).alias("commit_column"),
        )

    requests = workspace.spark.tvf.inline(
        array(*map(build_request, tables))
    ).withColumns(
        {
            "asset_version": lit(version),
            "requested_at": timestamp_literal(now),
            "request_id": lit(0),
        }
    )
    workspace.upsert(
        TABLE_DEFINITIONS, requests.withColumn("asset_name", explode("names"))
    )
    workspace.upsert(ASSETS, build_catalog_entries(requests))
    return version


def read_rows_after_snapshot(
    workspace: Workspace, table: ExternalTable, version: str
) -> DataFrame:
    """Read the live rows outside the pinned snapshot, including those with a null commit time."""
    live_df = read_asset(workspace, table.live_name, version)
    is_pinned = is_committed(
        live_df, table.commit_column, datetime.strptime(version, "%Y%m%d%H%M%S")
    )
    return live_df.filter(~is_pinned | isnull(table.commit_column))


def retrain_table(
    workspace: Workspace, table: ExternalTable, spec: TrainingSpec, now: datetime
) -> TrainingResult:
    """Register `table`, train and save a model per group of the pinned version, and score its rows.

    Training uses only rows with a finite label. Rows with a null group are excluded from both
    training and scoring.
    """
    version = register_tables(workspace, [table], now)

    def assign_groups(df: DataFrame, in_snapshot: bool) -> DataFrame:
        group = col(spec.group).cast("string")
        derived_cols = {"model_group": group, "in_snapshot": lit(in_snapshot)}
        return df.filter(group.isNotNull()).withColumns(derived_cols)

    pinned_df = assign_groups(read_asset(workspace, table.pinned_name, version), True)
    fitted_models = fit_groups(pinned_df, ["model_group"], spec, all_finite(spec.label))
    asset_cols = {"asset_name": lit(table.pinned_name), "asset_version": lit(version)}
    models = workspace.upsert(LEARNED_MODELS, fitted_models.withColumns(asset_cols))
    scoring_df = pinned_df.unionByName(
        assign_groups(read_rows_after_snapshot(workspace, table, version), False)
    )
    return TrainingResult(
        models, predict_groups(scoring_df, models, ["model_group"], spec)
    )


def evaluate_models(result: TrainingResult, label_col: str) -> DataFrame:
    """Add `train_rmse` and post-snapshot metrics to the models from `retrain_table`.

    `n_later` and `later_rmse` are the count and RMSE of the rows outside the training snapshot.
    """
    in_snapshot = col("in_snapshot")
    squared_error = F.pow(col(label_col).cast("double") - col("prediction"), 2)
    metrics = (
        result.predictions.filter(all_finite(label_col))
        .groupBy("model_group")
        .agg(
            count_if(~in_snapshot).alias("n_later"),
            sqrt(avg(when(in_snapshot, squared_error))).alias("train_rmse"),
            sqrt(avg(when(~in_snapshot, squared_error))).alias("later_rmse"),
        )
    )
    return result.models.join(metrics, "model_group", "left").fillna(0, "n_later")


def train_estimator(
    workspace: Workspace,
    name: str,
    version: str,
    estimator: Estimator,
    max_partition_rows: int = 500_000,
) -> None:
    """Fit an MLlib estimator or pipeline on all rows of an asset version and save the model.

    MLlib caches each partition at many times its on-disk size and reads it on every iteration, so
    the data is repartitioned first if any partition exceeds `max_partition_rows`.
    """
    training_df = _limit_partition_size(
        read_asset(workspace, name, version), max_partition_rows
    )
    model = Pipeline(stages=[estimator]).fit(training_df)
    location = workspace.path("estimators", uuid.uuid4().hex)
    model.save(location)
    entry = workspace.spark.range(1).select(*map(lit, (name, version, location)))
    workspace.upsert(ESTIMATOR_MODELS, entry.toDF(*ESTIMATOR_MODELS.columns))


def _limit_partition_size(df: DataFrame, max_partition_rows: int) -> DataFrame:
    """Repartition the table scan `df` if any partition exceeds `max_partition_rows`."""
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    n_rows, largest_size = partition_sizes.agg(F.sum("count"), F.max("count")).first()
    if not n_rows or largest_size <= max_partition_rows:
        return df
    n_partitions = max(
        math.ceil(n_rows / max_partition_rows),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # Partition and sort by scan position so that duplicate rows spread across partitions and a
    # seeded estimator sees a deterministic row order, regardless of shuffle fetch order.
    indexed_df = df.withColumn("_place", monotonically_increasing_id())
    return (
        indexed_df.repartition(n_partitions, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )


def load_estimator_model(
    workspace: Workspace, name: str, version: str
) -> PipelineModel:
    """Load the latest model saved by `train_estimator` for an asset version."""
    matches_asset = (col("asset_name") == name) & (col("asset_version") == version)
    entry = workspace.read(ESTIMATOR_MODELS).filter(matches_asset).first()
    if entry is None:
        raise LookupError(
            f"No estimator was trained on asset {name!r} at version {version}."
        )
    return PipelineModel.load(entry.location)
