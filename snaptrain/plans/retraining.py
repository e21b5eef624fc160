"""The end-to-end retraining job, and the weekly workflow that registers data and then retrains."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    when,
)

from snaptrain.operators.configs import with_version
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.planning import parent_runs
from snaptrain.operators.status import FAILED, has_status
from snaptrain.operators.verdicts import VERDICT_FAILED, SUCCEEDED
from snaptrain.plans.errors import report
from snaptrain.plans.registration import published_entries, register_datasets
from snaptrain.plans.steps import run_concurrently
from snaptrain.plans.submission import (
    CONFIG_ERRORS,
    Submission,
    check_configs,
    submit_configs,
    submit_runs,
)
from snaptrain.sources.tables import (
    ASSETS,
    RECORD_CHANGES,
    RUNS,
    STATUS_EVENTS,
    TRAINING_ROWS,
    Table,
)
from snaptrain.sources.workspace import Workspace
from snaptrain.training.custom import train_custom
from snaptrain.training.lines import train_planned
from snaptrain.training.trainer import Trainer

# Linear regression populates `n_rows`, `slope` and `intercept`; a `Trainer` populates `model`.
RUN_MODELS = Table(
    "run_models",
    "run_id string, display_name string, created_at timestamp, config_id bigint, group_name string,"
    " asset_version string, parent_run_id string, n_rows bigint, status string, slope double,"
    " intercept double, model string, error string",
)
RETRAIN_OUTCOMES = Table(
    "retrain_outcomes",
    "config_id bigint, outcome string, asset_version string, n_runs bigint, n_failed bigint,"
    " failed_groups array<string>, submitted_at timestamp",
)


def retrain_models(
    workspace: Workspace,
    submission: Submission,
    trainer: Trainer | None = None,
    strict: bool = False,
) -> DataFrame:
    """Submit and train every config's groups, returning one `RETRAIN_OUTCOMES` row per config.

    Uses least-squares linear regression when no `trainer` is given. If `strict`, raise `JobError`
    at the end of the job unless every config succeeded.
    """
    label = submission.label()
    models = _train_and_save_models(
        workspace, submit_runs(workspace, submission), trainer, label
    )
    return _record_outcomes(workspace, models, label, strict)


def refresh_cycle(
    workspace: Workspace,
    now: datetime,
    trainer: Trainer | None = None,
    strict: bool = False,
) -> DataFrame:
    """Register pending requests, then retrain configs with a new version for all their assets.

    Each config is retrained on the highest such version, ignoring its `data_version`. Returns the
    new `RUN_MODELS` rows with their config's `verdict`. Rerun with the same `now` to resume.
    """
    label = Submission(now).label("refresh")
    valid_configs = check_configs(workspace, label).filter("is_valid")

    def register_and_resolve_versions() -> DataFrame:
        published = published_entries(register_datasets(workspace, label))
        unpinned = valid_configs.withColumn("data_version", lit(None).cast("string"))
        return with_version(unpinned, published).filter(isnotnull("asset_version"))

    def find_parent_runs() -> DataFrame:
        return parent_runs(valid_configs, workspace.read(RUNS))

    submitted_runs = submit_configs(
        workspace, register_and_resolve_versions, find_parent_runs, now, label
    )
    models = _train_and_save_models(workspace, submitted_runs, trainer, label)
    outcomes = _record_outcomes(workspace, models, label, strict)
    return skew_join(
        models, outcomes.selectExpr("config_id", "outcome AS verdict"), ["config_id"]
    )


def _fit_models(
    workspace: Workspace, submitted_runs: DataFrame, trainer: Trainer | None
) -> DataFrame:
    key_cols = [name for name in RUN_MODELS.columns if name in submitted_runs.columns]
    data = workspace.read(ASSETS), workspace.read(TRAINING_ROWS)
    if trainer is None:
        return train_planned(submitted_runs.select(*key_cols, "watched"), *data)
    return train_custom(
        submitted_runs, key_cols, *data, workspace.read(RECORD_CHANGES), trainer
    )


def _train_and_save_models(
    workspace: Workspace, submitted_runs: DataFrame, trainer: Trainer | None, label: str
) -> DataFrame:
    models = workspace.read_commit(RUN_MODELS, label)
    if models is None:
        models = workspace.append(
            RUN_MODELS, _fit_models(workspace, submitted_runs, trainer), label
        )
    return models


def _record_outcomes(
    workspace: Workspace, models: DataFrame, label: str, strict: bool
) -> DataFrame:
    """Append each run's final status and each config's outcome. `models` must already be saved."""
    ended_at = col("created_at")
    events = models.withColumns(
        {"seq": lit(0), "event_ts": ended_at, "received_at": ended_at}
    )
    failed_runs = models.filter(has_status(FAILED)).select("display_name", "error")
    outcomes, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.append(
            RETRAIN_OUTCOMES, _compute_outcomes(workspace, models, label), label
        ),
        lambda: workspace.append(STATUS_EVENTS, events, label),
        lambda: report(failed_runs, "Failed runs"),
    )
    if strict:
        unsuccessful = outcomes.filter(col("outcome") != SUCCEEDED)
        report(
            unsuccessful.select("config_id", "outcome"),
            "Configs that did not succeed",
            strict,
        )
    return outcomes.drop("submitted_at")


def _compute_outcomes(workspace: Workspace, models: DataFrame, label: str) -> DataFrame:
    has_failed = has_status(FAILED)
    submitted_at = col("created_at").alias("submitted_at")
    training_outcomes = models.groupBy("config_id", "asset_version", submitted_at).agg(
        when(bool_or(has_failed), VERDICT_FAILED).otherwise(SUCCEEDED).alias("outcome"),
        count("*").alias("n_runs"),
        count_if(has_failed).alias("n_failed"),
        sort_array(collect_list(when(has_failed, col("group_name")))).alias(
            "failed_groups"
        ),
    )
    config_errors = workspace.read_commit(CONFIG_ERRORS, label).select(
        "config_id",
        "submitted_at",
        col("error").alias("outcome"),
        lit(0).alias("n_runs"),
        lit(0).alias("n_failed"),
        array().alias("failed_groups"),
    )
    return training_outcomes.unionByName(config_errors, allowMissingColumns=True)
