"""Plan, submit and run retraining for all configs."""

from pyspark.sql import DataFrame, SparkSession

from snaptrain.functions.clock import timestamp_literal
from snaptrain.functions.inputs import input_list, array_or_empty
from snaptrain.operators import planning
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.runs import named_runs
from snaptrain.plans import retraining, submission
from snaptrain.queries import NOW, read_tables
from snaptrain.sources.tables import ASSETS, BATCHES, RETRAIN_CONFIGS, RUNS
from snaptrain.sources.workspace import Workspace

_PLAN_TABLES = (RETRAIN_CONFIGS, RUNS, ASSETS)


def retrain_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups to retrain per config, with their parent run, new run name and inputs."""
    return planning.retrain_plan(
        *read_tables(spark, folder, *_PLAN_TABLES), timestamp_literal(NOW)
    )


def name_new_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the display name for each planned group's new run."""
    plan = planning.planned_groups(*read_tables(spark, folder, *_PLAN_TABLES))
    display_name = planning.new_display_name(timestamp_literal(NOW))
    return plan.select(
        "config_id", "group_name", display_name.alias("new_display_name")
    )


def rebind_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebind each template's inputs to the new version and flag those that would switch assets."""
    return planning.rebind_inputs(*read_tables(spark, folder, *_PLAN_TABLES))


def group_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each group would be retrained by zero, one or multiple configs."""
    return planning.group_coverage(*read_tables(spark, folder, *_PLAN_TABLES))


def submit_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Submit the plan and return the new runs and their batches, read back from the history."""
    workspace = Workspace.temporary(spark, folder)
    request = submission.Submission(NOW)
    submission.submit_runs(workspace, request)
    runs, batches = (
        workspace.read_commit(table, request.label()) for table in (RUNS, BATCHES)
    )
    return skew_join(named_runs(runs), batches, ["batch_id"]).select(
        "config_id",
        "group_name",
        "run_id",
        "list_pos",
        "batch_id",
        "display_name",
        "parent_run_id",
        "asset_version",
        array_or_empty(input_list("inputs")).alias("new_inputs"),
        "created_at",
        "experiment",
        "compute_target",
        "run_settings",
        "timeout_s",
        "delay_s",
    )


def resume_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Submit the groups that earlier batches left out, from the templates of their time."""
    new_runs = submission.resume_batches(Workspace.temporary(spark, folder), NOW)
    return new_runs.select(
        "batch_id", "group_name", "config_id", "asset_version", "parent_run_id"
    )


def retry_failed_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resubmit groups that never completed in each config's latest batch, on the same version."""
    return submission.retry_failed_groups(
        Workspace.temporary(spark, folder), NOW
    ).select(
        *submission.RETRIES.columns,
        array_or_empty(input_list("inputs")).alias("new_inputs")
    )


def retrain_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run validation, planning, submission and training, and return each config's outcome."""
    return retraining.retrain_models(
        Workspace.temporary(spark, folder), submission.Submission(NOW)
    )


def refresh_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Register datasets, retrain on the published versions, and return the models and verdicts."""
    return retraining.refresh_cycle(Workspace.temporary(spark, folder), NOW).select(
        "config_id",
        "group_name",
        "asset_version",
        "parent_run_id",
        "n_rows",
        "status",
        "slope",
        "intercept",
        "verdict",
    )
