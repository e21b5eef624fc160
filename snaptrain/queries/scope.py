"""Queries for config validation, run history and the retraining scope of each config."""

from pyspark.sql import DataFrame, SparkSession

from snaptrain.functions.inputs import input_list
from snaptrain.functions.run_names import is_default_group
from snaptrain.operators import configs, planning, scope
from snaptrain.operators.runs import filter_default_group_runs, named_runs
from snaptrain.plans.exchange import load_listing
from snaptrain.plans.submission import check_configs, check_scopes
from snaptrain.queries import read_tables
from snaptrain.sources.listings import write_listing
from snaptrain.sources.tables import ASSETS, RETRAIN_CONFIGS, RUNS, STATUS_EVENTS
from snaptrain.sources.workspace import Workspace


def validate_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each config, cast its timeout and delay, and quarantine invalid configs."""
    validated_df = check_configs(Workspace.temporary(spark, folder))
    return validated_df.select(
        "config_id", "timeout_s", "delay_s", "n_watched", "problem", "is_valid"
    )


def resolve_config_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each config's data version, defaulting to the latest one common to its assets."""
    return configs.resolve_config_versions(
        *read_tables(spark, folder, RETRAIN_CONFIGS, ASSETS)
    )


def refresh_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets of watched assets that must be registered under the same version."""
    return configs.refresh_sets(*read_tables(spark, folder, RETRAIN_CONFIGS, ASSETS))


def scan_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the run history through JSON Lines and return it with inputs as a list."""
    workspace = Workspace.temporary(spark, folder)
    listing_path = workspace.path("listing")
    write_listing(workspace.read(RUNS), listing_path)
    runs_df = load_listing(workspace, listing_path)
    return runs_df.withColumn("inputs", input_list("inputs")).withColumnRenamed(
        "inputs", "input_list"
    )


def parse_run_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the group and timestamp from valid run names; flag groups that need no allow-list."""
    runs_df = named_runs(*read_tables(spark, folder, RUNS))
    is_default = is_default_group("group_name").alias("is_default_group")
    return runs_df.select("run_id", "group_name", "training_ts", is_default)


def filter_run_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs that follow the default naming convention, with their group and timestamp."""
    runs_df = filter_default_group_runs(*read_tables(spark, folder, RUNS))
    return runs_df.select("run_id", "display_name", "group_name", "training_ts")


def filter_model_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs in allowed groups for each config that has an allow-list."""
    return scope.filter_model_groups(*read_tables(spark, folder, RETRAIN_CONFIGS, RUNS))


def filter_asset_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that consume each watched (slot, asset) pair."""
    return scope.filter_asset_consumers(
        *read_tables(spark, folder, RETRAIN_CONFIGS, RUNS)
    )


def filter_all_assets(spark: SparkSession, folder: str) -> DataFrame:
    """For each config, return the runs that consume all of its watched assets."""
    return scope.filter_all_assets(*read_tables(spark, folder, RETRAIN_CONFIGS, RUNS))


def filter_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    """For each config, return validly named runs in allowed groups that consume all its assets."""
    return scope.filter_in_scope(*read_tables(spark, folder, RETRAIN_CONFIGS, RUNS))


def scope_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count listed and in-scope runs per config, reporting empty scopes as errors."""
    return check_scopes(Workspace.temporary(spark, folder))


def latest_run_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest in-scope run per config and group, used as the retraining template."""
    templates_df = scope.select_group_templates(
        *read_tables(spark, folder, RETRAIN_CONFIGS, RUNS)
    )
    return templates_df.drop("tied", "hides_later_run")


def template_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag template runs that should be reviewed before they are cloned."""
    tables = read_tables(spark, folder, RETRAIN_CONFIGS, RUNS, STATUS_EVENTS)
    return planning.template_audit(*tables)
