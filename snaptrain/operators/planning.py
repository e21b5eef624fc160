"""Retrain planning: rebind each group's template run to its config's resolved data version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from snaptrain.functions import inputs
from snaptrain.functions.clock import is_valid_timestamp
from snaptrain.functions.run_names import generate_run_name
from snaptrain.operators.configs import with_version
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.runs import named_runs
from snaptrain.operators.scope import select_group_templates
from snaptrain.operators.status import completion_times

# Columns that are regenerated for a cloned run; all others are inherited from its template.
_NON_INHERITED_COLUMNS = (
    "list_pos",
    "display_name",
    "created_at",
    "parent_run_id",
    "batch_id",
)


def parent_runs(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the template's `parent_run_id` and `training_ts` per `config_id` and `group_name`."""
    return select_group_templates(configs, runs).select(
        "config_id", "group_name", col("run_id").alias("parent_run_id"), "training_ts"
    )


def planned_groups(configs: DataFrame, runs: DataFrame, assets: DataFrame) -> DataFrame:
    """Return `parent_runs` for configs that have a version, with `asset_version` and `watched`."""
    resolved_configs = with_version(configs, assets).filter(isnotnull("asset_version"))
    return skew_join(
        parent_runs(configs, runs),
        resolved_configs.select("config_id", "asset_version", "watched"),
        ["config_id"],
    )


def with_template(plan: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the columns inherited from `parent_run_id`, and its rebound `inputs` as `new_inputs`.

    Full template rows are joined only here, to keep their payload out of template selection.
    """
    templates = runs.drop(*_NON_INHERITED_COLUMNS).withColumnRenamed(
        "run_id", "parent_run_id"
    )
    new_inputs = inputs.rebind(col("inputs"), col("watched"), col("asset_version"))
    return skew_join(plan, templates, ["parent_run_id"]).withColumn(
        "new_inputs", new_inputs
    )


def new_display_name(now: Column) -> Column:
    """Generate the display name for a planned group's run submitted at `now`."""
    return generate_run_name(
        col("group_name"), now, "config_id", "parent_run_id", "asset_version"
    )


def retrain_plan(
    configs: DataFrame, runs: DataFrame, assets: DataFrame, now: Column
) -> DataFrame:
    """Return the groups each config retrains, with their parent run, new name and new inputs."""
    return with_template(planned_groups(configs, runs, assets), runs).select(
        "config_id",
        "group_name",
        "parent_run_id",
        "training_ts",
        "asset_version",
        inputs.array_or_empty(inputs.input_list("new_inputs")).alias("new_inputs"),
        new_display_name(now).alias("new_display_name"),
    )


def rebind_inputs(configs: DataFrame, runs: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the old and new path for each input slot of each template.

    An input is `redirected` if it matched the watched asset only by prefix, meaning the new run
    reads a different asset than its template did.
    """
    old_path = col("old_path")
    asset = col("asset")
    is_same_asset = inputs.path_asset(old_path).eqNullSafe(asset)
    return (
        with_template(planned_groups(configs, runs, assets), runs)
        .select("*", explode("inputs").alias("slot", "old_path"))
        .withColumn("asset", inputs.watched_asset(col("watched"), col("slot")))
        .select(
            "config_id",
            "group_name",
            "slot",
            "old_path",
            inputs.rebind_path(old_path, asset, col("asset_version")).alias("new_path"),
            asset.isNotNull().alias("is_watched"),
            (asset.isNotNull() & ~is_same_asset).alias("redirected"),
        )
    )


def template_audit(configs: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Flag templates that have an invalid timestamp, tie, hide a later run or never completed."""
    templates = select_group_templates(configs, runs)
    return skew_join(templates, completion_times(events), ["run_id"], "left").select(
        "config_id",
        "group_name",
        "run_id",
        (~is_valid_timestamp(col("training_ts"))).alias("bad_timestamp"),
        "tied",
        "hides_later_run",
        isnull("completed_at").alias("never_completed"),
    )


def group_coverage(configs: DataFrame, runs: DataFrame, assets: DataFrame) -> DataFrame:
    """Classify model groups by how many configs would retrain them: none, single or multiple."""
    config_counts = planned_groups(configs, runs, assets).groupBy("group_name").count()
    n_configs = coalesce("count", lit(0))
    coverage = (
        when(n_configs == 0, "none")
        .when(n_configs == 1, "single")
        .otherwise("multiple")
    )
    return (
        named_runs(runs)
        .groupBy("group_name")
        .agg(count("*").alias("n_runs"), F.max("created_at").alias("last_created_at"))
        .join(config_counts, "group_name", "left")
        .withColumns({"n_configs": n_configs, "coverage": coverage})
        .drop("count")
    )
