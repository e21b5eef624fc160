"""Create runs and batches by cloning templates, and find the groups to resubmit."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    left,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from snaptrain.functions import run_names
from snaptrain.operators.keyed import (
    latest_by,
    product_join,
    skew_join,
    with_surrogate_key,
)
from snaptrain.operators.ordered import interleave, running_min
from snaptrain.operators.planning import new_display_name, parent_runs, with_template
from snaptrain.operators.runs import named_runs, template_rank
from snaptrain.operators.scope import filter_in_scope
from snaptrain.operators.scope_index import PROFILE_COLUMNS, ScopeIndex, with_profile
from snaptrain.operators.status import completion_times, batch_start_offset
from snaptrain.sources.scratch import materialize


def get_max_ids(*tables: DataFrame) -> Column:
    """Return the max `batch_id` and `list_pos` in `tables`, at least 0, as a scalar subquery."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    max_ids = (
        greatest(F.max(name), lit(0)).alias(name) for name in ("batch_id", "list_pos")
    )
    return unioned.select(struct(*max_ids)).scalar()


def _run_id(origin: str, group: Column) -> Column:
    """Build a run ID that is stable across retries and unique, as a batch has one run per group."""
    return concat_ws("-", lit(origin), "batch_id", left(sha2(group, 256), lit(32)))


def has_origin(origin: str) -> Column:
    """Check whether a run was created by `clone_templates` with this `origin`."""
    expected_id = _run_id(origin, run_names.group_name("display_name"))
    return col("run_id").startswith(f"{origin}-") & (col("run_id") == expected_id)


def with_batch_ids(requests: DataFrame, above: Column | int) -> DataFrame:
    """Assign each row a unique `batch_id`. Expects one row per `config_id` and `asset_version`."""
    return with_surrogate_key(
        requests, "batch_id", ["config_id", "asset_version"], above
    )


def clone_templates(
    plan: DataFrame, runs: DataFrame, now: Column, origin: str, above: Column | int
) -> DataFrame:
    """Add the columns of a new run to each planned group, which must already have a `batch_id`.

    The run has the template's payload, rebound inputs, an ID prefixed with `origin`, a new
    display name, and a `list_pos` greater than `above`.
    """
    plan_with_positions = with_surrogate_key(
        plan, "list_pos", ["batch_id", "group_name"], above
    )
    run_columns = {
        "run_id": _run_id(origin, col("group_name")),
        "display_name": new_display_name(now),
        "inputs": col("new_inputs"),
        "created_at": now,
    }
    return (
        with_template(plan_with_positions, runs)
        .withColumns(run_columns)
        .drop("new_inputs")
    )


def missing_groups(
    batches: DataFrame, configs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return a plan for the groups that were in scope when a batch started but have no run in it.

    `parent_run_id` is the template as of the batch start. It is looked up per profile to avoid
    replicating the run history for each batch or config.
    """
    profile_hash = unhex(sha2(to_json(struct(*PROFILE_COLUMNS)), 224)).alias("profile")
    profiles = materialize(
        with_profile(configs, named_runs(runs)).select(
            *PROFILE_COLUMNS,
            profile_hash,
            "batch_id",
            "created_at",
            template_rank().alias("rank"),
        )
    )
    matches = ScopeIndex(configs, profiles).match(
        profiles.select("profile", *PROFILE_COLUMNS).distinct()
    )
    in_scope_profiles = materialize(matches.drop("slots", "stems"))
    batch_starts = batches.filter(isnotnull("asset_version")).select(
        "batch_id", "config_id", "asset_version", col("started_at").alias("at")
    )
    submitted_profiles = profiles.select(
        "batch_id", "profile", lit(True).alias("submitted")
    ).distinct()
    batch_profiles = product_join(in_scope_profiles, batch_starts, ["config_id"]).join(
        submitted_profiles, ["batch_id", "profile"], "left"
    )
    template_candidates = profiles.groupBy(
        "profile", col("created_at").alias("at")
    ).agg(F.min("rank").alias("candidate"))
    unsubmitted_groups = (
        interleave(template_candidates, batch_profiles, ["profile"])
        .running(template=running_min("candidate"))
        .rows.filter("is_lookup")
        .groupBy("batch_id", "group_name", "config_id", "asset_version")
        .agg(
            F.min("template")["run_id"].alias("parent_run_id"),
            count("submitted").alias("n"),
        )
        .filter(isnotnull("parent_run_id") & (col("n") == 0))
        .drop("n")
    )
    return skew_join(
        unsubmitted_groups, configs.select("config_id", "watched"), ["config_id"]
    )


def unfinished_groups(
    configs: DataFrame,
    batches: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    now: Column,
) -> DataFrame:
    """Return groups with no completed run in a config's latest batch, if it is past its deadline.

    Each row has `failed_batch_id`, its `asset_version`, and the current template (`parent_run_id`).
    """
    latest_batches = latest_by(batches, ["config_id"], ["started_at", "batch_id"])
    overdue_batches = latest_batches.filter(
        isnotnull("asset_version") & (batch_start_offset(col("timeout_s")) < now)
    )
    scopes = configs.select("config_id", "watched", "model_groups")
    overdue_configs = materialize(scopes.join(overdue_batches, "config_id"))
    batch_runs = materialize(
        skew_join(runs, overdue_configs, ["batch_id"]).select(
            "config_id", "run_id", "display_name", "inputs"
        )
    )
    retry_groups = (
        filter_in_scope(overdue_configs, batch_runs.drop("config_id"))
        .join(batch_runs, ["run_id", "config_id"], "semi")
        .join(completion_times(events), "run_id", "left")
        .groupBy("config_id", "group_name")
        .agg(count("completed_at").alias("n_completed"))
        .filter("n_completed = 0")
        .join(parent_runs(overdue_configs, runs), ["config_id", "group_name"])
    )
    return skew_join(retry_groups, overdue_configs, ["config_id"]).selectExpr(
        "config_id",
        "group_name",
        "batch_id AS failed_batch_id",
        "asset_version",
        "parent_run_id",
    )
