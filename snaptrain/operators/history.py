"""History reports per model group: model versions, staleness, latency, failures and duplicates.

These reports cover only runs that follow the naming convention with a default group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    isnull,
    map_entries,
    map_values,
    max_by,
    min_by,
    sort_array,
    struct,
)

from snaptrain.functions.clock import seconds_between
from snaptrain.functions.inputs import array_or_empty
from snaptrain.operators.catalog import ENTRY_KEY, versions_behind
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.ordered import OrderedGroups, running_count
from snaptrain.operators.runs import (
    filter_default_group_runs,
    run_inputs,
    template_rank,
    get_input_versions,
)
from snaptrain.operators.status import (
    COMPLETED,
    FAILED,
    completion_times,
    effective_status_event,
    has_status,
)


def _completed_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    return filter_default_group_runs(runs).join(completion_times(events), "run_id")


def stale_models(runs: DataFrame, events: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the inputs of each group's latest completed run that now have newer versions."""
    latest_runs = (
        _completed_runs(runs, events)
        .groupBy("group_name")
        .agg(min_by(struct("run_id", "inputs"), template_rank()).alias("run"))
        .select("group_name", "run.*")
    )
    superseded = versions_behind(assets).filter(col("versions_behind") > 0)
    return skew_join(
        run_inputs(latest_runs, "group_name", "run_id"), superseded, ENTRY_KEY
    ).select(
        "group_name",
        "slot",
        "run_id",
        "asset_name",
        col("asset_version").alias("used_version"),
        "latest_version",
        "versions_behind",
    )


def model_version_history(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each group's completed runs a model version and a validity interval (SCD Type 2)."""
    paths = sort_array(array_distinct(array_compact(map_values("inputs"))))
    models = _completed_runs(runs, events).select(
        "run_id",
        "group_name",
        "training_ts",
        col("completed_at").alias("valid_from"),
        array_or_empty(paths).alias("data_refs"),
    )
    return (
        OrderedGroups.of_result(models, ["group_name"], ["valid_from", "run_id"])
        .running(model_version=running_count())
        .following(valid_to=col("valid_from"))
        .rows.select(
            "run_id",
            "group_name",
            "training_ts",
            "model_version",
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
            "data_refs",
        )
    )


def retrain_latency(assets: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute seconds from each version's registration until its first and last group retrained."""
    group_runs = filter_default_group_runs(runs).join(
        completion_times(events), "run_id", "left"
    )
    return (
        get_input_versions(group_runs, "group_name", "completed_at")
        .groupBy(*ENTRY_KEY, "group_name")
        .agg(F.min("completed_at").alias("ready_at"))
        .groupBy(ENTRY_KEY)
        .agg(
            count("*").alias("n_groups"),
            count("ready_at").alias("n_ready"),
            F.min("ready_at").alias("first"),
            F.max("ready_at").alias("last"),
        )
        .join(assets, ENTRY_KEY)
        .select(
            *ENTRY_KEY,
            "n_groups",
            "n_ready",
            seconds_between("registered_at", "first").alias("first_ready_s"),
            seconds_between("registered_at", "last").alias("last_ready_s"),
        )
    )


def group_failure_streaks(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each group's longest and current failure streak over completed and failed runs."""
    statuses = events.groupBy("run_id").agg(
        effective_status_event()["status"].alias("status")
    )
    finished_runs = (
        filter_default_group_runs(runs)
        .join(statuses.filter(has_status(COMPLETED, FAILED)), "run_id")
        .select("group_name", "created_at", "run_id", "status")
    )
    # Gaps and islands: consecutive failures share the same running count of completions.
    return (
        OrderedGroups.of_result(finished_runs, ["group_name"], ["created_at", "run_id"])
        .running(completions=running_count(has_status(COMPLETED)))
        .rows.groupBy("group_name", "completions")
        .agg(count_if(has_status(FAILED)).alias("streak"))
        .groupBy("group_name")
        .agg(
            F.max("completions").alias("n_completed"),
            F.sum("streak").alias("n_failed"),
            F.max("streak").alias("longest_streak"),
            max_by("streak", "completions").alias("current_streak"),
        )
    )


def duplicate_submissions(runs: DataFrame) -> DataFrame:
    """Return submitted runs that duplicate an earlier one with the same group and inputs."""
    dedup_key = ["group_name", "entries"]
    submitted = filter_default_group_runs(
        runs.dropna(subset=["batch_id", "inputs"])
    ).withColumn("entries", sort_array(map_entries("inputs")))
    original_run_id = F.min(struct("created_at", "list_pos", "run_id"))["run_id"]
    duplicate_groups = (
        submitted.groupBy(dedup_key)
        .agg(original_run_id.alias("original_run_id"), count("*").alias("n_alike"))
        .filter(col("n_alike") > 1)
    )
    return (
        skew_join(submitted, duplicate_groups, dedup_key)
        .filter(col("run_id") != col("original_run_id"))
        .select("run_id", "group_name", "batch_id", "original_run_id", "n_alike")
    )
