"""Submit retraining runs idempotently, so retrying after a failure never creates duplicates.

New runs and their batch metadata are first written to `submissions`. That single commit persists
the plan and its IDs. The rows are then copied to the run history and batches tables under the same
commit label, so a restart performs only the missing writes.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from snaptrain.functions import run_names
from snaptrain.functions.clock import as_utc, timestamp_literal
from snaptrain.operators import scope
from snaptrain.operators.configs import validate_configs, with_version
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.planning import parent_runs
from snaptrain.operators.runs import filter_allow_listed_runs
from snaptrain.operators.submission import (
    clone_templates,
    get_max_ids,
    has_origin,
    missing_groups,
    unfinished_groups,
    with_batch_ids,
)
from snaptrain.plans.errors import report
from snaptrain.plans.steps import run_concurrently
from snaptrain.sources.scratch import materialize
from snaptrain.sources.tables import (
    ASSETS,
    BATCHES,
    RETRAIN_CONFIGS,
    RUNS,
    STATUS_EVENTS,
    Table,
)
from snaptrain.sources.workspace import Workspace

REJECTED_CONFIGS = Table("rejected_configs", f"{RETRAIN_CONFIGS.ddl}, problem string")
EMPTY_SCOPES = Table("empty_scopes", "config_id bigint, error string")
CONFIG_ERRORS = Table(
    "config_errors", "config_id bigint, error string, submitted_at timestamp"
)
SUBMISSIONS = Table(
    "submissions",
    f"{RUNS.ddl}, config_id bigint, group_name string, asset_version string,"
    " watched array<struct<slot: string, asset: string>>, timeout_s int, delay_s int",
)
RETRIES = Table(
    "retries",
    "config_id bigint, group_name string, failed_batch_id bigint, asset_version string,"
    " parent_run_id string",
)

# Error codes for configs that submit no runs.
INVALID_CONFIG = "invalid_config"
NO_SCOPE = "no_scope"
NO_VERSION = "no_version"

_SUBMITTED = "run"
_RESUMED = "resumed"
_RETRIED = "retried"


@dataclass(frozen=True)
class Submission:
    """A request to submit all configs. Rerunning with the same fields (to the second) resumes it.

    `version` overrides each config's data version. `groups` is an allow-list that narrows each
    config's group list, or replaces the default group rule if the config has no list.
    """

    now: datetime
    version: str | None = None
    groups: str | None = None

    def label(self, job: str = "submit") -> str:
        options_hash = hashlib.sha256(
            repr((self.version, self.groups)).encode()
        ).hexdigest()[:12]
        return f"{job}-{as_utc(self.now):%Y%m%d%H%M%S}-{options_hash}"


def check_configs(workspace: Workspace, label: str | None = None) -> DataFrame:
    """Validate the configs, quarantine the invalid ones, and return all configs."""
    configs = materialize(validate_configs(workspace.read(RETRAIN_CONFIGS)))
    workspace.replace(REJECTED_CONFIGS, configs.filter(~col("is_valid")), label)
    return configs


def check_scopes(workspace: Workspace, strict: bool = False) -> DataFrame:
    """Return scope counts for each config and report empty scopes as errors."""
    counts = materialize(
        scope.scope_counts(workspace.read(RETRAIN_CONFIGS), workspace.read(RUNS))
    )
    errors = counts.filter("is_empty").withColumn("error", lit(NO_SCOPE))
    report(
        workspace.replace(EMPTY_SCOPES, errors),
        "Configs with nothing to retrain",
        strict,
    )
    return counts


def submit_runs(workspace: Workspace, submission: Submission) -> DataFrame:
    """Clone each group's template run for every valid config and return the `SUBMISSIONS` rows."""
    label = submission.label()
    configs, runs = check_configs(workspace, label), workspace.read(RUNS)
    if submission.version is not None:
        configs = configs.withColumn("data_version", lit(submission.version))
    if submission.groups is not None:
        configs = configs.fillna({"model_groups": submission.groups})
        runs = filter_allow_listed_runs(runs, submission.groups)
    return submit_configs(
        workspace,
        lambda: with_version(configs, workspace.read(ASSETS)),
        lambda: parent_runs(configs.filter("is_valid"), runs),
        submission.now,
        label,
    )


def submit_configs(
    workspace: Workspace,
    resolve_versions: Callable[[], DataFrame],
    resolve_parents: Callable[[], DataFrame],
    now: datetime,
    label: str,
) -> DataFrame:
    """Submit the validated configs that `resolve_versions` returns with their `asset_version`.

    `resolve_parents` returns their `parent_runs`. Both callables run concurrently and are skipped
    once the plan and its errors are committed. Configs that cannot submit any runs are written to
    `CONFIG_ERRORS` and do not block the others.
    """
    submitted_runs = workspace.read_commit(SUBMISSIONS, label)
    errors = workspace.read_commit(CONFIG_ERRORS, label)
    if submitted_runs is None or errors is None:
        configs, parents = run_concurrently(
            workspace.spark,
            lambda: materialize(resolve_versions()),
            lambda: materialize(resolve_parents()),
        )
        new_errors = _find_config_errors(configs, parents).withColumn(
            "submitted_at", timestamp_literal(now)
        )
        eligible_configs = configs.filter(col("is_valid") & isnotnull("asset_version"))
        errors, submitted_runs = run_concurrently(
            workspace.spark,
            lambda: workspace.append(CONFIG_ERRORS, new_errors, label),
            lambda: record_submission(
                workspace, eligible_configs, parents, now, _SUBMITTED, label
            ),
        )
    run_concurrently(
        workspace.spark,
        lambda: record_runs_and_batches(workspace, submitted_runs, label),
        lambda: report(errors.drop("submitted_at"), "Configs that submitted nothing"),
    )
    return submitted_runs


def _find_config_errors(configs: DataFrame, parents: DataFrame) -> DataFrame:
    error_code = (
        when(~col("is_valid"), INVALID_CONFIG)
        .when(isnull("count"), NO_SCOPE)
        .when(isnull("asset_version"), NO_VERSION)
    )
    configs_with_counts = configs.join(
        parents.groupBy("config_id").count(), "config_id", "left"
    )
    return configs_with_counts.select("config_id", error_code.alias("error")).dropna()


def record_submission(
    workspace: Workspace,
    configs: DataFrame,
    parents: DataFrame,
    now: datetime,
    origin: str,
    label: str,
    templates: DataFrame | None = None,
) -> DataFrame:
    """Append one batch per config and `asset_version` to `SUBMISSIONS`, with one run per parent.

    Parent runs are looked up in `templates` if provided, otherwise in the run history.
    """
    runs = workspace.read(RUNS)
    max_ids = get_max_ids(runs, workspace.read(BATCHES), workspace.read(SUBMISSIONS))
    batches = with_batch_ids(
        configs.select("config_id", "asset_version", "watched", "timeout_s", "delay_s"),
        above=max_ids["batch_id"],
    )
    plan = skew_join(parents, batches, ["config_id"])
    templates = runs if templates is None else templates
    new_runs = clone_templates(
        plan, templates, timestamp_literal(now), origin, max_ids["list_pos"]
    )
    return workspace.append(SUBMISSIONS, new_runs, label)


def record_runs_and_batches(
    workspace: Workspace, submitted_runs: DataFrame, label: str
) -> None:
    """Append a submission to the history, runs first because an empty batch counts as succeeded."""
    workspace.append(RUNS, submitted_runs, label)
    batches = submitted_runs.withColumnRenamed("created_at", "started_at").select(
        BATCHES.columns
    )
    workspace.append(BATCHES, batches.distinct(), label)


def resume_batches(workspace: Workspace, now: datetime) -> DataFrame:
    """Submit, under its batch, each group that an earlier batch left out; return those runs."""
    history = workspace.read(RUNS)
    batches = workspace.read(BATCHES)
    group_name = run_names.group_name("display_name").alias("group_name")
    runs = history.filter(~has_origin(_RESUMED))
    resumed_runs = history.filter(has_origin(_RESUMED))
    groups_to_resume = missing_groups(
        batches, workspace.read(RETRAIN_CONFIGS), runs
    ).join(
        resumed_runs.select("batch_id", group_name), ["batch_id", "group_name"], "anti"
    )
    max_list_pos = get_max_ids(history, workspace.read(SUBMISSIONS))["list_pos"]
    new_runs = workspace.append(
        RUNS,
        clone_templates(
            groups_to_resume, runs, timestamp_literal(now), _RESUMED, max_list_pos
        ),
    )
    batch_versions = batches.select("batch_id", "config_id", "asset_version")
    return skew_join(new_runs.select("*", group_name), batch_versions, ["batch_id"])


def retry_failed_groups(workspace: Workspace, now: datetime) -> DataFrame:
    """Resubmit groups that never completed in each config's latest batch, on the same version.

    Returns their `SUBMISSIONS` rows with `failed_batch_id`. Retry runs are never retried or used
    as templates. Rerunning the job with the same `now` resumes it.
    """
    label = Submission(now).label("retry")
    configs = check_configs(workspace, label).filter("is_valid")
    retries = workspace.read_commit(RETRIES, label)
    if retries is None:
        retry_batch_ids = (
            workspace.read(SUBMISSIONS)
            .filter(has_origin(_RETRIED))
            .select("batch_id")
            .distinct()
        )
        batches = workspace.read(BATCHES).join(retry_batch_ids, "batch_id", "anti")
        runs_and_events = workspace.read(RUNS).filter(
            ~has_origin(_RETRIED)
        ), workspace.read(STATUS_EVENTS)
        groups_to_retry = unfinished_groups(
            configs, batches, *runs_and_events, timestamp_literal(now)
        )
        retries = workspace.append(RETRIES, groups_to_retry, label)
    retry_configs = configs.join(
        retries.select("config_id", "asset_version").distinct(), "config_id"
    )
    parents = retries.select("config_id", "group_name", "parent_run_id")
    submitted_runs = record_submission(
        workspace, retry_configs, parents, now, _RETRIED, label
    )
    record_runs_and_batches(workspace, submitted_runs, label)
    join_keys = ["config_id", "group_name"]
    return submitted_runs.join(retries.select(*join_keys, "failed_batch_id"), join_keys)
