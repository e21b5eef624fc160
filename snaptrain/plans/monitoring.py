"""Monitoring jobs that read the status event log and write their results to tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, when

from snaptrain.functions.clock import timestamp_literal
from snaptrain.operators.history import model_version_history
from snaptrain.operators.status import COMPLETED, FAILED, has_status
from snaptrain.operators.verdicts import (
    SUCCEEDED,
    WAITING,
    batch_verdict,
    get_polling_state_as_of,
)
from snaptrain.plans.errors import report
from snaptrain.plans.submission import Submission, submit_runs
from snaptrain.sources.scratch import materialize
from snaptrain.sources.tables import BATCHES, RUNS, STATUS_EVENTS, Table
from snaptrain.sources.workspace import Workspace

BATCH_VERDICTS = Table(
    "batch_verdicts",
    "batch_id bigint, n_runs bigint, verdict string, settled_at timestamp, n_failed bigint",
    key=("batch_id",),
)
FAILED_RUNS = Table(
    "failed_runs",
    "run_id string, batch_id bigint, display_name string",
    key=("run_id",),
)
MODEL_VERSIONS = Table(
    "model_versions",
    "run_id string, group_name string, training_ts string, model_version bigint,"
    " valid_from timestamp, valid_to timestamp, is_current boolean, data_refs array<string>",
)


def record_verdicts(
    workspace: Workspace,
    now: datetime | None = None,
    failures: Sequence[str] = (FAILED,),
    strict: bool = False,
    submitted_at: datetime | None = None,
) -> DataFrame:
    """Write verdicts for batches whose polling ended before `now`, or for all if `now` is None.

    If `submitted_at` is set, only batches that started at that time are upserted and other
    verdicts are unchanged. If `strict`, raise `JobError` when a selected batch failed or timed out.
    """
    batches, *runs_and_events = map(workspace.read, (BATCHES, RUNS, STATUS_EVENTS))
    write = workspace.replace if submitted_at is None else workspace.upsert
    if submitted_at is not None:
        batches = batches.filter(col("started_at") == timestamp_literal(submitted_at))
    cutoff = None if now is None else timestamp_literal(now)
    verdicts = write(
        BATCH_VERDICTS, batch_verdict(batches, *runs_and_events, failures, cutoff)
    )
    _report_verdicts(verdicts, strict)
    return verdicts


def submit_and_wait(
    workspace: Workspace,
    submission: Submission,
    as_of: datetime,
    failures: Sequence[str] = (FAILED,),
    strict: bool = False,
) -> DataFrame:
    """Submit the runs if not already submitted, and return the state of their batches at `as_of`.

    Each batch has a `verdict` (possibly 'waiting'), `failed_groups` and `pending_groups`. Results
    for finished batches are upserted into `BATCH_VERDICTS` and `FAILED_RUNS`. Call again later to
    continue polling. If `strict`, raise `JobError` when a batch failed or timed out.
    """
    runs = submit_runs(workspace, submission).select(*FAILED_RUNS.columns, "group_name")
    batches = workspace.read_commit(BATCHES, submission.label())
    batch_states, runs = get_polling_state_as_of(
        batches, runs, workspace.read(STATUS_EVENTS), timestamp_literal(as_of), failures
    )
    runs = materialize(runs)
    has_failed = has_status(*failures)
    verdicts = workspace.upsert(
        BATCH_VERDICTS, batch_states.filter(col("verdict") != WAITING)
    )
    failed_runs = workspace.upsert(
        FAILED_RUNS, runs.filter(has_failed).join(verdicts, "batch_id", "semi")
    )
    report(failed_runs.select("display_name"), "Failed runs")
    _report_verdicts(verdicts, strict)

    group_filters = {
        "failed_groups": has_failed,
        "pending_groups": ~has_status(COMPLETED, *failures),
    }
    groups = runs.groupBy("batch_id").agg(
        *(
            collect_list(when(condition, col("group_name"))).alias(name)
            for name, condition in group_filters.items()
        )
    )
    sorted_groups = {
        name: sort_array(coalesce(name, array())) for name in group_filters
    }
    return batch_states.join(groups, "batch_id", "left").withColumns(sorted_groups)


def _report_verdicts(verdicts: DataFrame, strict: bool) -> None:
    unsuccessful = verdicts.filter(col("verdict") != SUCCEEDED).select(
        "batch_id", "verdict"
    )
    report(unsuccessful, "Batches that failed or timed out", strict)


def record_model_versions(workspace: Workspace) -> DataFrame:
    """Write the model version history for each group."""
    history = model_version_history(workspace.read(RUNS), workspace.read(STATUS_EVENTS))
    return workspace.replace(MODEL_VERSIONS, history)
