"""Run one job on a workspace, as a scheduler's task would."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from snaptrain.operators.status import FAILED
from snaptrain.plans import (
    exchange,
    models,
    monitoring,
    registration,
    retraining,
    submission,
)
from snaptrain.plans.errors import JobError, logger
from snaptrain.plans.own_tables import ExternalTable, register_tables, retrain_table
from snaptrain.plans.reports import REPORTS, write_report
from snaptrain.plans.submission import Submission
from snaptrain.session import build_session
from snaptrain.sources.workspace import Workspace
from snaptrain.streaming import catalog, data, status
from snaptrain.streaming.runner import Pace
from snaptrain.training.learner import TrainingSpec
from snaptrain.training.trainer import Trainer


def _load_trainer(name: str) -> Trainer:
    try:
        return pkgutil.resolve_name(name)()
    except (ImportError, AttributeError, TypeError) as error:
        raise argparse.ArgumentTypeError(f"cannot create {name}: {error}") from error


def _load_recipe(name: str) -> TrainingSpec:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot find {name}: {error}") from error


_OPTIONS = {
    "now": {
        "type": datetime.fromisoformat,
        "help": "the job's time in UTC, by default the present; repeat it to resume a stopped job",
    },
    "version": {"help": "data version to retrain on, in place of each config's own"},
    "groups": {
        "help": "comma-separated model groups or patterns; only these are retrained"
    },
    "trainer": {
        "type": _load_trainer,
        "help": "a Trainer as module:Class; by default lines are fitted",
    },
    "strict": {
        "action": "store_true",
        "help": "exit with 1 unless everything succeeded",
    },
    "failures": {
        "nargs": "+",
        "default": [FAILED],
        "help": "statuses that count as failed",
    },
    "name": {"choices": sorted(REPORTS), "required": True},
    "interval": {
        "help": "such as '1 minute'; without it the stream ends once it has caught up"
    },
    "files_per_batch": {"type": int, "help": "the most files in a micro-batch"},
    "lateness": {
        "type": int,
        "default": 0,
        "help": "seconds to hold a verdict for late events",
    },
    "complete": {
        "action": "store_true",
        "help": "no event will follow, so every wait is over",
    },
    "at": {
        "type": datetime.fromisoformat,
        "help": "the time of the last poll, by default now",
    },
    "submitted_at": {
        "type": datetime.fromisoformat,
        "help": "only the batches submitted then",
    },
    "recipe": {
        "type": _load_recipe,
        "default": "snaptrain.training.trees:TREE_RECIPE",
        "help": "a Recipe as module:name; by default trees of y on x1 to x4 per model_group",
    },
    "table": {"required": True, "help": "the name from which the asset names are made"},
    "location": {"required": True, "help": "where the table lies"},
    "commit_column": {
        "required": True,
        "help": "the column with each row's commit time",
    },
    "file_format": {"default": "parquet", "help": "any format that Spark reads"},
}
_SUBMISSION_OPTIONS = ("now", "version", "groups")
_USER_TABLE_OPTIONS = ("table", "location", "commit_column", "file_format", "now")
_FAILURE_OPTIONS = ("failures", "strict")
_MONITOR_OPTIONS = ("now", "lateness", "complete", "failures")
_TRIGGER_OPTIONS = ("interval", "files_per_batch")


def _submit(workspace: Workspace, **options) -> None:
    submission.submit_runs(workspace, Submission(**options))


def _retrain(
    workspace: Workspace, trainer: Trainer | None, strict: bool, **options
) -> None:
    retraining.retrain_models(workspace, Submission(**options), trainer, strict)


def _wait(
    workspace: Workspace,
    at: datetime | None,
    failures: list[str],
    strict: bool,
    **options,
) -> None:
    at = at or datetime.now(UTC)
    batches = monitoring.submit_and_wait(
        workspace, Submission(**options), at, failures, strict
    )
    logger.info(
        "Batches by verdict: %s", dict(batches.groupBy("verdict").count().collect())
    )


def _register_table(
    workspace: Workspace, table: str, now: datetime, **definition
) -> None:
    version = register_tables(workspace, [ExternalTable(table, **definition)], now)
    logger.info("Registered %s as version %s", table, version)


def _retrain_table(
    workspace: Workspace, table: str, now: datetime, recipe: TrainingSpec, **definition
) -> None:
    retrain_table(workspace, ExternalTable(table, **definition), recipe, now)


def _train(workspace: Workspace, trainer: Trainer | None) -> None:
    if trainer is None:
        models.train_planned_groups(workspace)
    else:
        models.train_with(workspace, trainer)


def _train_pooled(workspace: Workspace, now: datetime) -> None:
    models.train_pooled_classifier(workspace, as_of=now)


def _make_blocking_command(start_query: Callable) -> Callable:
    return lambda workspace, **pace: start_query(
        workspace, Pace(**pace)
    ).awaitTermination()


def _watch(
    workspace: Workspace,
    now: datetime,
    lateness: int,
    complete: bool,
    failures: list[str],
    **pace,
) -> None:
    delay = timedelta(seconds=lateness)
    status.watch_batches(workspace, delay, Pace(**pace), failures).awaitTermination()
    status.close_batches(workspace, None if complete else now - delay, failures)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snaptrain", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add(name: str, summary: str, job: Callable, *options: str) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("source", help="folder of the input tables")
        subparser.add_argument("target", help="folder for everything that jobs write")
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
        subparser.set_defaults(job=job)

    add(
        "refresh",
        "register, then retrain",
        retraining.refresh_cycle,
        "now",
        "trainer",
        "strict",
    )
    add("register", "register the requested datasets", registration.register_datasets)
    add(
        "register-table",
        "version a table where it lies",
        _register_table,
        *_USER_TABLE_OPTIONS,
    )
    add(
        "retrain-table",
        "version a table and train on it",
        _retrain_table,
        *_USER_TABLE_OPTIONS,
        "recipe",
    )
    add(
        "retrain",
        "submit and train all configs",
        _retrain,
        *_SUBMISSION_OPTIONS,
        "trainer",
        "strict",
    )
    add("submit", "submit runs without training them", _submit, *_SUBMISSION_OPTIONS)
    add(
        "wait",
        "submit once, and judge those batches",
        _wait,
        *_SUBMISSION_OPTIONS,
        "at",
        *_FAILURE_OPTIONS,
    )
    add(
        "verdicts",
        "decide batches",
        monitoring.record_verdicts,
        "now",
        "submitted_at",
        *_FAILURE_OPTIONS,
    )
    add(
        "retry",
        "submit the groups that never completed",
        submission.retry_failed_groups,
        "now",
    )
    add("check-configs", "quarantine invalid configs", submission.check_configs)
    add(
        "check-scopes",
        "find configs with nothing to retrain",
        submission.check_scopes,
        "strict",
    )
    add("repair", "add missing live entries", registration.repair_registrations, "now")
    add(
        "resume",
        "submit the groups that batches left out",
        submission.resume_batches,
        "now",
    )
    add("export", "write out the latest snapshots", exchange.export_latest_snapshots)
    add(
        "model-versions",
        "write each group's model history",
        monitoring.record_model_versions,
    )
    add("report", "write a report on the workspace", write_report, "name")
    add("train", "train the planned groups without submitting runs", _train, "trainer")
    add(
        "train-ridge",
        "fit ridge models on the latest versions",
        models.train_ridge_models,
    )
    add(
        "train-classifiers",
        "fit classifiers on the latest versions",
        models.train_classifiers,
    )
    add("train-pooled", "fit one classifier on all rows so far", _train_pooled, "now")
    add(
        "train-latest",
        "fit a recipe on the latest versions",
        models.train_latest,
        "recipe",
    )
    add("backfill", "fit lines on every pinned version", models.backfill_models)
    add("score", "score each row by the line of its time", models.score_rows)
    add(
        "stream-register",
        "register new requests",
        _make_blocking_command(catalog.register_requests),
        *_TRIGGER_OPTIONS,
    )
    add(
        "stream-retrain",
        "submit on new versions",
        _make_blocking_command(catalog.retrain_on_version),
        *_TRIGGER_OPTIONS,
    )
    add(
        "stream-status",
        "track each run's status",
        _make_blocking_command(status.track_run_status),
        *_TRIGGER_OPTIONS,
    )
    add(
        "stream-verdicts",
        "give batches their verdicts",
        _watch,
        *_TRIGGER_OPTIONS,
        *_MONITOR_OPTIONS,
    )
    add(
        "stream-changes",
        "keep the keyed tables current",
        _make_blocking_command(data.merge_changes),
        *_TRIGGER_OPTIONS,
    )
    add(
        "stream-new-data",
        "count new rows per refresh",
        _make_blocking_command(data.count_new_data),
        *_TRIGGER_OPTIONS,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse `argv`, run the selected job and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command, job, source, target = map(
        options.pop, ("command", "job", "source", "target")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    if "now" in options:
        options["now"] = options["now"] or datetime.now(UTC).replace(microsecond=0)
        logger.info("Starting %s with --now %s", command, options["now"].isoformat())
    try:
        job(Workspace(build_session(f"snaptrain {command}"), source, target), **options)
    except JobError:
        return 1
    return 0
