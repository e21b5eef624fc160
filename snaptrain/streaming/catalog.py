"""Streaming jobs that register datasets and trigger retraining on new asset versions."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode
from pyspark.sql.streaming import StreamingQuery

from snaptrain.operators import registration
from snaptrain.operators.catalog import ENTRY_KEY
from snaptrain.operators.configs import with_common_versions
from snaptrain.operators.keyed import latest_by, skew_join
from snaptrain.operators.planning import parent_runs
from snaptrain.operators.submission import has_origin
from snaptrain.plans.registration import REJECTED_REQUESTS, publish_versions
from snaptrain.plans.submission import (
    SUBMISSIONS,
    check_configs,
    record_runs_and_batches,
    record_submission,
)
from snaptrain.sources.scratch import materialize
from snaptrain.sources.tables import ASSETS, DATASTORES, REGISTRATIONS, RUNS, Table
from snaptrain.sources.workspace import Workspace
from snaptrain.streaming.runner import AVAILABLE_NOW, Pace, for_streaming, start

RETRAIN_TRIGGERS = Table(
    "firings", "config_id bigint, asset_version string, ready_at timestamp"
)

# State tables holding the latest request per datastore, and per asset and version.
_REQUEST_DDL = "requested_at timestamp, request_id bigint"
_DATASTORE_CLAIMS = Table(
    "datastore_claims",
    f"datastore string, storage_account string, container string, {_REQUEST_DDL}",
    key=("datastore",),
    precedence=registration.REQUEST_ORDER,
)
_ENTRY_CLAIMS = Table(
    "entry_claims",
    f"asset_stem string, asset_version string, table_uri string, {_REQUEST_DDL}",
    key=("asset_stem", "asset_version"),
    precedence=registration.REQUEST_ORDER,
)
_SEEN_ENTRIES = Table(
    "seen_entries", "asset_name string, asset_version string, registered_at timestamp"
)
_TRIGGER_KEY = ["config_id", "asset_version"]
_TRIGGERED = "triggered"


def _filter_by_matching_keys(
    df: DataFrame, other_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of `df` whose `join_key` value appears in `other_df`."""
    return skew_join(df, other_df.select(join_key).distinct(), [join_key], "semi")


def register_requests(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert datastores and catalog entries from the stream of registration requests.

    Each request is compared with the latest stored request for each of its keys, so an older
    request that arrives late never overwrites a newer one.
    """
    workspace = for_streaming(workspace)

    def register_batch(requests: DataFrame, label: str) -> None:
        workspace.upsert(
            REJECTED_REQUESTS, registration.rejected_requests(requests), label
        )
        valid_requests = materialize(registration.filter_valid_requests(requests))

        def upsert_latest(table: Table) -> DataFrame:
            latest = latest_by(
                valid_requests.select(table.columns), table.key, table.precedence
            )
            upserted_keys = workspace.upsert(table, latest, label).select(*table.key)
            return workspace.read(table).join(
                upserted_keys, upserted_keys.columns, "semi"
            )

        datastores = registration.build_datastore_updates(
            upsert_latest(_DATASTORE_CLAIMS)
        )
        workspace.upsert(DATASTORES, datastores, label)
        workspace.upsert(
            ASSETS,
            registration.build_catalog_entries(upsert_latest(_ENTRY_CLAIMS)),
            label,
        )
        publish_versions(workspace, valid_requests, label)

    stream = workspace.stream(REGISTRATIONS, pace.files_per_batch)
    return start(workspace, "register", stream, register_batch, pace)


def retrain_on_version(
    workspace: Workspace,
    pace: Pace = AVAILABLE_NOW,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Submit a batch for a config whenever all its watched assets share a new version.

    A version's entries may arrive in any order and in different micro-batches. Each config
    triggers once per version. Configs and templates are loaded when the stream starts, and runs
    submitted by this stream are never used as its templates.
    """
    workspace = for_streaming(workspace)
    configs = check_configs(workspace).filter("is_valid AND n_watched > 0")
    run_history = workspace.read(RUNS).filter(~has_origin(_TRIGGERED))
    parents = materialize(parent_runs(configs, run_history))
    templates = materialize(
        _filter_by_matching_keys(
            run_history, parents.selectExpr("parent_run_id AS run_id"), "run_id"
        )
    )
    watched_assets = configs.select(
        "config_id", explode("watched.asset").alias("asset_name")
    )

    def trigger_retraining(entries: DataFrame, label: str) -> None:
        new_entries = workspace.append(_SEEN_ENTRIES, entries, label)
        if not new_entries.inputFiles():
            return
        candidates = (
            _filter_by_matching_keys(
                workspace.read(_SEEN_ENTRIES), new_entries, "asset_version"
            )
            .groupBy(ENTRY_KEY)
            .agg(F.max("registered_at").alias("registered_at"))
        )
        affected_configs = _filter_by_matching_keys(
            configs,
            _filter_by_matching_keys(watched_assets, new_entries, "asset_name"),
            "config_id",
        )
        ready_versions = with_common_versions(materialize(affected_configs), candidates)
        pending_triggers = ready_versions.join(
            workspace.read(RETRAIN_TRIGGERS), _TRIGGER_KEY, "anti"
        )
        new_triggers = workspace.append(RETRAIN_TRIGGERS, pending_triggers, label)
        if new_triggers.inputFiles():
            batches = skew_join(new_triggers, configs, ["config_id"])
            submissions = record_submission(
                workspace, batches, parents, clock(), _TRIGGERED, label, templates
            )
            record_runs_and_batches(workspace, submissions, label)

    return start(
        workspace,
        "retrain",
        workspace.stream(ASSETS, pace.files_per_batch),
        trigger_retraining,
        pace,
    )


def triggered_runs(workspace: Workspace) -> DataFrame:
    """Return the `SUBMISSIONS` made by `retrain_on_version`, each with its version's `ready_at`."""
    submissions = workspace.read(SUBMISSIONS).filter(has_origin(_TRIGGERED))
    return skew_join(submissions, workspace.read(RETRAIN_TRIGGERS), _TRIGGER_KEY)
