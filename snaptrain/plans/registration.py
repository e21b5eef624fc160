"""Register datasets as versioned assets and repair partial registrations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from snaptrain.functions.clock import timestamp_literal
from snaptrain.operators import catalog, registration
from snaptrain.plans.steps import run_concurrently
from snaptrain.sources.scratch import materialize
from snaptrain.sources.tables import ASSETS, DATASTORES, REGISTRATIONS, Table
from snaptrain.sources.workspace import Workspace

REJECTED_REQUESTS = Table(
    "rejected_requests",
    f"{REGISTRATIONS.ddl}, missing_settings array<string>",
    key=("request_id",),
)
PUBLISHED_VERSIONS = Table(
    "published_versions",
    "request_id bigint, requested_at timestamp, asset_version string, as_of_text string,"
    " pinned_name string, live_name string",
    key=("request_id",),
)
# Full catalog as of the latest registration, in one directory for readers outside a workspace.
MERGED_CATALOG = Table("merged_catalog", ASSETS.ddl)


def upsert_datastores(
    workspace: Workspace, valid_requests: DataFrame, label: str | None = None
) -> DataFrame:
    """Upsert the requested datastores and return the merged rows with the `action` taken."""
    merged = registration.merge_datastores(
        workspace.read(DATASTORES), registration.build_datastore_updates(valid_requests)
    )
    workspace.upsert(DATASTORES, merged, label)
    return merged


def publish_versions(
    workspace: Workspace, valid_requests: DataFrame, label: str | None
) -> DataFrame:
    """Publish the requested versions for retraining. Their catalog entries must already exist."""
    versions = valid_requests.select(PUBLISHED_VERSIONS.columns).distinct()
    return workspace.upsert(PUBLISHED_VERSIONS, versions, label)


def register_datasets(workspace: Workspace, label: str | None = None) -> DataFrame:
    """Register all pending requests and return the published versions.

    Incomplete requests are quarantined. To avoid dangling references, datastores are written
    first, then the pinned and live entries in a single commit, and versions are published last.
    The job is idempotent, and a rerun with the same `label` also skips completed steps.
    """
    requests = workspace.read(REGISTRATIONS)
    rejected = registration.rejected_requests(requests)
    valid_requests, _ = run_concurrently(
        workspace.spark,
        lambda: materialize(registration.filter_valid_requests(requests)),
        lambda: workspace.upsert(REJECTED_REQUESTS, rejected, label),
    )
    upsert_datastores(workspace, valid_requests, label)
    entries = registration.build_catalog_entries(valid_requests)
    workspace.upsert(
        ASSETS,
        registration.filter_changed_entries(workspace.read(ASSETS), entries),
        label,
    )
    published, _ = run_concurrently(
        workspace.spark,
        lambda: publish_versions(workspace, valid_requests, label),
        lambda: workspace.replace(MERGED_CATALOG, workspace.read(ASSETS), label),
    )
    return published


def published_entries(published: DataFrame) -> DataFrame:
    """Return the name, version and `registered_at` of each published version's catalog entries."""
    names = explode(array("pinned_name", "live_name"))
    return (
        published.withColumn("asset_name", names)
        .groupBy(catalog.ENTRY_KEY)
        .agg(F.max("requested_at").alias("registered_at"))
    )


def repair_registrations(workspace: Workspace, now: datetime) -> DataFrame:
    """Append missing live entries for pinned versions and return them with their `pinned_name`."""
    missing = catalog.missing_live_entries(
        workspace.read(ASSETS), timestamp_literal(now)
    )
    added = workspace.append(ASSETS, missing)
    pinned_name = catalog.replace_suffix(
        col("asset_name"), registration.LIVE_SUFFIX, registration.PINNED_SUFFIX
    )
    return added.withColumn("pinned_name", pinned_name)
