"""Export snapshots for external trainers and import run history listings."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snaptrain.operators.catalog import ENTRY_KEY, latest_pinned
from snaptrain.operators.snapshots import join_entry_snapshots, snapshot_manifest
from snaptrain.sources.listings import ListingFormat, read_listing
from snaptrain.sources.scratch import materialize
from snaptrain.sources.tables import ASSETS, TRAINING_ROWS, Table
from snaptrain.sources.workspace import Workspace

EXPORTED_ROWS = Table(
    "exported_rows", f"asset_name string, asset_version string, {TRAINING_ROWS.ddl}"
)
EXPORT_MANIFEST = Table(
    "export_manifest",
    "asset_name string, asset_version string, table_uri string, as_of timestamp, n_rows bigint,"
    " n_groups bigint, last_commit timestamp",
)
REJECTED_RECORDS = Table("rejected_records", "problem string, record string")


def export_latest_snapshots(workspace: Workspace) -> DataFrame:
    """Export each asset's latest pinned version, then write a manifest of the exported rows.

    The export becomes visible once its manifest is committed. Until then, readers see the
    previous export.
    """
    label = f"export-{uuid.uuid4().hex}"
    entries = materialize(latest_pinned(workspace.read(ASSETS)))
    snapshots = join_entry_snapshots(entries, workspace.read(TRAINING_ROWS))
    # Range partitioning enables data skipping by asset without millions of per-asset directories.
    sort_cols = [*ENTRY_KEY, "row_id"]
    clustered = snapshots.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    exported = workspace.replace(EXPORTED_ROWS, clustered, label)
    return workspace.replace(
        EXPORT_MANIFEST, snapshot_manifest(entries, exported), label
    )


def read_export(workspace: Workspace, asset_name: str, asset_version: str) -> DataFrame:
    """Read the training rows of one asset version from the latest completed export."""
    label = workspace.last_label(EXPORT_MANIFEST)
    if label is None:
        raise FileNotFoundError(f"There is no finished export in {workspace.target}.")
    matches_asset = (col("asset_name") == asset_name) & (
        col("asset_version") == asset_version
    )
    return (
        workspace.read_commit(EXPORTED_ROWS, label)
        .filter(matches_asset)
        .drop(*ENTRY_KEY)
    )


def load_listing(
    workspace: Workspace, location: str, file_format: ListingFormat = "json"
) -> DataFrame:
    """Load runs from the listing at `location` and quarantine invalid records."""
    listing = read_listing(workspace.spark, location, file_format)
    workspace.replace(REJECTED_RECORDS, listing.rejected)
    return listing.runs
