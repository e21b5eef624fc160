"""Dataset registration jobs and catalog reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaptrain.operators import catalog, registration
from snaptrain.plans import registration as jobs
from snaptrain.queries import NOW, read_tables
from snaptrain.sources.tables import ASSETS, REGISTRATIONS, RUNS
from snaptrain.sources.workspace import Workspace


def register_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full registration job and return the merged catalog."""
    workspace = Workspace.temporary(spark, folder)
    jobs.register_datasets(workspace)
    return workspace.read(jobs.MERGED_CATALOG)


def _register_assets_by_kind(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    workspace = Workspace.temporary(spark, folder)
    valid_requests = registration.filter_valid_requests(workspace.read(REGISTRATIONS))
    entries = registration.build_catalog_entries(valid_requests)
    return workspace.upsert(ASSETS, entries.filter(col("kind") == kind))


def register_pinned_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert catalog entries that pin each requested table to its version timestamp."""
    return _register_assets_by_kind(spark, folder, registration.PINNED)


def register_live_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert catalog entries that point each version to its table's current contents."""
    return _register_assets_by_kind(spark, folder, registration.LIVE)


def repair_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the live entries missing from interrupted registrations."""
    new_entries = jobs.repair_registrations(Workspace.temporary(spark, folder), NOW)
    return new_entries.drop("as_of", "registered_at")


def upsert_datastores(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a datastore for each requested container and return the merged table."""
    workspace = Workspace.temporary(spark, folder)
    valid_requests = registration.filter_valid_requests(workspace.read(REGISTRATIONS))
    return jobs.upsert_datastores(workspace, valid_requests)


def stamp_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a version and as-of timestamp to each registration request."""
    return registration.stamp_versions(*read_tables(spark, folder, REGISTRATIONS))


def derive_asset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the datastore, asset names and table URI for each source."""
    return registration.derive_asset_names(*read_tables(spark, folder, REGISTRATIONS))


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find name collisions where one source would silently overwrite another's entry."""
    return registration.name_collisions(*read_tables(spark, folder, REGISTRATIONS))


def latest_asset_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each asset."""
    return catalog.latest_asset_versions(*read_tables(spark, folder, ASSETS))


def resolve_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each run input to its table URI and as-of timestamp."""
    return catalog.resolve_inputs(*read_tables(spark, folder, RUNS, ASSETS))


def missed_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of one or more weeks in which a pinned asset had no new version."""
    return catalog.missed_refreshes(*read_tables(spark, folder, ASSETS))


def asset_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the runs and batches that read each version, and flag unused older versions."""
    return catalog.asset_version_usage(*read_tables(spark, folder, ASSETS, RUNS))


def approx_asset_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts of the runs and model groups that depend on each asset."""
    return catalog.approx_asset_consumers(*read_tables(spark, folder, RUNS))
