"""Streaming queries, each run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from snaptrain.queries import NOW
from snaptrain.sources.tables import ASSETS
from snaptrain.sources.workspace import Workspace
from snaptrain.streaming import catalog, data, status


def stream_batch_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Process the entire status stream and return the final verdict for each batch."""
    workspace = Workspace.temporary(spark, folder)
    status.watch_batches(workspace).awaitTermination()
    status.close_batches(workspace, now=None)
    return status.current_verdicts(workspace)


def stream_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of each run's current status from the status stream."""
    workspace = Workspace.temporary(spark, folder)
    status.track_run_status(workspace).awaitTermination()
    return workspace.read(status.RUN_STATUS)


def stream_register_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Update the catalog from the stream of registration requests."""
    workspace = Workspace.temporary(spark, folder)
    catalog.register_requests(workspace).awaitTermination()
    return workspace.read(ASSETS)


def stream_retrain_on_version(spark: SparkSession, folder: str) -> DataFrame:
    """Trigger retraining whenever all of a config's watched assets share a new version."""
    workspace = Workspace.temporary(spark, folder)
    catalog.retrain_on_version(workspace, clock=lambda: NOW).awaitTermination()
    submitted_df = catalog.triggered_runs(workspace)
    return submitted_df.select(
        "config_id", "asset_version", "group_name", "parent_run_id", "ready_at"
    )


def stream_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the CDC stream of inserts, updates and deletes into the live tables."""
    workspace = Workspace.temporary(spark, folder)
    data.merge_changes(workspace).awaitTermination()
    return data.live_records(workspace)


def stream_new_data(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count new rows per table and weekly refresh."""
    workspace = Workspace.temporary(spark, folder)
    data.count_new_data(workspace).awaitTermination()
    return workspace.read(data.NEW_DATA)
