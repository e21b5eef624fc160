"""Queries for asset version data: point-in-time snapshots, row counts and diffs."""

from pyspark.sql import DataFrame, SparkSession

from snaptrain.functions.clock import timestamp_literal
from snaptrain.operators import changes, snapshots
from snaptrain.plans import exchange
from snaptrain.queries import SNAPSHOT_TIME, read_tables
from snaptrain.sources.tables import ASSETS, RECORD_CHANGES, RUNS, TRAINING_ROWS
from snaptrain.sources.workspace import Workspace


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the append-only training tables as of `SNAPSHOT_TIME`."""
    (training_df,) = read_tables(spark, folder, TRAINING_ROWS)
    return snapshots.snapshot_as_of(training_df, timestamp_literal(SNAPSHOT_TIME))


def keyed_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the keyed tables as of `SNAPSHOT_TIME` from their change log."""
    (change_log_df,) = read_tables(spark, folder, RECORD_CHANGES)
    return changes.keyed_snapshot_as_of(change_log_df, timestamp_literal(SNAPSHOT_TIME))


def export_latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Export the latest version of each pinned asset for training and return the manifest."""
    return exchange.export_latest_snapshots(Workspace.temporary(spark, folder))


def snapshot_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and growth of each pinned version of the append-only tables."""
    return snapshots.snapshot_sizes(*read_tables(spark, folder, ASSETS, TRAINING_ROWS))


def version_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count records, inserts, updates and deletes for each pinned version of the keyed tables."""
    return changes.version_change_counts(
        *read_tables(spark, folder, ASSETS, RECORD_CHANGES)
    )


def version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that differ between each keyed asset's two latest pinned versions."""
    return changes.version_diff(*read_tables(spark, folder, ASSETS, RECORD_CHANGES))


def run_input_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run input's row count at run time and whether the input is reproducible."""
    return snapshots.run_input_rows(
        *read_tables(spark, folder, RUNS, ASSETS, TRAINING_ROWS)
    )
