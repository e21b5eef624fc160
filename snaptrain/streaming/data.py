"""Streaming jobs that apply CDC to keyed training tables and count new rows in append-only ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from snaptrain.functions.clock import next_refresh, format_version_timestamp
from snaptrain.operators.changes import (
    CHANGE_ORDER,
    RECORD_KEY,
    get_latest_changes,
    get_active_records,
)
from snaptrain.sources.tables import RECORD_CHANGES, TRAINING_ROWS, Table
from snaptrain.sources.workspace import Workspace
from snaptrain.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    for_streaming,
    start,
    start_aggregation,
)

# Deletes are kept as tombstones so that a late-arriving older change cannot restore the record.
LIVE_RECORDS = Table(
    "live_records", RECORD_CHANGES.ddl, key=RECORD_KEY, precedence=CHANGE_ORDER
)
NEW_DATA = Table(
    "new_data",
    "table_uri string, refresh_at timestamp, asset_version string, n_new_rows bigint,"
    " first_commit timestamp, last_commit timestamp",
    key=("table_uri", "refresh_at"),
)


def merge_changes(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Merge the change log stream into `LIVE_RECORDS`, handling out-of-order changes."""

    def upsert_changes(changes: DataFrame, label: str) -> None:
        for_streaming(workspace).upsert(
            LIVE_RECORDS, get_latest_changes(changes), label
        )

    stream = workspace.stream(RECORD_CHANGES, pace.files_per_batch)
    return start(workspace, "live", stream, upsert_changes, pace)


def live_records(workspace: Workspace) -> DataFrame:
    """Return the active records of the keyed tables, based on the changes merged so far."""
    return get_active_records(workspace.read(LIVE_RECORDS))


def count_new_data(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Maintain the count of new rows per table and weekly refresh in `NEW_DATA`."""
    counts = (
        workspace.stream(TRAINING_ROWS, pace.files_per_batch)
        .groupBy("table_uri", next_refresh("committed_at").alias("refresh_at"))
        .agg(
            count("*").alias("n_new_rows"),
            F.min("committed_at").alias("first_commit"),
            F.max("committed_at").alias("last_commit"),
        )
        .withColumn("asset_version", format_version_timestamp("refresh_at"))
    )
    return start_aggregation(workspace, NEW_DATA, counts, pace)
