"""Helpers for streaming queries that commit each micro-batch to a workspace exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snaptrain.sources.scratch import freed_afterwards
from snaptrain.sources.tables import Table
from snaptrain.sources.workspace import Workspace

# Late events are never dropped, so state is unbounded and is kept on disk instead of on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Takes a micro-batch and the commit label for its writes, which is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an `interval`, such as '1 minute', the query runs until stopped; without one it processes
    the available files and terminates. `files_per_batch` limits the size of a micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def for_streaming(workspace: Workspace) -> Workspace:
    """Return a copy of `workspace` that skips empty commits, which are common in streaming."""
    return replace(workspace, keeps_empty=False)


def start(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    pace: Pace,
) -> StreamingQuery:
    """Start the streaming query `name`, or resume it from its checkpoint in the workspace."""
    sc = workspace.spark.sparkContext

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses old labels.
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        with freed_afterwards():
            handler(batch_df, f"{name}-{query_id[:8]}-{batch_id}")

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", workspace.path("_checkpoints", name))
        .trigger(**trigger)
        .start()
    )


def start_aggregation(
    workspace: Workspace,
    table: Table,
    aggregates: DataFrame,
    pace: Pace,
    then: BatchHandler | None = None,
) -> StreamingQuery:
    """Start a query that upserts `aggregates` into `table` and passes updated rows to `then`."""

    def upsert_batch(updates: DataFrame, label: str) -> None:
        if workspace.read_commit(table, label) is not None:
            # A replay skips the write, but the batch must still be evaluated to commit its state.
            updates.write.format("noop").mode("append").save()
        committed = for_streaming(workspace).upsert(table, updates, label)
        if then:
            then(committed, label)

    with _temporary_conf_defaults(workspace.spark, _STATE_STORE_DEFAULTS):
        return start(workspace, table.name, aggregates, upsert_batch, pace)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any unset `settings`. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
