"""Track run statuses and batch verdicts by streaming the status log instead of polling."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from snaptrain.functions.clock import timestamp_literal
from snaptrain.operators import verdicts
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.status import FAILED, effective_status_event, has_status
from snaptrain.plans.monitoring import BATCH_VERDICTS
from snaptrain.sources.scratch import materialize, materialize_with_metrics
from snaptrain.sources.tables import BATCHES, RUNS, STATUS_EVENTS, Table
from snaptrain.sources.workspace import Workspace
from snaptrain.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    for_streaming,
    start,
    start_aggregation,
)

RUN_STATUS = Table(
    "run_status",
    "run_id string, status string, status_ts timestamp, n_events bigint, ever_failed boolean",
    key=("run_id",),
)

_EVENT_DDL = "event struct<event_ts: timestamp, seq: bigint, status: string>"
_EVENT_BLOCKS = Table(
    "event_blocks",
    f"run_id string, block bigint, n_seen int, {_EVENT_DDL}, ever_failed boolean",
    key=("run_id", "block"),
)
_POLL_OBSERVATIONS = Table(
    "sightings", f"batch_id bigint, run_id string, poll bigint, {_EVENT_DDL}"
)
_UNMATCHED_EVENTS = Table("unmatched_events", STATUS_EVENTS.ddl)
# A verdict retracted by a late event is stored as 'waiting'.
_STREAM_VERDICTS = Table(
    "stream_verdicts", f"{BATCH_VERDICTS.ddl}, judged_at timestamp", key=("batch_id",)
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)


def track_run_status(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep `RUN_STATUS` up to date, handling out-of-order and duplicate events.

    Events are deduplicated by tracking `seq` values in bitmaps, 64 per block. Block 0 also tracks
    the run's status, so most runs need only one small state row. Unlike `dropDuplicates`, this
    allows partial aggregation before the shuffle.
    """
    seq_block = shiftright("seq", 6)
    seq_mask = when(
        col("block") == seq_block, expr("shiftleft(1L, int(seq & 63))")
    ).otherwise(0)
    blocks = (
        workspace.stream(STATUS_EVENTS, pace.files_per_batch)
        .withColumn("block", explode(array_distinct(array(lit(0), seq_block))))
        .groupBy("run_id", "block")
        .agg(
            bit_count(bit_or(seq_mask)).alias("n_seen"),
            effective_status_event().alias("event"),
            bool_or(has_status(FAILED)).alias("ever_failed"),
        )
    )

    def upsert_statuses(updated_blocks: DataFrame, label: str) -> None:
        overflow_blocks = workspace.read(_EVENT_BLOCKS).filter(col("block") != 0)
        overflow_counts = overflow_blocks.groupBy("run_id").agg(
            F.sum("n_seen").alias("more")
        )
        statuses = updated_blocks.filter(col("block") == 0).join(
            overflow_counts, "run_id", "left"
        )
        columns = {
            "status": col("event.status"),
            "status_ts": col("event.event_ts"),
            "n_events": col("n_seen") + zeroifnull("more"),
        }
        workspace.upsert(RUN_STATUS, statuses.withColumns(columns), label)

    return start_aggregation(
        workspace, _EVENT_BLOCKS, blocks, pace, then=upsert_statuses
    )


def watch_batches(
    workspace: Workspace,
    lateness: timedelta = timedelta(0),
    pace: Pace = AVAILABLE_NOW,
    failures: Sequence[str] = (FAILED,),
) -> StreamingQuery:
    """Maintain `current_verdicts`, with one verdict per batch that has finished or timed out.

    No events are dropped. An event that arrives late, or before its batch's row, is still applied
    and corrects the verdict. Setting `lateness` to the typical event delay holds back the
    evaluation time and makes such corrections less frequent.

    The evaluation time comes from the log's `received_at`. A stream with an interval and no file
    limit has no backlog, so it also uses wall-clock time, which advances even without events.
    """
    workspace = for_streaming(workspace)
    # A rate-limited micro-batch may mix new files with the start of an unprocessed backlog.
    batch_time = unix_micros((F.min if pace.files_per_batch else F.max)("received_at"))

    def process_events(events: DataFrame, label: str) -> None:
        received_micros, n_events = events.select(batch_time, count("run_id")).first()
        new_observations = (
            _record_observations(workspace, events.dropna(subset="run_id"), label)
            if n_events
            else None
        )
        if received_micros is not None:
            now = _EPOCH + timedelta(microseconds=received_micros) - lateness
            _update_verdicts(workspace, now, failures, new_observations, label)

    stream = workspace.stream(STATUS_EVENTS, pace.files_per_batch)
    if not pace.interval or pace.files_per_batch:
        return start(workspace, "verdicts", stream, process_events, pace)
    # A checkpoint is tied to its sources, so use a separate name. Reprocessing events is safe.
    heartbeats = (
        workspace.spark.readStream.format("rate")
        .load()
        .selectExpr("timestamp AS received_at")
    )
    stream_with_heartbeats = stream.unionByName(heartbeats, allowMissingColumns=True)
    return start(
        workspace, "timed-verdicts", stream_with_heartbeats, process_events, pace
    )


def close_batches(
    workspace: Workspace, now: datetime | None, failures: Sequence[str] = (FAILED,)
) -> None:
    """Advance the evaluation time to `now` without a new event, once the stream has caught up.

    Passing None treats the log as complete and every deadline as expired.
    """
    _update_verdicts(for_streaming(workspace), now or _END_OF_TIME, failures)


def current_verdicts(workspace: Workspace) -> DataFrame:
    """Return the verdicts produced so far by `watch_batches` and `close_batches`."""
    resolved = workspace.read(_STREAM_VERDICTS).filter(
        col("verdict") != verdicts.WAITING
    )
    return resolved.select(BATCH_VERDICTS.columns)


def _record_observations(
    workspace: Workspace, events: DataFrame, label: str
) -> DataFrame:
    """Write and return the poll observations in `events`, buffering events with unknown batches."""
    runs = workspace.read(RUNS).join(
        events.select("run_id").distinct(), "run_id", "semi"
    )
    poll_schedules = verdicts.polled_batches(workspace.read(BATCHES))
    run_schedules = skew_join(
        runs.select("run_id", "batch_id"), poll_schedules, ["batch_id"], "left"
    )
    known_runs = materialize(
        run_schedules.filter(isnull("batch_id") | isnotnull("started_at"))
    )
    # Write order matters: if a batch appears before a replay, events may repeat but are never lost.
    workspace.append(
        _UNMATCHED_EVENTS, skew_join(events, known_runs, ["run_id"], "anti"), label
    )
    return workspace.append(
        _POLL_OBSERVATIONS, verdicts.sightings(known_runs, events), label
    )


def _update_verdicts(
    workspace: Workspace,
    now: datetime,
    failures: Sequence[str],
    new_observations: DataFrame | None = None,
    label: str | None = None,
) -> None:
    """Evaluate batches that are waiting or have `new_observations`, and upsert changed verdicts."""
    verdict_struct = struct(*verdicts.VERDICT_COLUMNS)
    stored_verdicts = workspace.read(_STREAM_VERDICTS).select(
        "batch_id", "judged_at", verdict_struct.alias("written")
    )
    batches = verdicts.polled_batches(workspace.read(BATCHES)).join(
        stored_verdicts, "batch_id", "left"
    )
    is_pending = isnull("written") | (col("written.verdict") == verdicts.WAITING)
    if new_observations is not None:
        batches = batches.join(
            new_observations.groupBy("batch_id").count(), "batch_id", "left"
        )
        is_pending |= isnotnull("count")
    id_bounds = F.min("batch_id"), F.max("batch_id")
    pending, (min_id, max_id) = materialize_with_metrics(
        batches.filter(is_pending), *id_bounds
    )
    if min_id is None:
        return

    def read_pending(table: Table) -> DataFrame:
        # Batch IDs increase over time, so the range filter lets the scan skip older batches' files.
        in_range = workspace.read(table).filter(col("batch_id").between(min_id, max_id))
        return skew_join(in_range, pending.select("batch_id"), ["batch_id"], "semi")

    runs = read_pending(RUNS)
    early_observations = verdicts.sightings(
        verdicts.polled_runs(pending, runs), workspace.read(_UNMATCHED_EVENTS)
    )
    observations = verdicts.merge_observations(
        read_pending(_POLL_OBSERVATIONS).unionByName(early_observations)
    )
    computed = verdicts.compute_verdicts(pending, runs, observations, failures)
    evaluated = verdicts.verdicts_as_of(
        computed.withColumn("judged_at", greatest("judged_at", timestamp_literal(now))),
        col("judged_at"),
    )
    is_new = isnull("written") & (col("verdict") != verdicts.WAITING)
    workspace.upsert(
        _STREAM_VERDICTS,
        evaluated.filter(is_new | (verdict_struct != col("written"))),
        label,
    )
