"""Compute the polling outcome of each batch of runs from the status event log.

A batch is polled every `delay_s` seconds from `started_at`, for at most `timeout_s` seconds. Each
poll observes the latest event per run. Completion is final once observed, a failed run may recover,
and any other status counts as pending. A batch settles at the first poll with no pending runs.

Polls are never enumerated. Each event is assigned to the first poll that can observe it, and only
polls with a status change are aggregated. Each window partition therefore has at most one row per
poll of a single batch, regardless of the number of runs or events in that batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    max_by,
    nullifzero,
    pmod,
    struct,
    when,
    zeroifnull,
)

from snaptrain.functions.clock import (
    MICROS_PER_SECOND,
    ceil_div,
    floor_div,
    micros_between,
    seconds_between,
    week_number,
    week_start,
)
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.status import (
    COMPLETED,
    FAILED,
    event,
    has_status,
    batch_start_offset,
)
from snaptrain.sources.scratch import materialize

# Batch verdict values.
SUCCEEDED = "succeeded"
VERDICT_FAILED = "failed"
TIMED_OUT = "timed_out"
WAITING = "waiting"

VERDICT_COLUMNS = ["batch_id", "n_runs", "verdict", "settled_at", "n_failed"]


def polled_batches(batches: DataFrame) -> DataFrame:
    """Filter to batches with a positive poll delay and add `last_poll_at`.

    For a batch that is never polled, `last_poll_at` is earlier than `started_at`.
    """
    timeout = col("timeout_s").cast("bigint")
    last_poll_at = batch_start_offset(timeout - pmod(timeout, nullifzero("delay_s")))
    return batches.filter(col("delay_s") > 0).withColumn("last_poll_at", last_poll_at)


def polled_runs(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each run to its batch's polling schedule from `polled_batches`."""
    schedules = polled_batches(batches).select(
        "batch_id", "started_at", "delay_s", "last_poll_at"
    )
    return skew_join(runs.select("run_id", "batch_id"), schedules, ["batch_id"])


def sightings(run_schedules: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest `event` per run and `poll`, for polls that observe a new event.

    `run_schedules` is the output of `polled_runs`.
    """
    delay = col("delay_s").cast("bigint") * MICROS_PER_SECOND
    poll = greatest(ceil_div(micros_between("started_at", "event_ts"), delay), lit(0))
    observed = skew_join(events, run_schedules, ["run_id"]).filter(
        col("event_ts") <= col("last_poll_at")
    )
    return merge_observations(observed.withColumns({"poll": poll, "event": event()}))


def merge_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate `sightings` from possibly overlapping log segments, keeping the latest event."""
    return observations.groupBy("batch_id", "run_id", "poll").agg(
        F.max("event").alias("event")
    )


def _get_status_changes(observations: DataFrame) -> DataFrame:
    """Return each run's transitions from `before` to `status`, up to and including completion."""
    run_window = Window.partitionBy("batch_id", "run_id").orderBy("poll")
    prior_polls = run_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        observations.select("batch_id", "run_id", "poll", "event.status")
        .withColumns(
            {
                "before": lag("status").over(run_window),
                "was_completed": count_if(has_status(COMPLETED)).over(prior_polls) > 0,
            }
        )
        .filter(~col("was_completed") & ~equal_null("status", "before"))
        .drop("was_completed")
    )


def _find_first_settled_poll(
    runs: DataFrame, changes: DataFrame, failures: Sequence[str]
) -> DataFrame:
    """Find each batch's first poll with no pending runs.

    Returns `n_runs` and an `end` struct holding that `poll` and its `failed` run count.
    """

    def count_delta(*statuses: str) -> Column:
        had_status = has_status(*statuses, column="before")
        return has_status(*statuses).cast("int") - had_status.cast("int")

    delta_cols = {
        "ended": count_delta(COMPLETED, *failures),
        "failed": count_delta(*failures),
    }
    deltas = changes.withColumns(delta_cols).filter("ended != 0 OR failed != 0")
    initial_counts = runs.selectExpr("batch_id", "0L AS poll", "1 AS joined")
    counters = ("joined", *delta_cols)
    cumulative_window = Window.partitionBy("batch_id").orderBy("poll")
    is_settled = col("ended") == col("joined")
    # Sum the deltas per poll first, since one run may end in the same poll that another recovers.
    return (
        deltas.unionByName(initial_counts, allowMissingColumns=True)
        .groupBy("batch_id", "poll")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in counters))
        .select(
            "batch_id",
            "poll",
            *(F.sum(name).over(cumulative_window).alias(name) for name in counters),
        )
        .groupBy("batch_id")
        .agg(
            F.max("joined").alias("n_runs"),
            F.min(when(is_settled, struct("poll", "failed"))).alias("end"),
        )
    )


def _with_verdict(
    batches: DataFrame, runs: DataFrame, changes: DataFrame, failures: Sequence[str]
) -> DataFrame:
    """Add the verdict columns to each batch. An empty batch settles at its first poll, if any."""
    is_settled = (col("timeout_s") >= 0) & (isnotnull("end") | isnull("n_runs"))
    poll, n_failed = (
        when(is_settled, zeroifnull(name)) for name in ("end.poll", "end.failed")
    )
    verdict = (
        when(~is_settled, TIMED_OUT)
        .when(n_failed > 0, VERDICT_FAILED)
        .otherwise(SUCCEEDED)
    )
    columns = {
        "n_runs": zeroifnull("n_runs"),
        "verdict": verdict,
        "settled_poll": poll,
        "settled_at": batch_start_offset(poll * col("delay_s")),
        "n_failed": n_failed,
    }
    settled_polls = _find_first_settled_poll(runs, changes, failures)
    return (
        polled_batches(batches)
        .join(settled_polls, "batch_id", "left")
        .withColumns(columns)
    )


def compute_verdicts(
    batches: DataFrame,
    runs: DataFrame,
    observations: DataFrame,
    failures: Sequence[str] = (FAILED,),
    cutoff: Column | None = None,
) -> DataFrame:
    """Return `polled_batches` with `VERDICT_COLUMNS` computed from the output of `sightings`.

    If `cutoff` is set, only batches whose polling ended before that time are returned. Otherwise
    the event log is assumed to be complete.
    """
    verdicts = _with_verdict(batches, runs, _get_status_changes(observations), failures)
    if cutoff is None:
        return verdicts
    return verdicts.filter(coalesce("settled_at", "last_poll_at") < cutoff)


def verdicts_as_of(verdicts: DataFrame, now: Column) -> DataFrame:
    """Return the output of `compute_verdicts` as of `now`.

    Batches that have neither settled nor timed out by then are marked `WAITING`.
    """
    has_settled = col("settled_at") <= now
    unsettled_verdict = when(
        batch_start_offset(col("timeout_s")) < now, TIMED_OUT
    ).otherwise(WAITING)
    settled_cols = {
        name: when(has_settled, col(name))
        for name in ("verdict", "settled_at", "n_failed")
    }
    return verdicts.withColumns(
        settled_cols | {"verdict": settled_cols["verdict"].otherwise(unsettled_verdict)}
    )


def batch_verdict(
    batches: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    failures: Sequence[str] = (FAILED,),
    cutoff: Column | None = None,
) -> DataFrame:
    """Return each batch's verdict ('succeeded', 'failed' or 'timed_out') and when it settled.

    `failures` lists the statuses that count as failed. Add 'Canceled' to stop a canceled run from
    blocking its batch until the timeout. Batches still waiting at `cutoff` are excluded.
    """
    observations = sightings(polled_runs(batches, runs), events)
    return compute_verdicts(batches, runs, observations, failures, cutoff).select(
        VERDICT_COLUMNS
    )


def _materialize_status_changes(
    batches: DataFrame, runs: DataFrame, events: DataFrame
) -> DataFrame:
    """Materialize run status changes for reports that reuse them after computing verdicts."""
    return materialize(
        _get_status_changes(sightings(polled_runs(batches, runs), events))
    )


def _get_latest_status(changes: DataFrame, *group_cols: str) -> DataFrame:
    return changes.groupBy("run_id", *group_cols).agg(
        max_by("status", "poll").alias("status")
    )


def get_polling_state_as_of(
    batches: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    now: Column,
    failures: Sequence[str] = (FAILED,),
) -> tuple[DataFrame, DataFrame]:
    """Return the batch verdicts as of `now`, and `runs` with their last polled `status`."""
    changes = _materialize_status_changes(batches, runs, events)
    verdicts = materialize(
        verdicts_as_of(_with_verdict(batches, runs, changes, failures), now)
    )
    delay = col("delay_s").cast("bigint") * MICROS_PER_SECOND
    last_poll = least(
        "settled_poll", floor_div(micros_between("started_at", now), delay)
    )
    observed = skew_join(changes, verdicts, ["batch_id"]).filter(
        col("poll") <= last_poll
    )
    return verdicts, runs.join(_get_latest_status(observed), "run_id", "left")


def failed_runs(
    batches: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    failures: Sequence[str] = (FAILED,),
) -> DataFrame:
    """Return the runs that have a failure status at the poll where their batch settles."""
    changes = _materialize_status_changes(batches, runs, events)
    failed_batches = _with_verdict(batches, runs, changes, failures).filter(
        col("n_failed") > 0
    )
    changes_until_settled = skew_join(changes, failed_batches, ["batch_id"]).filter(
        col("poll") <= col("settled_poll")
    )
    return (
        _get_latest_status(changes_until_settled, "settled_at")
        .filter(has_status(*failures))
        .join(runs, "run_id")
        .select("run_id", "batch_id", "display_name", "settled_at")
    )


def timed_out_runs(
    batches: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    failures: Sequence[str] = (FAILED,),
) -> DataFrame:
    """Return the runs still pending at a timed-out batch's last poll, with any later outcome."""
    changes = _materialize_status_changes(batches, runs, events)
    has_ended = has_status(COMPLETED, *failures)
    run_schedules = polled_runs(batches, runs)
    late_outcomes = (
        skew_join(events.filter(has_ended), run_schedules, ["run_id"])
        .filter(col("event_ts") > col("last_poll_at"))
        .groupBy("run_id")
        .agg(F.min(event()).alias("late"))
    )
    timed_out_batches = _with_verdict(batches, runs, changes, failures).filter(
        (col("verdict") == TIMED_OUT) & (col("timeout_s") >= 0)
    )
    return (
        skew_join(runs, timed_out_batches, ["batch_id"], "semi")
        .join(_get_latest_status(changes), "run_id", "left")
        .filter(~has_ended)
        .join(late_outcomes, "run_id", "left")
        .select(
            "run_id",
            "batch_id",
            col("status").alias("seen_status"),
            col("late.status").alias("late_status"),
            col("late.event_ts").alias("ended_at"),
        )
    )


def weekly_refresh_report(
    batches: DataFrame, runs: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate batch, config, run and verdict counts and the mean wait time per refresh week."""
    verdicts = (SUCCEEDED, VERDICT_FAILED, TIMED_OUT)
    return (
        compute_verdicts(batches, runs, sightings(polled_runs(batches, runs), events))
        .groupBy(week_start(week_number("started_at")).alias("week_start"))
        .agg(
            count("*").alias("n_batches"),
            count_distinct("config_id").alias("n_configs"),
            F.sum("n_runs").alias("n_runs"),
            *(count_if(col("verdict") == name).alias(f"n_{name}") for name in verdicts),
            avg(seconds_between("started_at", "settled_at")).alias("mean_wait_s"),
        )
    )
