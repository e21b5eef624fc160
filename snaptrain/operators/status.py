"""Derive run statuses, durations and status transitions from the event log.

A run's events are ordered by `event_ts`, then `seq`. Statuses are matched exactly, and an event
may be delivered more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from snaptrain.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    total_micros,
)
from snaptrain.operators.keyed import skew_join
from snaptrain.operators.ordered import OrderedGroups, running_count, running_sum
from snaptrain.sources.scratch import materialize

# Recognized statuses; any other status is treated as pending.
COMPLETED = "Completed"
FAILED = "Failed"
CANCELED = "Canceled"
RUNNING = "Running"

EVENT_ORDER = ("event_ts", "seq")

# Accuracy for `percentile_approx`; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def has_status(*statuses: str, column: str = "status") -> Column:
    """Check whether `column` is one of `statuses`; the result is never null."""
    return isnotnull(column) & col(column).isin(*statuses)


def event() -> Column:
    """Build an event struct that sorts in log order."""
    return struct(*EVENT_ORDER, "status")


def first_event_with_status(*statuses: str) -> Column:
    """Aggregate to the first `event` with one of `statuses`."""
    return F.min(when(has_status(*statuses), event()))


def effective_status_event() -> Column:
    """Aggregate to the first completion, which is terminal, falling back to the latest `event`."""
    return coalesce(first_event_with_status(COMPLETED), F.max(event()))


def completion_times(events: DataFrame) -> DataFrame:
    """Return the `run_id` and earliest `completed_at` of each completed run."""
    completions = events.filter(has_status(COMPLETED))
    return completions.groupBy("run_id").agg(F.min("event_ts").alias("completed_at"))


def batch_start_offset(seconds: Column | int) -> Column:
    """Return the timestamp `seconds` after a batch's `started_at`."""
    offset_micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros("started_at") + offset_micros)


def run_status_as_of(
    batches: DataFrame, runs: DataFrame, events: DataFrame, as_of: Column
) -> DataFrame:
    """Return each submitted run's `status` and `status_ts` at `as_of`; null if it has no event yet.

    `as_of` is a fixed timestamp or an expression on the batch, such as `batch_start_offset(600)`.
    """
    submitted_runs = skew_join(
        runs.select("run_id", "batch_id", "display_name"),
        batches.select("batch_id", as_of.alias("at")),
        ["batch_id"],
    )
    effective_events = (
        skew_join(events, submitted_runs.select("run_id", "at"), ["run_id"])
        .filter(col("event_ts") <= col("at"))
        .groupBy("run_id")
        .agg(effective_status_event().alias("event"))
    )
    return submitted_runs.join(effective_events, "run_id", "left").selectExpr(
        "run_id",
        "batch_id",
        "display_name",
        "event.status",
        "event.event_ts AS status_ts",
    )


def unfinished_runs(
    batches: DataFrame, runs: DataFrame, events: DataFrame, as_of: Column
) -> DataFrame:
    """Return submitted runs that have not completed by `as_of`, including failed runs."""
    statuses = run_status_as_of(batches, runs, events, as_of)
    return statuses.filter(~has_status(COMPLETED)).drop("status_ts")


def batch_progress(
    batches: DataFrame, runs: DataFrame, events: DataFrame, as_of: Column
) -> DataFrame:
    """Count completed, failed and pending runs per batch at `as_of`."""
    counts = (
        run_status_as_of(batches, runs, events, as_of)
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_runs"),
            count_if(has_status(COMPLETED)).alias("n_completed"),
            count_if(has_status(FAILED)).alias("n_failed"),
            count_if(~has_status(COMPLETED, FAILED)).alias("n_pending"),
        )
    )
    progress = batches.select("batch_id").join(counts, "batch_id", "left").fillna(0)
    return progress.withColumn("must_wait", col("n_pending") > 0)


def run_durations(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's final status, queue and run time in seconds, and failure count.

    Events after the one that determines the final status are ignored.
    """
    event_aggs = effective_status_event().alias("final"), first_event_with_status(
        RUNNING
    ).alias("start")
    summary = materialize(events.groupBy("run_id").agg(*event_aggs))
    failures = (
        events.filter(has_status(FAILED))
        .select("run_id", *EVENT_ORDER, "status")
        .distinct()
    )
    failure_counts = (
        skew_join(failures, summary, ["run_id"])
        .filter(event() <= col("final"))
        .groupBy("run_id")
        .agg(count("*").alias("n_failures"))
    )
    has_ended = has_status(COMPLETED, FAILED, CANCELED, column="final.status")
    timestamp_columns = {
        "running_at": when(col("start") <= col("final"), col("start.event_ts")),
        "ended_at": when(has_ended, col("final.event_ts")),
    }
    has_recovered = has_status(COMPLETED, column="final.status") & (
        col("n_failures") > 0
    )
    return (
        runs.select("run_id", "created_at")
        .join(summary, "run_id", "left")
        .join(failure_counts, "run_id", "left")
        .fillna(0, "n_failures")
        .withColumns(timestamp_columns)
        .select(
            "run_id",
            col("final.status").alias("final_status"),
            *timestamp_columns,
            seconds_between("created_at", "running_at").alias("queue_s"),
            seconds_between("running_at", "ended_at").alias("run_s"),
            "n_failures",
            has_recovered.alias("recovered"),
        )
    )


def _order_events_by_run(events: DataFrame) -> OrderedGroups:
    """Order events within each run. Duplicates may remain, so callers must tolerate them."""
    ordered_events = OrderedGroups.of_table(
        events.drop("received_at"), ["run_id"], EVENT_ORDER
    )
    # Duplicates cannot be split across partitions, so an oversized run justifies a dedup shuffle.
    return (
        ordered_events.transform(DataFrame.distinct)
        if ordered_events.is_cut
        else ordered_events
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between statuses and summarize the time spent in the previous status."""
    status = col("status")
    transitions = (
        _order_events_by_run(events.filter(status.isNotNull()))
        .previous(before=status)
        .transform(lambda df: df.filter(~status.eqNullSafe(col("before"))))
        .previous(since=col("event_ts"))
        .rows.filter(isnotnull("before"))
        .withColumn("stay", micros_between("since", "event_ts"))
    )
    total_s = total_micros(col("stay")).cast("double") / MICROS_PER_SECOND
    return (
        transitions.groupBy(
            col("before").alias("from_status"), status.alias("to_status"), "run_id"
        )
        .agg(
            count("*").alias("n"),
            F.sum("stay").alias("stay"),
            F.max("stay").alias("longest"),
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("n").alias("n_transitions"),
            count("*").alias("n_runs"),
            (total_s / F.sum("n")).alias("mean_stay_s"),
            (F.max("longest") / MICROS_PER_SECOND).alias("max_stay_s"),
        )
    )


def peak_concurrent_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return peak concurrency, when it was first reached, and total run time per compute target.

    A run is active from a 'Running' event up to its next event of any kind.
    """
    start, end = col("event_ts"), col("until")
    intervals = (
        _order_events_by_run(events)
        .following(until=start)
        .transform(lambda df: df.filter(has_status(RUNNING) & (start < end)))
        .running(number=running_count())
        .rows
    )
    is_start = col("at") == start
    concurrency_deltas = (
        skew_join(
            intervals, runs.select("run_id", "compute_target").dropna(), ["run_id"]
        )
        .withColumn("at", explode(array(start, end)))
        .groupBy("compute_target", "at")
        .agg(
            F.sum(when(is_start, 1).otherwise(-1)).alias("step"),
            count_if(is_start & (col("number") == 1)).alias("n_runs"),
            total_micros(micros_between("at", end)).alias("busy"),
        )
    )
    return (
        OrderedGroups.of_result(concurrency_deltas, ["compute_target"], ["at"])
        .running(active=running_sum("step"))
        .rows.groupBy("compute_target")
        .agg(
            F.max("active").alias("peak_runs"),
            min_by("at", struct(-col("active"), "at")).alias("peak_at"),
            F.sum("n_runs").alias("n_runs"),
            (F.sum("busy").cast("double") / MICROS_PER_SECOND).alias("busy_s"),
        )
    )


def approx_duration_quantiles(
    runs: DataFrame, events: DataFrame, timeout_s: int
) -> DataFrame:
    """Estimate completion time percentiles and count runs over `timeout_s` per compute target."""
    duration = seconds_between("created_at", "completed_at")
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    estimates = percentile_approx(
        duration, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        runs.filter(isnotnull("compute_target"))
        .join(completion_times(events), "run_id")
        .groupBy("compute_target")
        .agg(
            count("*").alias("n_runs"),
            count_if(duration > timeout_s).alias("n_over_timeout"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
