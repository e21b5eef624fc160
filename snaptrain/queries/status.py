"""Queries for monitoring submitted runs and reporting on the status log."""

from pyspark.sql import DataFrame, SparkSession

from snaptrain.operators import status, verdicts
from snaptrain.plans.monitoring import record_verdicts
from snaptrain.queries import ELAPSED_WAIT_S, TYPICAL_TIMEOUT_S, read_tables
from snaptrain.sources.tables import BATCHES, RUNS, STATUS_EVENTS
from snaptrain.sources.workspace import Workspace

_LOG_TABLES = (BATCHES, RUNS, STATUS_EVENTS)


def batch_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Decide and write whether each batch succeeded, failed or timed out, and when."""
    return record_verdicts(Workspace.temporary(spark, folder))


def run_status_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submitted run's status `ELAPSED_WAIT_S` seconds after its batch started."""
    as_of = status.batch_start_offset(ELAPSED_WAIT_S)
    statuses_df = status.run_status_as_of(
        *read_tables(spark, folder, *_LOG_TABLES), as_of
    )
    return statuses_df.drop("display_name")


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return submitted runs not completed `ELAPSED_WAIT_S` seconds after their batch started."""
    as_of = status.batch_start_offset(ELAPSED_WAIT_S)
    return status.unfinished_runs(*read_tables(spark, folder, *_LOG_TABLES), as_of)


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed, failed and pending runs `ELAPSED_WAIT_S` seconds into each batch."""
    as_of = status.batch_start_offset(ELAPSED_WAIT_S)
    return status.batch_progress(*read_tables(spark, folder, *_LOG_TABLES), as_of)


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that were in a failed state when polling for their batch ended."""
    return verdicts.failed_runs(*read_tables(spark, folder, *_LOG_TABLES))


def timed_out_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that caused a batch to time out, with their eventual end times."""
    return verdicts.timed_out_runs(*read_tables(spark, folder, *_LOG_TABLES))


def weekly_refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return batch, run and verdict counts and the mean wait time for each weekly refresh."""
    return verdicts.weekly_refresh_report(*read_tables(spark, folder, *_LOG_TABLES))


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's final status, queue time, execution time and failure count."""
    return status.run_durations(*read_tables(spark, folder, RUNS, STATUS_EVENTS))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize status transitions and the time spent in the preceding status."""
    return status.status_transitions(*read_tables(spark, folder, STATUS_EVENTS))


def peak_concurrent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent runs per compute target."""
    return status.peak_concurrent_runs(*read_tables(spark, folder, RUNS, STATUS_EVENTS))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate time-to-completion percentiles per compute target to help choose a timeout."""
    runs_df, events_df = read_tables(spark, folder, RUNS, STATUS_EVENTS)
    return status.approx_duration_quantiles(runs_df, events_df, TYPICAL_TIMEOUT_S)
