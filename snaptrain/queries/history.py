"""Reports on model group history and run lineage."""

from pyspark.sql import DataFrame, SparkSession

from snaptrain.operators import history, lineage
from snaptrain.plans.monitoring import record_model_versions
from snaptrain.queries import read_tables
from snaptrain.sources.tables import ASSETS, RUNS, STATUS_EVENTS
from snaptrain.sources.workspace import Workspace


def stale_models(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups whose current model was trained on an outdated data version."""
    return history.stale_models(
        *read_tables(spark, folder, RUNS, STATUS_EVENTS, ASSETS)
    )


def model_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each group's model versions with their validity intervals."""
    return record_model_versions(Workspace.temporary(spark, folder))


def retrain_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each version's latency from registration to its first and last retrained group."""
    return history.retrain_latency(
        *read_tables(spark, folder, ASSETS, RUNS, STATUS_EVENTS)
    )


def group_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count consecutive failures per group to detect broken runs that are repeatedly cloned."""
    return history.group_failure_streaks(
        *read_tables(spark, folder, RUNS, STATUS_EVENTS)
    )


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find submitted runs with the same group and inputs as an earlier submitted run."""
    return history.duplicate_submissions(*read_tables(spark, folder, RUNS))


def run_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's root ancestor and lineage depth."""
    return lineage.run_lineage(*read_tables(spark, folder, RUNS))


def template_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """Count the runs cloned from each template, directly or transitively."""
    return lineage.template_descendants(*read_tables(spark, folder, RUNS))
