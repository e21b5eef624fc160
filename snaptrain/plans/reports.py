"""Reports on the current state of a workspace, including all job outputs."""

from pyspark.sql import DataFrame

from snaptrain.operators import (
    catalog,
    changes,
    configs,
    history,
    lineage,
    planning,
    registration,
    snapshots,
    status,
    verdicts,
)
from snaptrain.sources.tables import (
    ASSETS,
    BATCHES,
    RECORD_CHANGES,
    REGISTRATIONS,
    RETRAIN_CONFIGS,
    RUNS,
    STATUS_EVENTS,
    TRAINING_ROWS,
    Table,
)
from snaptrain.sources.workspace import Workspace
from snaptrain.training import lines

_REPORT_INPUTS = {
    registration.name_collisions: (REGISTRATIONS,),
    catalog.latest_asset_versions: (ASSETS,),
    catalog.missed_refreshes: (ASSETS,),
    catalog.asset_version_usage: (ASSETS, RUNS),
    catalog.approx_asset_consumers: (RUNS,),
    configs.resolve_config_versions: (RETRAIN_CONFIGS, ASSETS),
    configs.refresh_sets: (RETRAIN_CONFIGS, ASSETS),
    planning.rebind_inputs: (RETRAIN_CONFIGS, RUNS, ASSETS),
    planning.group_coverage: (RETRAIN_CONFIGS, RUNS, ASSETS),
    planning.template_audit: (RETRAIN_CONFIGS, RUNS, STATUS_EVENTS),
    snapshots.snapshot_sizes: (ASSETS, TRAINING_ROWS),
    snapshots.run_input_rows: (RUNS, ASSETS, TRAINING_ROWS),
    changes.version_change_counts: (ASSETS, RECORD_CHANGES),
    changes.version_diff: (ASSETS, RECORD_CHANGES),
    verdicts.failed_runs: (BATCHES, RUNS, STATUS_EVENTS),
    verdicts.timed_out_runs: (BATCHES, RUNS, STATUS_EVENTS),
    verdicts.weekly_refresh_report: (BATCHES, RUNS, STATUS_EVENTS),
    status.run_durations: (RUNS, STATUS_EVENTS),
    status.status_transitions: (STATUS_EVENTS,),
    status.peak_concurrent_runs: (RUNS, STATUS_EVENTS),
    history.stale_models: (RUNS, STATUS_EVENTS, ASSETS),
    history.retrain_latency: (ASSETS, RUNS, STATUS_EVENTS),
    history.group_failure_streaks: (RUNS, STATUS_EVENTS),
    history.duplicate_submissions: (RUNS,),
    lineage.run_lineage: (RUNS,),
    lineage.template_descendants: (RUNS,),
    lines.retrain_gain: (ASSETS, TRAINING_ROWS),
}
REPORTS = {operator.__name__: operator for operator in _REPORT_INPUTS}


def write_report(workspace: Workspace, name: str) -> DataFrame:
    """Run the named report from `REPORTS` and write it to the `<name>_report` table."""
    operator = REPORTS[name]
    report_df = operator(*map(workspace.read, _REPORT_INPUTS[operator]))
    return workspace.replace(
        Table(f"{name}_report", report_df.schema.toDDL()), report_df
    )
