import re
from dataclasses import replace

import pytest

from snaptrain.plans import monitoring, retraining, submission
from snaptrain.plans.errors import JobError
from snaptrain.plans.submission import Submission
from snaptrain.queries import retraining as queries
from snaptrain.queries.retraining_sql import SUBMITTED_RUNS_WITHOUT_IDS
from snaptrain.sources.tables import ASSETS, BATCHES, RUNS, STATUS_EVENTS
from tests.comparison import assert_matches_sql
from tests.rows import (
    INPUTS,
    TIMESTAMP,
    URI,
    at,
    batch,
    config,
    entry,
    events,
    example,
    request,
    run,
    values,
)
from tests.stopping import restart_after_each_commit

NOW = at(days=7)
UPDATED_INPUTS = {"training_data": "train:v2", "validation_data": "val:v2"}


@pytest.fixture
def workspace(workspace_with):
    return workspace_with(
        retrain_configs=[
            config(1, model_groups="model"),
            config(2),
            config(3, refresh_delay="0"),
            config(4, [("training_data", "unread")]),
            config(5, [("training_data", "tr")]),
        ],
        runs=[
            run(
                "template",
                inputs=INPUTS | {"training_data": "train_old:v1", "lookup": None},
                list_pos=40,
                batch_id=70,
                experiment="sales",
                run_settings="{}",
            ),
            run("without data", f"nodata_{TIMESTAMP}_x"),
        ],
        batches=[batch(7)],
        assets=[
            entry(name, version)
            for name in ("train", "val")
            for version in ("v1", "v2")
        ],
        training_rows=[
            example(0, 1),
            example(1, 3),
            example(2, 99, committed_at=at(1)),
        ],
    )


def test_cloned_run_rebinds_inputs_and_keeps_template_settings(workspace):
    submission.submit_runs(workspace, Submission(NOW, groups="model"))

    new_batches = values(
        workspace.read(BATCHES).filter("batch_id > 70").drop("batch_id")
    )
    assert new_batches == [(1, "v2", NOW, 3600, 30), (2, "v2", NOW, 3600, 30)]
    clones = workspace.read(RUNS).filter("list_pos > 40").collect()
    assert len({clone.batch_id for clone in clones}) == len(clones) == 2
    for clone in clones:
        assert re.fullmatch("model_20250310080000_[0-9a-zA-Z]{6}", clone.display_name)
        assert clone.inputs == UPDATED_INPUTS | {"lookup": None}
        assert clone.parent_run_id == "template"
        assert (clone.experiment, clone.compute_target, clone.run_settings) == (
            "sales",
            None,
            "{}",
        )


def test_submitted_runs_match_sql_and_get_unique_ids(
    spark, awkward_dir, awkward_tables
):
    submitted_df = queries.submit_runs(spark, awkward_dir)

    id_columns = ("run_id", "list_pos", "batch_id")
    assert_matches_sql(
        submitted_df.drop(*id_columns), SUBMITTED_RUNS_WITHOUT_IDS, awkward_dir
    )
    run_ids, positions, batch_ids, config_ids = zip(
        *values(submitted_df, *id_columns, "config_id")
    )
    existing_runs = awkward_tables["runs"]
    assert len(set(run_ids) - {row["run_id"] for row in existing_runs}) == len(run_ids)
    assert len(set(positions)) == len(positions)
    assert min(positions) > max(row["list_pos"] for row in existing_runs)
    assert min(batch_ids) > max(
        row["batch_id"] or 0 for row in existing_runs + awkward_tables["batches"]
    )
    assert (
        len(set(batch_ids))
        == len(set(config_ids))
        == len(set(zip(batch_ids, config_ids)))
    )


def test_retraining_records_outcome_per_config_across_restarts(workspace, caplog):
    outcomes_df, n_restarts = restart_after_each_commit(
        lambda: retraining.retrain_models(workspace, Submission(NOW))
    )

    assert n_restarts == 8
    assert values(outcomes_df) == [
        (1, "succeeded", "v2", 1, 0, []),
        (2, "failed", "v2", 2, 1, ["nodata"]),
        (3, "invalid_config", None, 0, 0, []),
        (4, "no_scope", None, 0, 0, []),
        (5, "no_version", None, 0, 0, []),
    ]
    assert values(
        workspace.read(retraining.RUN_MODELS), "config_id", "slope", "intercept"
    ) == [
        (1, 2.0, 1.0),
        (2, 2.0, 1.0),
        (2, None, None),
    ]
    assert [
        workspace.read(table).count() for table in (RUNS, BATCHES, STATUS_EVENTS)
    ] == [5, 3, 3]
    assert (
        values(workspace.read(retraining.RETRAIN_OUTCOMES), "submitted_at") == [NOW] * 5
    )
    assert "nodata_20250310080000_" in caplog.text
    verdicts_df = monitoring.record_verdicts(workspace).filter("batch_id > 70")
    assert values(verdicts_df, "verdict", "settled_at") == [
        ("failed", NOW),
        ("succeeded", NOW),
    ]
    with pytest.raises(JobError, match="did not succeed"):
        retraining.retrain_models(workspace, Submission(NOW), strict=True)


def test_submission_clones_runs_from_previous_submission(workspace):
    first_submission = Submission(NOW, version="v1", groups="mod.*")
    first_run_ids = values(
        submission.submit_runs(workspace, first_submission), "run_id"
    )
    second_runs_df = submission.submit_runs(
        workspace, replace(first_submission, now=at(days=14), version="v9")
    )

    assert set(values(second_runs_df, "parent_run_id")) <= set(first_run_ids)
    assert values(second_runs_df, "config_id", "asset_version") == [
        (1, "v9"),
        (2, "v9"),
        (5, "v9"),
    ]
    unique_keys = [("run_id", RUNS, 8), ("list_pos", RUNS, 8), ("batch_id", BATCHES, 7)]
    for column, table, n_rows in unique_keys:
        assert len(set(values(workspace.read(table), column))) == n_rows


def test_refresh_cycle_retrains_on_newly_registered_version(workspace_with):
    uri = f"{URI}/lake/paths/orders"
    watch_list = [("data", "lake-orders-mltable")]
    workspace = workspace_with(
        registrations=[request(1)],
        assets=[entry("lake-orders-mltable", "v1"), entry("stale", "v1")],
        retrain_configs=[
            config(1, watch_list, data_version="v1"),
            config(2, [*watch_list, ("more", "stale")]),
        ],
        runs=[
            run(
                "template",
                inputs={"data": "lake-orders-mltable:v1", "more": "stale:v1"},
            )
        ],
        training_rows=[
            example(x1, y, table_uri=uri, committed_at=at(offset_s))
            for x1, y, offset_s in [(0, 1, -5), (1, 3, 0), (2, 99, 1e-6)]
        ],
    )

    result_df, _ = restart_after_each_commit(
        lambda: retraining.refresh_cycle(workspace, NOW, strict=True)
    )

    assert values(
        result_df, "config_id", "asset_version", "n_rows", "slope", "verdict"
    ) == [(1, "20250303080000", 2, 2.0, "succeeded")]
    row_counts = [
        workspace.read(table).count()
        for table in (ASSETS, RUNS, BATCHES, STATUS_EVENTS)
    ]
    assert row_counts == [4, 2, 1, 1]


def test_resume_submits_only_missing_groups_using_templates_as_of_batch_start(
    workspace_with,
):
    # The second entry rebinds the slot to a path that no longer matches the first entry.
    conflicting_watch_list = [("training_data", "train"), ("training_data", "tr")]
    workspace = workspace_with(
        retrain_configs=[
            config(1),
            config(2, conflicting_watch_list, model_groups="left"),
        ],
        batches=[
            batch(1, asset_version="v2"),
            batch(2, config_id=2),
            batch(3, asset_version=None),
        ],
        runs=[
            run("submitted", f"done_{TIMESTAMP}_x", batch_id=1),
            run("then", f"left_{TIMESTAMP}_x"),
            run("since", "left_20250401000000_x", created_at=at(1)),
            run("new group", f"young_{TIMESTAMP}_x", created_at=at(1)),
        ],
    )

    submitted_df = submission.resume_batches(workspace, at(-1))

    assert sorted(
        (row.batch_id, row.parent_run_id, row.inputs) for row in submitted_df.collect()
    ) == [
        (1, "then", UPDATED_INPUTS),
        (2, "then", INPUTS | {"training_data": "tr:v1"}),
    ]
    assert values(submission.resume_batches(workspace, NOW)) == []
    assert workspace.read(RUNS).count() == 6


def test_submit_and_wait_monitors_only_its_own_submission(
    workspace, workspace_with, caplog
):
    current_submission = Submission(NOW)
    week_s = 7 * 24 * 3600

    def poll_batches(offset_s, strict=False):
        batches_df = monitoring.submit_and_wait(
            workspace, current_submission, at(offset_s, days=7), strict=strict
        )
        return values(
            batches_df, "config_id", "verdict", "failed_groups", "pending_groups"
        )

    assert poll_batches(0, True) == [
        (1, "waiting", [], ["model"]),
        (2, "waiting", [], ["model", "nodata"]),
    ]
    terminal_events = {(1, "model"): (31, "Completed"), (2, "nodata"): (1, "Failed")}
    for row in workspace.read(submission.SUBMISSIONS).collect():
        offset_s, status = terminal_events.get(
            (row.config_id, row.group_name), (61, "Completed")
        )
        workspace_with(status_events=events(row.run_id, (week_s + offset_s, status)))

    assert poll_batches(60, True) == [
        (1, "succeeded", [], []),
        (2, "waiting", ["nodata"], ["model"]),
    ]
    assert values(workspace.read(monitoring.BATCH_VERDICTS), "verdict") == ["succeeded"]
    with pytest.raises(JobError, match="failed or timed out: 1,"):
        poll_batches(90, strict=True)
    assert values(workspace.read(monitoring.BATCH_VERDICTS), "verdict") == [
        "failed",
        "succeeded",
    ]
    assert "nodata_20250310080000_" in caplog.text
    assert workspace.read(RUNS).count() == 5


def test_retry_submits_only_groups_that_never_completed(workspace_with):
    workspace = workspace_with(
        retrain_configs=[config(1, data_version="ignored"), config(2)],
        batches=[
            batch(1),
            batch(2, asset_version="v2"),
            batch(3, config_id=2, timeout_s=7 * 86400),
        ],
        runs=[
            *(
                run(group, f"{group}_{TIMESTAMP}_x", batch_id=2)
                for group in ("late", "failed", "silent")
            ),
            run("earlier batch", f"old_{TIMESTAMP}_x", batch_id=1),
            run("still has time", f"open_{TIMESTAMP}_x", batch_id=3),
            run("newest", "failed_20250401000000_x"),
        ],
        status_events=events("late", (999, "Completed"))
        + events("failed", (1, "Failed")),
    )

    retried_df, _ = restart_after_each_commit(
        lambda: submission.retry_failed_groups(workspace, NOW)
    )

    retried_rows = values(
        retried_df, "group_name", "failed_batch_id", "parent_run_id", "inputs"
    )
    expected_inputs = list(UPDATED_INPUTS.items())
    assert retried_rows == [
        ("failed", 2, "newest", expected_inputs),
        ("silent", 2, "silent", expected_inputs),
    ]
    assert values(workspace.read(BATCHES).filter("batch_id > 3"), "started_at") == [NOW]
    assert workspace.read(RUNS).count() == 8
    rerun_df = submission.retry_failed_groups(workspace, at(-1, days=7))
    assert (
        values(rerun_df, "group_name", "failed_batch_id", "parent_run_id", "inputs")
        == retried_rows
    )
