import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from snaptrain.cli import main
from snaptrain.plans.models import CUSTOM_MODELS, LEARNED_MODELS
from snaptrain.plans.reports import REPORTS
from snaptrain.plans.retraining import RETRAIN_OUTCOMES
from snaptrain.sources.tables import ASSETS, BATCHES
from snaptrain.streaming.status import current_verdicts
from tests.rows import at, batch, config, entry, events, example, request, run, values


@pytest.fixture
def workspace(workspace_with, spark, monkeypatch):
    monkeypatch.setattr("snaptrain.cli.build_session", lambda name: spark)
    return workspace_with(
        registrations=[request(1)],
        retrain_configs=[config(1)],
        assets=[
            entry(name, version)
            for name in ("train", "val")
            for version in ("v1", "v2")
        ],
        runs=[run("a", batch_id=1), run("b", "nodata_20231115120000_x")],
        batches=[batch(1)],
        status_events=events("a", (0, "Canceled")),
        training_rows=[example(0, 1), example(1, 3)],
    )


def _run_cli(workspace, job: str, *options: str) -> int:
    return main([job, workspace.source, workspace.target, *options])


def test_register(workspace):
    assert _run_cli(workspace, "register") == 0
    assert workspace.read(ASSETS).count() == 6


def test_retrain_accepts_version_and_groups(workspace):
    options = [
        "--now",
        "2025-03-10T08:00",
        "--version",
        "v1",
        "--groups",
        "model",
        "--strict",
    ]

    assert _run_cli(workspace, "retrain", *options) == 0
    outcomes = values(workspace.read(RETRAIN_OUTCOMES))
    assert outcomes == [(1, "succeeded", "v1", 1, 0, [], at(days=7))]
    assert max(values(workspace.read(BATCHES), "started_at")) == at(days=7)


def test_exits_nonzero_only_in_strict_mode(workspace):
    assert _run_cli(workspace, "verdicts") == 0
    assert _run_cli(workspace, "verdicts", "--strict") == 1


def test_stream_terminates_after_processing_available_data(workspace):
    assert (
        _run_cli(workspace, "stream-verdicts", "--failures", "Failed", "Canceled") == 0
    )
    assert values(current_verdicts(workspace), "verdict") == ["failed"]


def test_pending_batch_stays_open_between_stream_runs(workspace, workspace_with):
    _run_cli(workspace, "stream-verdicts", "--now", at(5).isoformat())
    assert values(current_verdicts(workspace)) == []

    workspace_with(status_events=events("a", (8, "Completed"), first_seq=1))
    _run_cli(workspace, "stream-verdicts", "--now", at(10).isoformat())
    assert values(current_verdicts(workspace), "verdict") == ["succeeded"]


def test_previous_failures_do_not_fail_new_submission(workspace):
    options = ["--now", at(days=7).isoformat(), "--strict"]

    assert (
        _run_cli(workspace, "wait", *options, "--at", at(3600, days=7).isoformat()) == 0
    )
    assert (
        _run_cli(
            workspace, "verdicts", *options, "--submitted-at", at(days=7).isoformat()
        )
        == 0
    )
    assert (
        _run_cli(workspace, "wait", *options, "--at", at(3601, days=7).isoformat()) == 1
    )


def test_registers_and_trains_on_external_table_in_place(workspace):
    table_options = [
        "--table",
        "own",
        "--location",
        f"{workspace.source}/training_rows.parquet",
    ]
    table_options += ["--commit-column", "committed_at"]

    assert (
        _run_cli(workspace, "register-table", *table_options, "--now", "2025-01-01")
        == 0
    )
    assert (
        _run_cli(workspace, "retrain-table", *table_options, "--now", "2025-06-01") == 0
    )
    assert workspace.read(ASSETS).filter("asset_name LIKE 'own-%'").count() == 4
    saved_models = values(
        workspace.read(LEARNED_MODELS), "asset_version", "n_rows", "status"
    )
    assert saved_models == [("20250601000000", 2, "Failed")]


def test_loads_trainer_from_class_path(workspace):
    trainer_path = "snaptrain.training.trainer:GradientDescentTrainer"

    assert _run_cli(workspace, "train", "--trainer", trainer_path) == 0
    assert values(workspace.read(CUSTOM_MODELS), "group_name") == ["model", "nodata"]


def test_report_includes_job_output(spark, workspace):
    _run_cli(workspace, "register")

    assert _run_cli(workspace, "report", "--name", "latest_asset_versions") == 0
    report_df = spark.read.parquet(workspace.path("latest_asset_versions_report", "*"))
    assert values(report_df, "asset_name", "latest_version") == [
        ("lake-orders-mltable", "20250303080000"),
        ("lake-orders-uri", "20250303080000"),
        ("train", "v2"),
        ("val", "v2"),
    ]


def test_all_jobs_and_reports_run_with_defaults(workspace, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    jobs = re.findall(r"^    ([a-z-]+) ", capsys.readouterr().out, re.MULTILINE)
    commands = [
        [job]
        for job in jobs
        if job not in ("report", "register-table", "retrain-table")
    ]
    commands += [["report", "--name", name] for name in REPORTS]

    def run_isolated(command: list[str]) -> int:
        return _run_cli(
            replace(workspace, target=workspace.path(command[-1])), *command
        )

    assert len(jobs) > 20
    with ThreadPoolExecutor(max_workers=5) as pool:
        assert set(pool.map(run_isolated, commands)) == {0}


def test_unknown_trainer_exits_with_usage_error(workspace, capsys):
    with pytest.raises(SystemExit, match="2"):
        _run_cli(workspace, "retrain", "--trainer", "no.such:Trainer")
    assert "cannot create no.such:Trainer" in capsys.readouterr().err
