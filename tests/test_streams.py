"""The streams end as the batch jobs do, however their input is cut, ordered and interrupted."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from snaptrain.plans.registration import (
    PUBLISHED_VERSIONS,
    REJECTED_REQUESTS,
    register_datasets,
)
from snaptrain.queries import catalog_sql, streams_sql
from snaptrain.sources.tables import ASSETS, BATCHES, DATASTORES, RUNS, STATUS_EVENTS
from snaptrain.sources.workspace import Workspace
from snaptrain.streaming import catalog, data, status
from snaptrain.streaming.runner import Pace
from tests.comparison import assert_matches_sql
from tests.rows import (
    at,
    batch,
    config,
    events,
    example,
    request,
    run,
    values,
    write_tables,
)
from tests.stopping import restart_after_each_commit

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def shuffled_into_files(workspace_with, awkward_tables):
    """The awkward workspace with one table dealt into several files at random."""

    def build(name: str, n_files: int):
        rows = Random(3).sample(awkward_tables[name], len(awkward_tables[name]))
        for part in range(1, n_files):
            workspace_with(**{name: rows[part::n_files]})
        return workspace_with(**awkward_tables | {name: rows[::n_files]})

    return build


def _run_with_restarts(start) -> None:
    _, n_stops = restart_after_each_commit(lambda: start().awaitTermination())
    assert n_stops >= 3


def test_live_table(shuffled_into_files):
    workspace = shuffled_into_files("record_changes", 20)
    _run_with_restarts(lambda: data.merge_changes(workspace, ONE_FILE_PER_BATCH))

    records = data.live_records(workspace)
    assert_matches_sql(records, streams_sql.STREAM_LIVE_TABLE, workspace.source)


def test_new_data_counts(shuffled_into_files):
    workspace = shuffled_into_files("training_rows", 3)
    _run_with_restarts(lambda: data.count_new_data(workspace, ONE_FILE_PER_BATCH))

    assert_matches_sql(
        workspace.read(data.NEW_DATA), streams_sql.STREAM_NEW_DATA, workspace.source
    )


def test_run_status(shuffled_into_files):
    workspace = shuffled_into_files("status_events", 3)
    _run_with_restarts(lambda: status.track_run_status(workspace, ONE_FILE_PER_BATCH))

    statuses = workspace.read(status.RUN_STATUS)
    assert_matches_sql(statuses, streams_sql.STREAM_RUN_STATUS, workspace.source)


def test_verdicts_with_events_in_any_order(shuffled_into_files):
    workspace = shuffled_into_files("status_events", 3)
    _run_with_restarts(lambda: status.watch_batches(workspace, pace=ONE_FILE_PER_BATCH))
    restart_after_each_commit(lambda: status.close_batches(workspace, now=None))

    final = status.current_verdicts(workspace)
    assert_matches_sql(final, streams_sql.STREAM_BATCH_VERDICT, workspace.source)


def test_a_verdict_is_written_once_the_usual_lateness_has_passed(workspace_with):
    workspace = workspace_with(
        batches=[batch(1), batch(2), batch(3)],
        runs=[
            run("quick", batch_id=1),
            run("overtaken", batch_id=2),
            run("silent", batch_id=3),
        ],
    )

    def verdicts_after(*arriving):
        workspace_with(status_events=[event for log in arriving for event in log])
        status.watch_batches(workspace, timedelta(seconds=30)).awaitTermination()
        return values(status.current_verdicts(workspace), "batch_id", "verdict")

    first = events("quick", (5, "Completed")), events(
        "overtaken", (45, "Completed"), first_seq=1
    )
    assert verdicts_after(*first) == [(1, "succeeded")]
    late = events("overtaken", (20, "Failed")), events("unrelated", (130, "Running"))
    assert verdicts_after(*late) == [(1, "succeeded"), (2, "failed")]
    past_the_deadline = events("unrelated", (131, "Running"), first_seq=1)
    assert verdicts_after(past_the_deadline) == [
        (1, "succeeded"),
        (2, "failed"),
        (3, "timed_out"),
    ]


def _get_verdicts_after_arrivals(workspace_with, **arriving):
    workspace = workspace_with(**arriving)
    status.watch_batches(workspace).awaitTermination()
    return values(status.current_verdicts(workspace), "verdict", "settled_at")


def test_a_late_event_corrects_or_takes_back_a_verdict(workspace_with):
    workspace_with(batches=[batch(1)], runs=[run("a", batch_id=1)])
    expected = [
        (events("a", (2, "Running")), []),
        (events("other", (101, None)), [("timed_out", None)]),
        (events("a", (41, "Failed"), first_seq=1), [("failed", at(50))]),
        (events("a", (42, "Completed"), first_seq=2), [("succeeded", at(50))]),
    ]
    for arriving, verdicts in expected:
        assert (
            _get_verdicts_after_arrivals(workspace_with, status_events=arriving)
            == verdicts
        )

    workspace_with(batches=[batch(2, started_at=at(100))], runs=[run("b", batch_id=2)])
    failure = events("b", (101, "Failed")) + events("other", (110, None), first_seq=1)
    assert ("failed", at(110)) in _get_verdicts_after_arrivals(
        workspace_with, status_events=failure
    )
    recovery = events("b", (102, "Running"), first_seq=1)
    assert _get_verdicts_after_arrivals(workspace_with, status_events=recovery) == [
        ("succeeded", at(50))
    ]


def test_events_may_arrive_before_their_run_and_batch(workspace_with):
    early = events("a", (5, "Completed")) + events("b", (15, "Completed"))
    assert (
        _get_verdicts_after_arrivals(
            workspace_with, runs=[run("a", batch_id=1)], status_events=early
        )
        == []
    )

    rows = {"runs": [run("b", batch_id=1)], "batches": [batch(1)]}
    verdicts = _get_verdicts_after_arrivals(
        workspace_with, **rows, status_events=events("other", (999, None))
    )
    assert verdicts == [("succeeded", at(20))]


def test_fresh_events_do_not_time_out_a_backlog_that_is_still_unread(workspace_with):
    workspace = workspace_with(
        batches=[batch(1)],
        runs=[run("a", batch_id=1), run("b", batch_id=1)],
        status_events=events("a", (5, "Completed")),
    )
    fresh = {"run_id": lit("fresh"), "received_at": lit(at(days=9))}
    workspace.append(STATUS_EVENTS, workspace.read(STATUS_EVENTS).withColumns(fresh))
    workspace_with(status_events=events("b", (6, "Completed")))

    status.watch_batches(
        workspace, timedelta(seconds=30), ONE_FILE_PER_BATCH
    ).awaitTermination()
    status.close_batches(workspace, now=None)

    assert values(status.current_verdicts(workspace), "verdict") == ["succeeded"]


def test_a_running_stream_times_out_a_batch_when_the_whole_log_is_silent(
    workspace_with,
):
    now = datetime.now(UTC)
    workspace = workspace_with(
        batches=[
            batch(1, started_at=now, timeout_s=2, delay_s=1),
            batch(2, started_at=now, timeout_s=3600),
        ],
        runs=[run("hangs", batch_id=1), run("has time", batch_id=2)],
    )

    query = status.watch_batches(
        workspace, timedelta(seconds=1), Pace(interval="1 second")
    )
    give_up = time.monotonic() + 120
    try:
        while (
            status.current_verdicts(workspace).isEmpty() and time.monotonic() < give_up
        ):
            query.awaitTermination(1)
    finally:
        query.stop()

    final = status.current_verdicts(workspace)
    assert values(final, "batch_id", "verdict") == [(1, "timed_out")]
    assert len(list(Path(workspace.target).glob("*/*.commit"))) == 1


def test_registration(shuffled_into_files, awkward_tables):
    workspace = shuffled_into_files("registrations", 2)
    _run_with_restarts(lambda: catalog.register_requests(workspace, ONE_FILE_PER_BATCH))

    assets = workspace.read(ASSETS)
    assert_matches_sql(assets, streams_sql.STREAM_REGISTER_DATASETS, workspace.source)
    datastores = f"SELECT * EXCLUDE (action) FROM ({catalog_sql.UPSERT_DATASTORES})"
    assert_matches_sql(workspace.read(DATASTORES), datastores, workspace.source)
    handled = values(workspace.read(PUBLISHED_VERSIONS), "request_id")
    handled += values(workspace.read(REJECTED_REQUESTS), "request_id")
    assert sorted(handled) == sorted(
        {row["request_id"] for row in awkward_tables["registrations"]}
    )


def test_retraining_fires_once_per_config_and_version(
    shuffled_into_files, awkward_tables
):
    workspace = shuffled_into_files("assets", 2)
    _run_with_restarts(
        lambda: catalog.retrain_on_version(workspace, ONE_FILE_PER_BATCH)
    )

    fired = catalog.triggered_runs(workspace)
    firings = fired.select(
        "config_id", "asset_version", "group_name", "parent_run_id", "ready_at"
    )
    assert_matches_sql(firings, streams_sql.STREAM_RETRAIN_ON_VERSION, workspace.source)
    run_ids = values(workspace.read(RUNS), "run_id")
    batch_ids = values(workspace.read(BATCHES), "batch_id")
    n_firings = len(set(values(fired, "config_id", "asset_version")))
    assert (
        len(set(run_ids)) == len(run_ids) == len(awkward_tables["runs"]) + fired.count()
    )
    assert (
        len(set(batch_ids))
        == len(batch_ids)
        == len(awkward_tables["batches"]) + n_firings
    )


def test_twenty_micro_batches_end_as_one_does(spark, tmp_path, awkward_tables):
    def streamed(name, start):
        rows = awkward_tables[name]
        source = tmp_path / start.__name__
        for part in range(20):
            write_tables(source, **{name: rows[part::20]})
        write_tables(source, **awkward_tables | {name: []})
        workspace = Workspace(spark.newSession(), str(source), str(source / "target"))
        start(workspace, pace=ONE_FILE_PER_BATCH).awaitTermination()
        return workspace

    names = ["status_events", "status_events", "registrations", "assets"]
    starts = [status.watch_batches, status.track_run_status]
    starts += [catalog.register_requests, catalog.retrain_on_version]
    with ThreadPoolExecutor() as pool:
        watched, tracked, registered, retrained = pool.map(streamed, names, starts)
    status.close_batches(watched, now=None)

    firing = ["config_id", "asset_version", "group_name", "parent_run_id", "ready_at"]
    results = {
        streams_sql.STREAM_BATCH_VERDICT: status.current_verdicts(watched),
        streams_sql.STREAM_RUN_STATUS: tracked.read(status.RUN_STATUS),
        streams_sql.STREAM_REGISTER_DATASETS: registered.read(ASSETS),
        streams_sql.STREAM_RETRAIN_ON_VERSION: catalog.triggered_runs(retrained).select(
            firing
        ),
    }
    for sql, result in results.items():
        assert_matches_sql(result, sql, watched.source)


def test_retraining_follows_what_the_registration_job_writes(workspace_with):
    workspace = workspace_with(
        registrations=[request(1)],
        retrain_configs=[config(1, [("data", "lake-orders-mltable")])],
        runs=[run("template", inputs={"data": "lake-orders-mltable:v1"})],
    )
    for _ in range(2):
        register_datasets(workspace)
        catalog.retrain_on_version(workspace).awaitTermination()
        for table in ("seen_entries", "firings", "runs"):
            assert len(list(Path(workspace.path(table)).iterdir())) == 1

    clones = workspace.read(RUNS).filter("parent_run_id IS NOT NULL")
    assert values(clones, "inputs") == [
        [("data", "lake-orders-mltable:20250303080000")]
    ]


def test_a_stream_with_an_interval_keeps_running(workspace_with):
    workspace = workspace_with(training_rows=[example(1, 1)])
    query = data.count_new_data(workspace, Pace(interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        workspace_with(training_rows=[example(1, 1)])
        query.processAllAvailable()
    finally:
        query.stop()

    counts = workspace.read(data.NEW_DATA)
    assert values(counts, "asset_version", "n_new_rows") == [("20250303080000", 2)]
