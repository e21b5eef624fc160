"""Test reports on boundary values, nulls and ties against manually computed results."""

import pytest

from snaptrain.queries import (
    SNAPSHOT_TIME,
    catalog,
    history,
    retraining,
    scope,
    snapshots,
    status,
    streams,
)
from tests.rows import (
    MONDAY,
    TIMESTAMP,
    at,
    batch,
    change,
    config,
    entry,
    events,
    example,
    request,
    run,
    values,
)

ONE_MICROSECOND = 1e-6


@pytest.fixture
def report(spark, workspace_with):
    return lambda query, **tables: values(query(spark, workspace_with(**tables).source))


def test_inputs_resolve_by_exact_name_and_version(report):
    paths = {
        "bare": "a",
        "colons": "a:b:1",
        "empty": ":",
        "live": "a:2",
        "null": None,
        "prefix": "a:",
    }

    assert report(
        catalog.resolve_inputs,
        runs=[
            run("r", inputs=paths),
            run("no map", inputs=None),
            run("empty map", inputs={}),
        ],
        assets=[entry("a:b", "1", registered_at=at(days=9)), entry("a", "2", None)],
    ) == [
        ("r", "bare", "a", None, None, False, None, None, None),
        ("r", "colons", "a:b:1", "a:b", "1", True, "pinned", "table", MONDAY),
        ("r", "empty", ":", "", "", False, None, None, None),
        ("r", "live", "a:2", "a", "2", True, "live", "table", None),
        ("r", "null", None, None, None, False, None, None, None),
        ("r", "prefix", "a:", "a", "", False, None, None, None),
    ]


def test_batch_progress_counts_statuses_as_of_report_time(report):
    events_by_run = {
        "just in time": [(1500, "Completed")],
        "stays completed": [(1, "Completed"), (2, "Failed")],
        "failed by seq": [(1, "Running"), (1, "Failed")],
        "too late": [(1500 + ONE_MICROSECOND, "Completed")],
        "unknown again": [(1, "Failed"), (2, None)],
        "canceled": [(1, "Canceled")],
        "silent": [],
    }

    assert report(
        status.batch_progress,
        batches=[batch(1, delay_s=0), batch(2)],
        runs=[run(run_id, batch_id=1) for run_id in events_by_run],
        status_events=[
            event
            for run_id, log in events_by_run.items()
            for event in events(run_id, *log)
        ]
        * 2,
    ) == [(1, 7, 2, 1, 4, True), (2, 0, 0, 0, 0, False)]


def test_consumers_match_by_literal_prefix(report):
    watch_list = [("s", "a."), ("s", "a."), ("t", ""), (None, "a."), ("s", None), None]
    paths = {
        "same": "a.:1",
        "longer": "a.b:1",
        "bare": "a.",
        "case": "A.:1",
        "dot": "ax:1",
    }

    assert report(
        scope.filter_asset_consumers,
        retrain_configs=[
            config(1, watch_list),
            config(2, watch_list[:1]),
            config(3, None),
        ],
        runs=[
            *(
                run(run_id, None, inputs={"s": path, "t": None})
                for run_id, path in paths.items()
            ),
            run("nameless asset", inputs={"t": ":1"}),
        ],
    ) == [
        ("s", "a.", "bare", "a.", False),
        ("s", "a.", "longer", "a.b:1", False),
        ("s", "a.", "same", "a.:1", True),
        ("t", "", "nameless asset", ":1", True),
    ]


def test_rebinding_flags_inputs_that_switch_assets(report):
    watch_list = [
        ("bare", "a"),
        ("longer", "a"),
        ("same", "a"),
        ("twice", "ab"),
        ("twice", "a"),
    ]
    paths = {
        "bare": "a",
        "longer": "ab:9",
        "null": None,
        "other": "a:9",
        "same": "a:9",
        "twice": "ab:9",
    }

    assert report(
        retraining.rebind_inputs,
        retrain_configs=[config(1, watch_list, data_version="2")],
        runs=[run("r", inputs=paths)],
    ) == [
        (1, "model", "bare", "a", "a:2", True, True),
        (1, "model", "longer", "ab:9", "a:2", True, True),
        (1, "model", "null", None, None, False, False),
        (1, "model", "other", "a:9", "a:9", False, False),
        (1, "model", "same", "a:9", "a:2", True, False),
        (1, "model", "twice", "ab:9", "a:2", True, True),
    ]


def test_audit_flags_suspicious_templates(report):
    timestamps = {
        "leap": "20240229235959",
        "noleap": "21000229000000",
        "hour": "20240101240000",
        "second": "20240101000060",
        "year": "00000101000000",
    }

    assert report(
        scope.template_audit,
        retrain_configs=[config(1)],
        runs=[
            *(
                run(group, f"{group}_{timestamp}_x")
                for group, timestamp in timestamps.items()
            ),
            run("listed later", "leap_20240229235959_y", list_pos=2),
            run("hidden", "hour_20240101230000_x", created_at=at(ONE_MICROSECOND)),
        ],
        status_events=events("leap", (0, "Completed"), (1, "Failed"))
        + events("hour", (0, "completed"))
        + events("hidden", (0, "Completed")),
    ) == [
        (1, "hour", "hour", True, False, True, True),
        (1, "leap", "leap", False, True, False, False),
        (1, "noleap", "noleap", True, False, False, True),
        (1, "second", "second", True, False, False, True),
        (1, "year", "year", True, False, False, True),
    ]


def test_coverage_counts_only_configs_with_version(report):
    allow_lists = {1: None, 2: "twice"}

    assert report(
        retraining.group_coverage,
        retrain_configs=[
            *(
                config(n, model_groups=groups, data_version="v")
                for n, groups in allow_lists.items()
            ),
            config(3, model_groups="Upper"),
        ],
        runs=[
            *(
                run(group, f"{group}_{TIMESTAMP}_x")
                for group in ("once", "twice", "Upper")
            ),
            run("out of scope", f"once_{TIMESTAMP}_y", inputs=None, created_at=at(5)),
            run("unnamed", None),
        ],
    ) == [
        ("Upper", 1, MONDAY, 0, "none"),
        ("once", 2, at(5), 1, "single"),
        ("twice", 1, MONDAY, 2, "multiple"),
    ]


def test_name_collisions_require_distinct_sources(report):
    requests = [
        request(1, data_path="a/b"),
        request(2, data_path="a/b/"),
        request(3, data_path="a-b"),
    ]
    requests += [requests[0], request(4, data_path="a/b", requested_at=at(-1))]
    requests += [
        request(5, "x-y"),
        request(6, "x_y"),
        request(7, "x_y", workspace=None),
    ]

    assert report(catalog.name_collisions, registrations=requests) == [
        ("asset", "lake-a-b", 3, 4, 3),
        ("datastore", "x_y", 2, 2, 6),
    ]


def test_only_unused_older_versions_are_retirable(report):
    assert report(
        catalog.asset_version_usage,
        assets=[entry("a", version) for version in ("1", "10", "9")],
        runs=[
            run("two slots", inputs={"s": "a:1", "t": "a:1"}, batch_id=4),
            run("same batch", None, inputs={"s": "a:1"}, batch_id=4, created_at=at(2)),
            run("by hand", inputs={"s": "a:1", "t": "a", "u": None}, created_at=at(1)),
        ],
    ) == [
        ("a", "1", 3, 1, MONDAY, at(2), False),
        ("a", "10", 0, 0, None, None, True),
        ("a", "9", 0, 0, None, None, False),
    ]


def test_refresh_sets_group_assets_transitively_across_configs(report):
    asset_lists = [["c", "b"], ["b", "a", "a"], ["c"], ["alone", None], [None]]
    versions_by_asset = {
        "a": ["10", "9", "99"],
        "b": ["10", "9"],
        "c": ["10", "9", "99"],
    }

    assert report(
        scope.refresh_sets,
        retrain_configs=[
            config(n, [(None, a) for a in names]) for n, names in enumerate(asset_lists)
        ],
        assets=[
            entry(name, version)
            for name, versions in versions_by_asset.items()
            for version in versions
        ],
    ) == [
        ("a", "a", 3, 3, "9"),
        ("alone", "alone", 1, 1, None),
        ("b", "a", 3, 3, "9"),
        ("c", "a", 3, 3, "9"),
    ]


_SNAPSHOT_OFFSET_S = (SNAPSHOT_TIME - MONDAY).total_seconds()
_CHANGES = [
    change(9, 1, "insert", tier="gold"),
    *[change(1, 1, "update", _SNAPSHOT_OFFSET_S, quantity=2)] * 2,
    change(2, 1, "delete", _SNAPSHOT_OFFSET_S + ONE_MICROSECOND),
    change(3, 2, "update", note="lost the tie"),
    change(4, 2, "delete"),
    change(5, 3, "delete"),
    change(6, 3, "DELETE", note="back"),
    change(7, 2, "update", table_uri="other"),
]


def test_keyed_snapshot_keeps_latest_change_per_record(report):
    assert report(snapshots.keyed_snapshot_as_of, record_changes=_CHANGES) == [
        ("keyed", 1, 1, SNAPSHOT_TIME, None, 2, None),
        ("keyed", 3, 6, MONDAY, None, None, "back"),
        ("other", 2, 7, MONDAY, None, None, None),
    ]


def test_live_table_keeps_latest_change_per_record(report):
    assert report(streams.stream_live_table, record_changes=_CHANGES) == [
        ("keyed", 3, 6, MONDAY, None, None, "back"),
        ("other", 2, 7, MONDAY, None, None, None),
    ]


def test_snapshot_sizes_order_versions_by_pinned_timestamp(report):
    pinned_assets = [
        entry("a", "9", at(-ONE_MICROSECOND)),
        entry("a", "2"),
        entry("a", "10"),
        entry("a", "1", at(1)),
    ]

    assert report(
        snapshots.snapshot_sizes,
        assets=[
            *pinned_assets,
            entry("a", "live", None),
            entry("a", "moved", table_uri="empty"),
        ],
        training_rows=[example(1, 1)] * 2
        + [example(None, None, committed_at=at(ONE_MICROSECOND))],
    ) == [
        ("a", "1", "2", 3, 1, 0),
        ("a", "10", "9", 2, 2, 1),
        ("a", "2", "10", 2, 0, 1),
        ("a", "9", None, 0, 0, 3),
    ]


def test_live_input_is_reproducible_until_rows_are_appended(report):
    paths = {
        "early": "a:0",
        "live": "a:live",
        "no rows": "a:moved",
        "pinned": "a:1",
        "unknown": "a:7",
    }
    entries = [
        entry("a", "0", at(-1)),
        entry("a", "1", at(1)),
        entry("a", "live", None),
    ]

    assert report(
        snapshots.run_input_rows,
        runs=[
            run("old", inputs=paths),
            run("new", inputs={"live": "a:live"}, created_at=at(1)),
        ],
        assets=[*entries, entry("a", "moved", table_uri="empty")],
        training_rows=[example(1, 1, model_group=None)] * 2
        + [example(1, 1, committed_at=at(1))],
    ) == [
        ("new", "live", "a", "live", False, 3, 3, True),
        ("old", "early", "a", "0", True, 0, 0, True),
        ("old", "live", "a", "live", False, 2, 3, False),
        ("old", "pinned", "a", "1", True, 3, 3, True),
    ]


def test_weekly_report_averages_wait_time_of_settled_batches_only(report):
    current_week_batches = [
        batch(2),
        batch(3),
        batch(4, config_id=2, started_at=at(-ONE_MICROSECOND, days=7)),
        batch(5),
    ]

    assert report(
        status.weekly_refresh_report,
        batches=[
            batch(1, started_at=at(-ONE_MICROSECOND)),
            *current_week_batches,
            batch(6, delay_s=0),
        ],
        runs=[run(str(batch_id), batch_id=batch_id) for batch_id in (1, 2, 3, 5, 6)],
        status_events=events("2", (100, "Completed")) + events("3", (11, "Failed")),
    ) == [(at(days=-7), 1, 1, 1, 0, 0, 1, None), (MONDAY, 4, 2, 3, 2, 1, 1, 40.0)]


def test_status_transitions_ignore_heartbeats_and_null_statuses(report):
    run_a_events = events(
        "a",
        (0, "Running"),
        (1, None),
        (2, "Running"),
        (3.5, "Failed"),
        (3.5, "Running"),
        (4, "Failed"),
    )
    run_b_events = events("b", (9, "Failed"), (4, "Running"), (0, "Completed"))

    assert report(
        status.status_transitions, status_events=run_a_events * 2 + run_b_events
    ) == [
        ("Completed", "Running", 1, 1, 4.0, 4.0),
        ("Failed", "Running", 1, 1, 0.0, 0.0),
        ("Running", "Failed", 3, 2, 3.0, 5.0),
    ]


def test_retrain_latency_uses_first_completion_per_group(report):
    inputs = {"s": "a:1", "t": "a:1"}
    groups = {"slow": "one", "quick": "one", "early": "two", "odd name": "Three"}
    completion_times = {"slow": 90, "quick": 30.5, "early": 4, "odd name": 99}

    assert report(
        history.retrain_latency,
        assets=[
            entry("a", "1", registered_at=at(10)),
            entry("a", "2"),
            entry("a", "unread"),
        ],
        runs=[
            *(
                run(run_id, f"{group}_{TIMESTAMP}_x", inputs=inputs)
                for run_id, group in groups.items()
            ),
            run("never", f"four_{TIMESTAMP}_x", inputs={"s": "a:1", "t": "a:2"}),
        ],
        status_events=[
            e
            for run_id, t in completion_times.items()
            for e in events(run_id, (t, "Completed"))
        ],
    ) == [("a", "1", 3, 2, -6.0, 20.5), ("a", "2", 1, 0, None, None)]


def test_run_status_uses_first_completion_or_latest_event(report):
    status_events = (
        events("done", (5, "Completed"), (3, "Completed"), (9, "Failed")) * 2
    )
    status_events += events("tied", (1, "Failed"), (1, None), first_seq=63)
    status_events += events("plain", (1, "completed"), first_seq=-1)

    assert report(streams.stream_run_status, status_events=status_events) == [
        ("done", "Completed", at(3), 3, True),
        ("plain", "completed", at(1), 1, False),
        ("tied", None, at(1), 2, True),
    ]
