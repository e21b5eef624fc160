from snaptrain.operators import history, lineage, status
from snaptrain.plans.monitoring import record_model_versions
from snaptrain.sources.tables import ASSETS, RUNS, STATUS_EVENTS
from tests.rows import INPUTS, at, entry, events, run, values


def _read_runs_and_events(workspace):
    return workspace.read(RUNS), workspace.read(STATUS_EVENTS)


def test_durations_end_at_first_completion(workspace_with):
    log = [
        (1, "Queued"),
        (2.5, "Running"),
        (4, "Failed"),
        (9, "Completed"),
        (12, "Failed"),
    ]
    workspace = workspace_with(
        runs=[run("a"), run("silent")], status_events=events("a", *log) * 2
    )

    assert values(status.run_durations(*_read_runs_and_events(workspace))) == [
        ("a", "Completed", at(2.5), at(9), 2.5, 6.5, 1, True),
        ("silent", None, None, None, None, None, 0, False),
    ]


def test_back_to_back_runs_are_not_concurrent(workspace_with):
    workspace = workspace_with(
        runs=[run(run_id, compute_target="cpu") for run_id in "abcd"],
        status_events=[
            *events("a", (0, "Running"), (2, "Running"), (5, "Completed")),
            *events("b", (5, "Running"), (9, None)),
            *events("c", (7, "Running"), (8, "Failed")),
            *events("d", (0, "Running")),
        ],
    )

    assert values(status.peak_concurrent_runs(*_read_runs_and_events(workspace))) == [
        ("cpu", 2, at(7), 3, 10.0)
    ]


def test_failure_streaks_and_model_versions(workspace_with):
    outcomes = [
        "Failed",
        "Completed",
        "Failed",
        "Canceled",
        "Failed",
        "Completed",
        "Failed",
    ]
    workspace = workspace_with(
        runs=[run(str(i), created_at=at(i), list_pos=-i) for i in range(len(outcomes))],
        status_events=[
            events(str(i), (i, outcome))[0] for i, outcome in enumerate(outcomes)
        ],
        assets=[entry("train", "v1"), entry("train", "v2"), entry("val", "v1")],
    )

    assert values(history.group_failure_streaks(*_read_runs_and_events(workspace))) == [
        ("model", 2, 4, 2, 1)
    ]
    assert values(
        record_model_versions(workspace), "run_id", "model_version", "valid_to"
    ) == [
        ("1", 1, at(5)),
        ("5", 2, None),
    ]
    assert values(
        history.stale_models(*_read_runs_and_events(workspace), workspace.read(ASSETS))
    ) == [("model", "training_data", "5", "train", "v1", "v2", 1)]


def test_detects_duplicate_submissions_regardless_of_input_order(workspace_with):
    workspace = workspace_with(
        runs=[
            run("first", batch_id=1),
            run(
                "again",
                batch_id=2,
                created_at=at(1),
                inputs=dict(reversed(INPUTS.items())),
            ),
            run("by hand"),
            run("other inputs", batch_id=3, inputs=INPUTS | {"more": None}),
        ]
    )

    duplicates = history.duplicate_submissions(workspace.read(RUNS))
    assert values(duplicates) == [("again", "model", 2, "first", 2)]


def test_lineage_handles_purged_parent_and_cycle(workspace_with):
    parents = {
        "a": "purged",
        "b": "a",
        "c": "b",
        "d": "a",
        "loop": "loop",
        "under": "loop",
    }
    rows = [
        run(r, parent_run_id=p, created_at=at(i))
        for i, (r, p) in enumerate(parents.items())
    ]
    runs = workspace_with(runs=rows).read(RUNS)

    assert values(lineage.run_lineage(runs)) == [
        ("a", "a", 0, True),
        ("b", "a", 1, True),
        ("c", "a", 2, True),
        ("d", "a", 1, True),
        ("loop", None, None, None),
        ("under", None, None, None),
    ]
    assert values(lineage.template_descendants(runs)) == [
        ("a", 2, 3, 2, at(3)),
        ("b", 1, 1, 1, at(2)),
    ]
