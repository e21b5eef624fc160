from random import Random

import pytest

from snaptrain.operators import status, verdicts
from snaptrain.plans.errors import JobError
from snaptrain.plans.monitoring import BATCH_VERDICTS, record_verdicts
from snaptrain.sources.tables import BATCHES, RUNS, STATUS_EVENTS
from tests.rows import at, batch, events, run, values

# Each case is (status log per run, expected verdict, expected settled_at offset in seconds)
# for a batch with a 10 s poll interval and a 25 s timeout.
CASES = {
    "no runs": ([], "succeeded", 0),
    "done before the wait": ([[(-5, "Completed")]], "succeeded", 0),
    "second poll": ([[(0, "Running"), (3, "Completed")]], "succeeded", 10),
    "exactly at the last poll": ([[(20, "Completed")]], "succeeded", 20),
    "before the deadline, after the last poll": (
        [[(21, "Completed")]],
        "timed_out",
        None,
    ),
    "failure": ([[(0, "Failed"), (1, "Completed")]], "failed", 0),
    "recovery": (
        [[(0, "Failed"), (5, "Completed")], [(15, "Completed")]],
        "succeeded",
        20,
    ),
    "end meets retry": (
        [[(0, "Failed"), (5, "Running")], [(4, "Completed")]],
        "timed_out",
        None,
    ),
    "completion never seen": ([[(1, "Completed"), (2, "Running")]], "timed_out", None),
    "stays completed": (
        [[(0, "Completed"), (5, "Failed")], [(15, "Completed")]],
        "succeeded",
        20,
    ),
    "canceled": ([[(0, "Canceled")]], "timed_out", None),
    "silent beside a failure": ([[], [(0, "Failed")]], "timed_out", None),
}


def _read_status_tables(workspace):
    return [workspace.read(table) for table in (BATCHES, RUNS, STATUS_EVENTS)]


def _make_workspace(workspace_with, logs_by_batch, timeout_s=25):
    run_logs = [
        (b, f"{b}-{r}", log)
        for b, logs in enumerate(logs_by_batch)
        for r, log in enumerate(logs)
    ]
    return workspace_with(
        batches=[batch(b, timeout_s=timeout_s) for b in range(len(logs_by_batch))],
        runs=[run(run_id, batch_id=b) for b, run_id, _ in run_logs],
        status_events=[
            event for _, run_id, log in run_logs for event in events(run_id, *log)
        ],
    )


def test_batch_verdict_returns_expected_verdict_and_settled_at(workspace_with):
    workspace = _make_workspace(workspace_with, [logs for logs, _, _ in CASES.values()])

    verdicts_df = verdicts.batch_verdict(*_read_status_tables(workspace))
    actual = sorted(values(verdicts_df, "batch_id", "verdict", "settled_at"))
    assert {name: row[1:] for name, row in zip(CASES, actual, strict=True)} == {
        name: (verdict, None if seconds is None else at(seconds))
        for name, (_, verdict, seconds) in CASES.items()
    }


def _simulate_polling(logs, timeout_s):
    run_states = [None] * len(logs)
    for poll_time in range(0, timeout_s + 1, 10):
        for i, log in enumerate(logs):
            visible_events = [
                (t, seq, state) for seq, (t, state) in enumerate(log) if t <= poll_time
            ]
            if visible_events and run_states[i] != "Completed":
                run_states[i] = max(visible_events)[2]
        if all(state in ("Completed", "Failed") for state in run_states):
            return (
                "failed" if "Failed" in run_states else "succeeded",
                at(poll_time),
                run_states.count("Failed"),
            )
    return "timed_out", None, None


def test_verdicts_match_simulated_polling(workspace_with):
    rng = Random(5)
    states = ["Completed", "Completed", "Failed", "Failed", "Running", None]

    def make_random_log():
        n_events = rng.randrange(7)
        return [(rng.randrange(-5, 70), rng.choice(states)) for _ in range(n_events)]

    logs_by_batch = [
        [make_random_log() for _ in range(rng.randrange(4))] for _ in range(1500)
    ]
    workspace = _make_workspace(workspace_with, logs_by_batch, timeout_s=55)

    assert sorted(values(verdicts.batch_verdict(*_read_status_tables(workspace)))) == [
        (b, len(logs), *_simulate_polling(logs, 55))
        for b, logs in enumerate(logs_by_batch)
    ]


def test_failure_statuses_are_configurable_and_strict_mode_raises_after_writing(
    workspace_with,
):
    workspace = _make_workspace(workspace_with, [[[(0, "Canceled")]]])

    with pytest.raises(JobError, match="failed or timed out"):
        record_verdicts(workspace, failures=("Failed", "Canceled"), strict=True)
    assert values(workspace.read(BATCH_VERDICTS)) == [(0, 1, "failed", at(0), 1)]


def test_pending_batch_has_no_verdict(workspace_with):
    workspace = _make_workspace(
        workspace_with, [[[(5, "Completed")]], [[(5, "Running")]]]
    )

    assert values(record_verdicts(workspace, at(15), strict=True), "verdict") == [
        "succeeded"
    ]
    assert values(record_verdicts(workspace, at(26)), "verdict") == [
        "succeeded",
        "timed_out",
    ]


def test_reports_failed_and_timed_out_runs(workspace_with):
    workspace = _make_workspace(
        workspace_with,
        [
            [[(0, "Failed"), (5, "Completed")], [(5, "Failed"), (15, "Completed")]],
            [[(0, "Failed")], [(0, "Queued"), (21, "Running"), (40, "Completed")], []],
        ],
    )

    failed_df = verdicts.failed_runs(*_read_status_tables(workspace))
    assert values(failed_df, "run_id", "settled_at") == [("0-1", at(10))]
    assert values(verdicts.timed_out_runs(*_read_status_tables(workspace))) == [
        ("1-1", 1, "Queued", "Completed", at(40)),
        ("1-2", 1, None, None, None),
    ]


def test_unfinished_runs_excludes_only_completed_runs(workspace_with):
    logs = [[(1, "Completed"), (2, "Running")], [(1, "Running"), (9, "Completed")]]
    workspace = _make_workspace(workspace_with, [[*logs, [(1, "Failed")], []]])

    unfinished_df = status.unfinished_runs(
        *_read_status_tables(workspace), status.batch_start_offset(5)
    )
    assert values(unfinished_df, "run_id", "status") == [
        ("0-1", "Running"),
        ("0-2", "Failed"),
        ("0-3", None),
    ]
