"""Test that the approximate reports stay within their documented error bounds."""

import math
from random import Random

from pyspark.sql.functions import col, create_map, floor, format_string, lit, log2

from snaptrain.operators import catalog, status
from snaptrain.sources.tables import RUNS, STATUS_EVENTS
from tests.rows import TIMESTAMP, events, run, values


def test_duration_quantiles(workspace_with):
    rng = Random(6)
    durations = sorted(rng.randrange(-100, 10**6) / 4 for _ in range(30_000))
    status_events = events("alone", (2700, "Completed")) * 2 + events(
        "no target", (2700, "Completed")
    )
    for index, duration in enumerate(durations):
        status_events += events(
            str(index), (duration + 9, "Completed"), (duration, "Completed")
        )
    workspace = workspace_with(
        runs=[
            *(run(str(i), compute_target="cpu") for i in range(len(durations))),
            run("alone", compute_target=""),
            run("unfinished", compute_target="gpu"),
            run("no target"),
        ],
        status_events=status_events,
    )

    single_run_row, (_, n_runs, n_over, *estimates) = values(
        status.approx_duration_quantiles(
            workspace.read(RUNS), workspace.read(STATUS_EVENTS), 2700
        )
    )

    assert single_run_row == ("", 1, 0, 2700.0, 2700.0, 2700.0)
    assert (n_runs, n_over) == (len(durations), sum(d > 2700 for d in durations))
    for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = math.floor((q - 0.001) * n_runs)
        max_rank = math.ceil((q + 0.001) * n_runs)
        assert durations[min_rank] <= estimate <= durations[max_rank]


def test_consumer_counts(spark):
    # Asset k is read twice by each of 2**k runs, with four runs per group.
    id_col = col("id")
    path = format_string("asset:%d:v%d", floor(log2(id_col + 0.5)), id_col % 3)
    runs_df = spark.range(4, 2**17).select(
        id_col.cast("string").alias("run_id"),
        format_string(f"g%d_{TIMESTAMP}_x", floor(id_col / 4)).alias("display_name"),
        create_map(lit("one"), path, lit("two"), path).alias("inputs"),
    )

    estimates = values(catalog.approx_asset_consumers(runs_df))

    assert len(estimates) == 15
    for name, n_inputs, n_runs, n_groups in estimates:
        expected_runs = 2 ** int(name.removeprefix("asset:"))
        assert n_inputs == 2 * expected_runs
        assert abs(n_runs - expected_runs) <= 0.03 * expected_runs
        assert abs(n_groups - expected_runs / 4) <= 0.03 * expected_runs / 4


def test_consumer_counts_include_only_versioned_paths_and_default_groups(
    workspace_with,
):
    inputs = {"a": "asset:1", "b": "unversioned", "c": None, "d": ":"}
    consumer_runs = [
        run("1", None, inputs=inputs),
        run("2", f"Up_{TIMESTAMP}_x", inputs=inputs),
    ]
    workspace = workspace_with(runs=[*consumer_runs, run("3", inputs=None)])

    consumers_df = catalog.approx_asset_consumers(workspace.read(RUNS))
    assert values(consumers_df) == [("", 2, 2, 0), ("asset", 2, 2, 0)]
