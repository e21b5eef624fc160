from unittest.mock import patch

import pytest

from snaptrain.plans import exchange
from snaptrain.sources.listings import write_listing
from snaptrain.sources.tables import RUNS, TRAINING_ROWS
from tests.comparison import assert_dataframes_equal
from tests.rows import at, entry, example, run, values
from tests.stopping import Stopped


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_listing_round_trip_is_lossless(workspace_with, awkward_tables, file_format):
    edge_cases = [
        run("big", list_pos=2**63 - 1, run_settings="\0\r\n" * 9000),
        run(None),
    ]
    workspace = workspace_with(runs=awkward_tables["runs"] + edge_cases)
    runs = workspace.read(RUNS)
    write_listing(runs, workspace.path("listing"), file_format)

    loaded = exchange.load_listing(workspace, workspace.path("listing"), file_format)

    assert_dataframes_equal(loaded, runs.dropna(subset="run_id"))
    assert values(workspace.read(exchange.REJECTED_RECORDS), "problem") == ["no_run_id"]


def test_invalid_lines_are_quarantined(workspace_with, tmp_path):
    # Synthetic records, intentionally malformed.
    malformed = [
        '{"run_id": "cut',
        "not json",
        '{"run_id": "b", "list_pos": "x"}',
        "[1]",
    ]
    missing_id = ['{"list_pos": 3}', '{"run_id": null}']
    valid = '{"run_id": "a", "created_at": "2025-03-03T09:00:00+01:00", "unknown": 1}'
    (tmp_path / "listing.json").write_text(
        "\n".join([*malformed, "", valid, *missing_id])
    )
    workspace = workspace_with()

    loaded = exchange.load_listing(workspace, str(tmp_path / "listing.json"))

    assert values(loaded, "run_id", "created_at") == [("a", at())]
    assert set(values(workspace.read(exchange.REJECTED_RECORDS))) == {
        *(("unreadable", line) for line in malformed),
        *(("no_run_id", line) for line in missing_id),
    }


def test_export_is_published_atomically_with_manifest(workspace_with):
    workspace = workspace_with(
        assets=[
            entry("a/b", "1"),
            entry("empty", "1", at(-1)),
            entry("live", "1", None),
        ],
        training_rows=[example(float("nan"), None)] * 2
        + [example(1, 1, committed_at=at(1))],
    )
    manifest = exchange.export_latest_snapshots(workspace)
    assert values(manifest, "asset_name", "n_rows", "last_commit") == [
        ("a/b", 2, at()),
        ("empty", 0, None),
    ]

    workspace_with(assets=[entry("a/b", "2", at(1))])
    with patch.object(
        exchange, "snapshot_manifest", side_effect=Stopped
    ), pytest.raises(Stopped):
        exchange.export_latest_snapshots(workspace)
    assert [
        exchange.read_export(workspace, "a/b", version).count() for version in "12"
    ] == [2, 0]

    exchange.export_latest_snapshots(workspace)
    assert_dataframes_equal(
        exchange.read_export(workspace, "a/b", "2"), workspace.read(TRAINING_ROWS)
    )


def test_small_asset_is_exported_to_at_most_two_files(workspace_with, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [f"asset{i}" for i in range(40)]
    for row_id in range(4):
        workspace_with(
            training_rows=[example(1, 1, table_uri=n, row_id=row_id) for n in names]
        )
    workspace = workspace_with(
        assets=[entry(name, "1", table_uri=name) for name in names]
    )

    exchange.export_latest_snapshots(workspace)

    asset_files = workspace.read(exchange.EXPORTED_ROWS).selectExpr(
        "asset_name", "input_file_name() AS file"
    )
    assert len(set(values(asset_files, "file"))) > 2
    assert (
        max(values(asset_files.distinct().groupBy("asset_name").count(), "count")) <= 2
    )
