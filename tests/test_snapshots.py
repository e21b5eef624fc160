from unittest.mock import Mock

import pytest

from snaptrain.functions.clock import timestamp_literal
from snaptrain.operators import changes, snapshots
from snaptrain.sources.assets import read_asset, read_delta
from snaptrain.sources.tables import ASSETS, RECORD_CHANGES, RUNS
from tests.rows import MONDAY, at, change, entry, example, run, values


def test_appends_affect_live_assets_but_not_pinned_assets(workspace_with):
    workspace = workspace_with(
        assets=[
            entry("pinned", "1", at(-1)),
            entry("pinned", "2"),
            entry("live", "1", None),
        ],
        training_rows=[example(1, 1), example(1, 1), example(9, 9, table_uri="other")],
    )
    workspace_with(training_rows=[example(2, 2, committed_at=at(1e-6))])

    assert values(read_asset(workspace, "pinned"), "y") == [1, 1]
    assert values(read_asset(workspace, "pinned", "1"), "y") == []
    assert values(read_asset(workspace, "live", "1"), "y") == [1, 1, 2]
    with pytest.raises(LookupError):
        read_asset(workspace, "live", "2")


def test_snapshot_preserves_schema_and_pushes_down_filter(
    workspace_with, capsys, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    runs_df = workspace_with(runs=[run("in"), run("out", created_at=at(1e-6))]).read(
        RUNS
    )

    snapshot_df = snapshots.snapshot_as_of(
        runs_df, timestamp_literal(MONDAY), committed="created_at"
    )

    assert (snapshot_df.schema, values(snapshot_df, "run_id")) == (
        runs_df.schema,
        ["in"],
    )
    snapshot_df.explain()
    assert "LessThanOrEqual(created_at" in capsys.readouterr().out


def test_read_delta_passes_timestamp_as_of_in_utc():
    spark = Mock()
    read_delta(spark, "lake/orders", MONDAY.replace(tzinfo=None))

    option = spark.read.format.return_value.option
    option.assert_called_once_with("timestampAsOf", "2025-03-03T08:00:00+00:00")
    option.return_value.load.assert_called_once_with("lake/orders")


def test_version_diff_reports_only_net_changes(workspace_with):
    change_log = [
        *(
            change(record_id, record_id, "insert", tier="a")
            for record_id in range(1, 5)
        ),
        change(10, 1, "update", 1, tier=None),
        change(11, 2, "delete", 1),
        change(12, 3, "delete", 1),
        change(13, 3, "insert", 2, tier="a"),
        change(15, 5, "delete", 1),
        change(14, 5, "insert", 1, tier="a"),
        change(16, 6, "update", 5, tier="b"),
        change(17, 4, "delete", 6),
    ]
    versions = [
        entry("k", "1", table_uri="keyed"),
        entry("k", "2", at(5), table_uri="keyed"),
    ]
    workspace = workspace_with(assets=versions, record_changes=change_log * 2)
    tables = workspace.read(ASSETS), workspace.read(RECORD_CHANGES)

    assert values(
        changes.version_diff(*tables), "record_id", "change_type", "new_tier"
    ) == [
        (1, "updated", None),
        (2, "deleted", None),
        (6, "inserted", "b"),
    ]
    assert values(changes.version_change_counts(*tables)) == [
        ("k", "1", 4, 4, 0, 0),
        ("k", "2", 4, 1, 1, 1),
    ]
