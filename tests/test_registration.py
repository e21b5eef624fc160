from datetime import UTC, datetime

from snaptrain.operators import catalog, registration
from snaptrain.plans import registration as jobs
from snaptrain.sources.tables import ASSETS, DATASTORES, REGISTRATIONS
from tests.rows import MONDAY, URI, at, entry, request, values
from tests.stopping import restart_after_each_commit


def test_version_is_utc_request_time_truncated_to_seconds(workspace_with):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    requests = [request(1, requested_at=at(0.9)), request(2, requested_at=dst_gap_time)]
    workspace = workspace_with(registrations=requests * 2)

    assert values(registration.stamp_versions(workspace.read(REGISTRATIONS))) == [
        (1, "20250303080000", "2025-03-03T08:00:00Z", MONDAY),
        (2, "20250309023000", "2025-03-09T02:30:00Z", dst_gap_time),
    ]


def test_asset_names_are_derived_from_container_and_path(workspace_with):
    paths = ["/leading/middle/trailing/", "-a//b-/", "/"]
    requests = [
        request(request_id, "my-lake", path) for request_id, path in enumerate(paths)
    ]
    workspace = workspace_with(registrations=requests)

    names = registration.derive_asset_names(workspace.read(REGISTRATIONS))
    assert values(names, "pinned_name", "live_name", "table_uri") == [
        (
            f"my-lake-{slug}-mltable",
            f"my-lake-{slug}-uri",
            f"{URI}/my_lake/paths/{path}",
        )
        for slug, path in zip(["", "a--b", "leading-middle-trailing"], reversed(paths))
    ]


def test_registration_writes_both_entries_and_quarantines_incomplete_requests(
    workspace_with,
):
    workspace = workspace_with(
        registrations=[
            request(1, data_path="a/b", requested_at=at(0.5)),
            request(2, data_path="a-b", requested_at=at(0.2)),
            request(3, container=None, workspace=None),
        ],
        assets=[entry("lake-a-b-uri", "20250303080000", None), entry("other", "1")],
    )

    published = jobs.register_datasets(workspace)

    latest_uri = f"{URI}/lake/paths/a/b"
    assert values(
        workspace.read(ASSETS), "asset_name", "kind", "table_uri", "as_of"
    ) == [
        ("lake-a-b-mltable", "pinned", latest_uri, MONDAY),
        ("lake-a-b-uri", "live", latest_uri, None),
        ("other", "pinned", "table", MONDAY),
    ]
    assert values(workspace.read(DATASTORES)) == [("lake", "account", "lake", at(0.5))]
    assert values(published, "request_id") == [1, 2]
    assert values(
        workspace.read(jobs.REJECTED_REQUESTS), "request_id", "missing_settings"
    ) == [(3, ["workspace", "container"])]


def test_version_is_published_only_after_catalog_entries(workspace_with):
    workspace = workspace_with(registrations=[request(1), request(2, container=None)])
    tables = (DATASTORES, ASSETS, jobs.PUBLISHED_VERSIONS)
    row_counts = []

    def register():
        row_counts.append([workspace.read(table).count() for table in tables])
        jobs.register_datasets(workspace)

    restart_after_each_commit(register)

    assert row_counts == [[0, 0, 0], [0, 0, 0], [1, 0, 0], [1, 2, 0], [1, 2, 1]]
    assert [workspace.read(t).count() for t in (*tables, jobs.REJECTED_REQUESTS)] == [
        1,
        2,
        1,
        1,
    ]


def test_datastore_upsert_is_idempotent(workspace_with):
    existing = [
        {"datastore": name, "updated_at": at(days=9)} for name in ("a_b", "by_hand")
    ]
    workspace = workspace_with(
        registrations=[request(1, "a_b"), request(2, "a-b"), request(3, "new")],
        datastores=existing,
    )

    valid_requests = registration.filter_valid_requests(workspace.read(REGISTRATIONS))
    merged = jobs.upsert_datastores(workspace, valid_requests)
    after_first_upsert = values(workspace.read(DATASTORES))
    jobs.upsert_datastores(workspace, valid_requests)

    assert values(merged, "datastore", "container", "action") == [
        ("a_b", "a-b", "updated"),
        ("by_hand", None, "kept"),
        ("new", "new", "created"),
    ]
    assert (
        values(workspace.read(DATASTORES))
        == after_first_upsert
        == values(merged.drop("action"))
    )


def test_repair_adds_missing_live_entries_once(workspace_with):
    existing = [
        entry("a-mltable", "1"),
        entry("a-mltable", "2"),
        entry("a-uri", "2", None),
    ]
    workspace = workspace_with(assets=[*existing, entry("b-uri", "1", None)])

    added = jobs.repair_registrations(workspace, at(days=1))

    assert values(added) == [
        ("a-uri", "1", "live", "table", None, at(days=1), "a-mltable")
    ]
    assert values(jobs.repair_registrations(workspace, at(days=2))) == []
    assert workspace.read(ASSETS).count() == 5


def test_versions_are_ordered_lexicographically(workspace_with):
    workspace = workspace_with(assets=[entry("a", "10", at(days=1)), entry("a", "9")])

    latest = catalog.latest_asset_versions(workspace.read(ASSETS))
    assert values(latest, "latest_version", "as_of", "n_versions") == [("9", MONDAY, 2)]


def test_week_starts_at_monday_refresh_time(workspace_with):
    workspace = workspace_with(
        assets=[
            entry("a", "1", at(-1)),
            entry("a", "2", at(days=14)),
            entry("b", "1", at(days=7)),
        ]
    )

    assert values(catalog.missed_refreshes(workspace.read(ASSETS))) == [
        ("a", MONDAY, 2, False),
        ("b", at(days=14), 1, True),
    ]


def test_source_entries_added_after_registration_are_visible(workspace_with):
    workspace = workspace_with(
        registrations=[request(1)], assets=[entry("earlier", "1")]
    )
    jobs.register_datasets(workspace)
    workspace_with(
        assets=[entry("later", "1")],
        datastores=[{"datastore": "new", "updated_at": at()}],
    )

    names = ["earlier", "lake-orders-mltable", "lake-orders-uri"]
    assert values(workspace.read(jobs.MERGED_CATALOG), "asset_name") == names
    assert values(workspace.read(ASSETS), "asset_name") == [*names, "later"]
    assert values(workspace.read(DATASTORES), "datastore") == ["lake", "new"]
