"""The results of `snaptrain.queries.catalog` in DuckDB SQL."""

from snaptrain.queries.shared_sql import (
    ENTRIES_CTE,
    INPUTS_CTE,
    MERGED_CATALOG_CTE,
    REQUESTS_CTE,
    week_of,
)

REGISTER_DATASETS = (
    f"WITH {REQUESTS_CTE}, {ENTRIES_CTE}, {MERGED_CATALOG_CTE} FROM merged_catalog"
)

REGISTER_PINNED_ASSETS = (
    f"WITH {REQUESTS_CTE}, {ENTRIES_CTE} FROM entries WHERE kind = 'pinned'"
)

REGISTER_LIVE_ASSETS = (
    f"WITH {REQUESTS_CTE}, {ENTRIES_CTE} FROM entries WHERE kind = 'live'"
)

REPAIR_REGISTRATIONS = """
WITH twins AS (
    SELECT left(asset_name, -8) || '-uri' AS asset_name, asset_version, 'live' AS kind, table_uri,
           assets.asset_name AS pinned_name
    FROM assets WHERE assets.kind = 'pinned' AND ends_with(assets.asset_name, '-mltable'))
FROM twins ANTI JOIN assets USING (asset_name, asset_version)
"""

UPSERT_DATASTORES = f"""
WITH {REQUESTS_CTE}
SELECT datastore, storage_account, container, requested_at AS updated_at,
       if(datastore IN (SELECT datastore FROM datastores), 'updated', 'created') AS action
FROM requests
QUALIFY row_number() OVER (PARTITION BY datastore ORDER BY requested_at DESC, request_id DESC) = 1
UNION ALL
SELECT *, 'kept' FROM datastores ANTI JOIN requests USING (datastore)
"""

STAMP_VERSIONS = """
SELECT DISTINCT request_id,
       strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS asset_version,
       strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS as_of_text,
       date_trunc('second', requested_at) AS as_of
FROM registrations
"""

DERIVE_ASSET_NAMES = f"""
WITH {REQUESTS_CTE}
SELECT DISTINCT subscription_id, resource_group, workspace, storage_account, container, data_path,
       datastore, stem || '-mltable' AS pinned_name, stem || '-uri' AS live_name, table_uri
FROM requests
"""

NAME_COLLISIONS = f"""
WITH {REQUESTS_CTE},
claims AS (
    SELECT 'asset' AS name_type, stem AS claimed_name,
           [storage_account, container, data_path] AS source, requested_at, request_id
    FROM requests
    UNION ALL
    SELECT 'datastore', datastore, [storage_account, container], requested_at, request_id
    FROM requests)
SELECT name_type, claimed_name, count(DISTINCT source) AS n_sources, count(*) AS n_requests,
       last(request_id ORDER BY requested_at, request_id) AS last_request_id
FROM claims GROUP BY name_type, claimed_name HAVING n_sources > 1
"""

LATEST_ASSET_VERSIONS = """
SELECT asset_name, asset_version AS latest_version, kind, table_uri, as_of, registered_at,
       count(*) OVER (PARTITION BY asset_name) AS n_versions
FROM assets QUALIFY asset_version = max(asset_version) OVER (PARTITION BY asset_name)
"""

RESOLVE_INPUTS = f"""
WITH {INPUTS_CTE}
SELECT run_id, slot, input_path, asset_name, asset_version, kind IS NOT NULL AS resolved, kind,
       table_uri, as_of
FROM run_inputs LEFT JOIN assets USING (asset_name, asset_version)
"""

MISSED_REFRESHES = f"""
WITH weeks AS (
    SELECT DISTINCT asset_name, {week_of("as_of")} AS week FROM assets WHERE as_of IS NOT NULL),
expected AS (
    SELECT asset_name,
           unnest(generate_series(min(week), (SELECT max(week) FROM weeks), INTERVAL 168 HOUR))
               AS week
    FROM weeks GROUP BY asset_name),
missed AS (
    SELECT asset_name, week,
           (SELECT max(w.week) FROM weeks w WHERE w.asset_name = e.asset_name AND w.week < e.week)
               AS last_seen
    FROM expected e ANTI JOIN weeks USING (asset_name, week))
SELECT asset_name, min(week) AS gap_start, count(*) AS n_weeks,
       max(week) = (SELECT max(week) FROM weeks) AS ongoing
FROM missed GROUP BY asset_name, last_seen
"""

ASSET_VERSION_USAGE = f"""
WITH {INPUTS_CTE}
SELECT asset_name, asset_version, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT batch_id) AS n_batches, min(created_at) AS first_used_at,
       max(created_at) AS last_used_at,
       count(run_id) = 0 AND asset_version < max(asset_version) OVER (PARTITION BY asset_name)
           AS retirable
FROM assets LEFT JOIN run_inputs USING (asset_name, asset_version)
GROUP BY asset_name, asset_version
"""
