"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The SQL computes each result by brute force, enumerating every pair, poll and snapshot. It
shares no code or algorithms with the Spark jobs, so it serves as an independent check on them.
"""

_RUN_NAME_PATTERN = r"([^\n]*?)_([0-9]{14})_[^\n]*\n?"
_DEFAULT_RUN_NAME_PATTERN = r"[a-z,0-9]{2,}_[0-9]{14}_[^\n]*\n?"


def week_of(timestamp: str) -> str:
    """Return a SQL expression for the latest Monday 08:00 UTC at or before `timestamp`."""
    monday = f"date_trunc('week', (({timestamp}) AT TIME ZONE 'UTC') - INTERVAL 8 HOUR)"
    return f"(({monday} + INTERVAL 8 HOUR) AT TIME ZONE 'UTC')"


def seconds_between(start: str, end: str) -> str:
    """Return a SQL expression for `end` minus `start` in seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT *, replace(container, '-', '_') AS datastore,
           container || '-' || trim(replace(data_path, '/', '-'), '-') AS stem,
           strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS asset_version,
           'azureml://subscriptions/' || subscription_id || '/resourcegroups/' || resource_group
               || '/workspaces/' || workspace || '/datastores/' || replace(container, '-', '_')
               || '/paths/' || data_path AS table_uri
    FROM registrations WHERE COLUMNS(*) IS NOT NULL)"""

ENTRIES_CTE = """
entries AS (
    SELECT stem || suffix AS asset_name, asset_version, kind, table_uri,
           if(kind = 'pinned', date_trunc('second', requested_at), NULL) AS as_of,
           requested_at AS registered_at
    FROM (SELECT *, unnest(['pinned', 'live']) AS kind, unnest(['-mltable', '-uri']) AS suffix
          FROM requests)
    QUALIFY row_number() OVER (
        PARTITION BY stem, kind, asset_version ORDER BY requested_at DESC, request_id DESC) = 1)"""

MERGED_CATALOG_CTE = """
merged_catalog AS (
    FROM entries UNION ALL FROM assets ANTI JOIN entries USING (asset_name, asset_version))"""

INPUTS_CTE = """
run_inputs AS (
    SELECT *,
           if(contains(input_path, ':'), regexp_replace(input_path, ':[^:]*$', ''), NULL)
               AS asset_name,
           if(contains(input_path, ':'), string_split(input_path, ':')[-1], NULL) AS asset_version
    FROM (SELECT run_id, batch_id, created_at, unnest(map_keys(inputs)) AS slot,
                 unnest(map_values(inputs)) AS input_path
          FROM runs))"""

VALIDATED_CONFIGS_CTE = """
checked_configs AS (
    SELECT *,
           CASE WHEN watched IS NULL THEN 'no_watch_list'
                WHEN len([w FOR w IN watched IF w.slot IS NULL OR w.asset IS NULL]) > 0
                    THEN 'bad_watch_entry'
                WHEN timeout_s IS NULL OR timeout_s < 0 THEN 'bad_timeout'
                WHEN delay_s IS NULL OR delay_s < 1 THEN 'bad_delay' END AS problem
    FROM (SELECT *,
                 if(regexp_full_match(refresh_timeout, ' *[+-]?[0-9]{1,9} *'),
                    try_cast(refresh_timeout AS INT), NULL) AS timeout_s,
                 if(regexp_full_match(refresh_delay, ' *[+-]?[0-9]{1,9} *'),
                    try_cast(refresh_delay AS INT), NULL) AS delay_s
          FROM retrain_configs))"""

WATCHED_ASSETS_CTE = """
watches AS (
    SELECT config_id, position, entry.slot AS slot, entry.asset AS asset, n_watched
    FROM (SELECT config_id, unnest(watched) AS entry, generate_subscripts(watched, 1) AS position,
                 len(watched) AS n_watched
          FROM retrain_configs))"""


def common_versions(catalog: str = "assets") -> str:
    """Build a CTE of `catalog` versions that all a config's assets share. Needs `WATCHED_ASSETS_CTE`."""
    return f"""
common_versions AS (
    SELECT config_id, asset_version, max(registered_at) AS ready_at
    FROM watches JOIN {catalog} ON asset_name = asset
    GROUP BY config_id, asset_version, n_watched HAVING count(*) = n_watched)"""


CONFIG_VERSIONS_CTE = f"""{common_versions()},
config_versions AS (
    SELECT config_id, coalesce(data_version, max(asset_version)) AS asset_version
    FROM retrain_configs LEFT JOIN common_versions USING (config_id)
    GROUP BY config_id, data_version)"""

NAMED_RUNS_CTE = f"""
named_runs AS (
    SELECT *, regexp_extract(display_name, '^{_RUN_NAME_PATTERN}$', 1) AS group_name,
           regexp_extract(display_name, '^{_RUN_NAME_PATTERN}$', 2) AS training_ts
    FROM runs WHERE regexp_full_match(display_name, '{_RUN_NAME_PATTERN}'))"""

DEFAULT_RUNS_CTE = f"""
default_runs AS (
    SELECT *, split_part(display_name, '_', 1) AS group_name,
           split_part(display_name, '_', 2) AS training_ts
    FROM runs WHERE regexp_full_match(display_name, '{_DEFAULT_RUN_NAME_PATTERN}'))"""

SCOPES_CTE = f"""{WATCHED_ASSETS_CTE}, {INPUTS_CTE}, {NAMED_RUNS_CTE},
readers AS (
    SELECT config_id, run_id FROM watches JOIN run_inputs USING (slot)
    WHERE starts_with(input_path, asset)
    GROUP BY config_id, run_id, n_watched HAVING count(*) = n_watched
    UNION ALL
    SELECT config_id, run_id FROM retrain_configs JOIN runs ON len(watched) = 0),
listed_groups AS (
    SELECT DISTINCT config_id, group_name
    FROM (SELECT config_id, unnest(string_split(model_groups, ',')) AS entry FROM retrain_configs)
    JOIN (SELECT DISTINCT group_name FROM named_runs) ON try(regexp_full_match(group_name, entry))),
scopes AS (
    SELECT config_id, named_runs.*
    FROM readers JOIN named_runs USING (run_id) JOIN retrain_configs USING (config_id)
    LEFT JOIN (SELECT *, true AS listed FROM listed_groups) USING (config_id, group_name)
    WHERE listed OR (model_groups IS NULL AND regexp_full_match(group_name, '[a-z,0-9]{{2,}}'))),
templates AS (
    FROM scopes
    QUALIFY row_number() OVER (
        PARTITION BY config_id, group_name ORDER BY training_ts DESC, list_pos, run_id) = 1)"""

PLAN_CTE = f"""{SCOPES_CTE}, {CONFIG_VERSIONS_CTE},
plan AS (FROM templates JOIN config_versions USING (config_id) WHERE asset_version IS NOT NULL)"""

LINEAR_FIT_AGGREGATES = """count(x1) AS n_rows, if(min(x1) < max(x1), 'Completed', 'Failed') AS status,
           if(min(x1) < max(x1), regr_slope(y, x1), NULL) AS slope,
           if(min(x1) < max(x1), regr_intercept(y, x1), NULL) AS intercept"""


def planned_lines(catalog: str = "assets") -> str:
    """Build a CTE fitting a linear model per `plan` row on its config's first asset in `catalog`."""
    return f"""
planned_lines AS (
    SELECT config_id, group_name, plan.asset_version, plan.run_id AS parent_run_id, {LINEAR_FIT_AGGREGATES},
           count(entry.table_uri) > 0 AS has_entry
    FROM plan JOIN retrain_configs USING (config_id)
    LEFT JOIN {catalog} entry
        ON entry.asset_name = watched[1].asset AND entry.asset_version = plan.asset_version
    LEFT JOIN (FROM training_rows WHERE isfinite(x1) AND isfinite(y)) r
        ON r.table_uri = entry.table_uri AND model_group = group_name
            AND committed_at <= coalesce(as_of, 'infinity')
    GROUP BY config_id, group_name, plan.asset_version, plan.run_id)"""


COMPLETIONS_CTE = """
completions AS (
    SELECT run_id, min(event_ts) AS completed_at FROM status_events WHERE status = 'Completed'
    GROUP BY run_id)"""

RANKED_ENTRIES_CTE = """
ranked_entries AS (
    SELECT *, row_number() OVER (PARTITION BY asset_name ORDER BY asset_version DESC) AS recency
    FROM assets WHERE as_of IS NOT NULL)"""
