"""The results of `snaptrain.queries.scope` in DuckDB SQL."""

from snaptrain.queries.shared_sql import (
    VALIDATED_CONFIGS_CTE,
    COMPLETIONS_CTE,
    CONFIG_VERSIONS_CTE,
    DEFAULT_RUNS_CTE,
    INPUTS_CTE,
    NAMED_RUNS_CTE,
    SCOPES_CTE,
    WATCHED_ASSETS_CTE,
)

VALIDATE_CONFIGS = f"""
WITH {VALIDATED_CONFIGS_CTE}
SELECT config_id, timeout_s, delay_s, len(watched)::INT AS n_watched, problem,
       problem IS NULL AS is_valid
FROM checked_configs
"""

RESOLVE_CONFIG_VERSIONS = f"""
WITH {WATCHED_ASSETS_CTE}, {CONFIG_VERSIONS_CTE}
SELECT config_id, v.asset_version,
       CASE WHEN data_version IS NOT NULL THEN 'given'
            WHEN v.asset_version IS NOT NULL THEN 'latest' ELSE 'none' END AS origin,
       count(c.asset_version) AS n_common,
       coalesce(bool_or(c.asset_version = v.asset_version), false) AS is_registered
FROM retrain_configs JOIN config_versions v USING (config_id)
LEFT JOIN common_versions c USING (config_id)
GROUP BY config_id, v.asset_version, data_version
"""

REFRESH_SETS = f"""
WITH RECURSIVE {WATCHED_ASSETS_CTE},
links AS (
    SELECT DISTINCT a.asset, b.asset AS other FROM watches a JOIN watches b USING (config_id)
    WHERE a.asset IS NOT NULL AND b.asset IS NOT NULL),
reach AS (
    FROM links
    UNION
    SELECT reach.asset, links.other FROM reach JOIN links ON links.asset = reach.other),
members AS (SELECT asset, min(other) AS set_id FROM reach GROUP BY asset),
sizes AS (
    SELECT set_id, count(DISTINCT asset) AS n_assets, count(DISTINCT config_id) AS n_configs
    FROM members JOIN watches USING (asset) GROUP BY set_id),
shared AS (
    SELECT set_id, asset_version
    FROM members JOIN sizes USING (set_id) JOIN assets ON asset_name = asset
    GROUP BY set_id, asset_version, n_assets HAVING count(*) = n_assets)
SELECT asset, set_id, n_assets, n_configs, max(asset_version) AS common_version
FROM members JOIN sizes USING (set_id) LEFT JOIN shared USING (set_id) GROUP BY ALL
"""

SCAN_RUNS = """
SELECT run_id, list_pos, display_name,
       list_sort([concat_ws('=', e.key, e.value) FOR e IN map_entries(inputs)]) AS input_list,
       created_at, parent_run_id, batch_id, experiment, compute_target, run_settings
FROM runs
"""

PARSE_RUN_NAMES = f"""
WITH {NAMED_RUNS_CTE}, {DEFAULT_RUNS_CTE}
SELECT run_id, group_name, training_ts,
       run_id IN (SELECT run_id FROM default_runs) AS is_default_group
FROM named_runs
"""

FILTER_RUN_NAMES = f"""
WITH {DEFAULT_RUNS_CTE} SELECT run_id, display_name, group_name, training_ts FROM default_runs
"""

FILTER_MODEL_GROUPS = f"""
WITH {SCOPES_CTE}
SELECT config_id, run_id, group_name, training_ts
FROM listed_groups JOIN named_runs USING (group_name)
"""

FILTER_ASSET_CONSUMERS = f"""
WITH {WATCHED_ASSETS_CTE}, {INPUTS_CTE}
SELECT DISTINCT slot, asset, run_id, input_path, asset_name IS NOT DISTINCT FROM asset AS same_asset
FROM watches JOIN run_inputs USING (slot) WHERE starts_with(input_path, asset)
"""

FILTER_ALL_ASSETS = f"""
WITH {SCOPES_CTE} SELECT config_id, run_id, display_name FROM readers JOIN runs USING (run_id)
"""

FILTER_IN_SCOPE = (
    f"WITH {SCOPES_CTE} SELECT config_id, run_id, group_name, training_ts FROM scopes"
)

SCOPE_COUNTS = f"""
WITH {SCOPES_CTE}
SELECT config_id, (SELECT count(*) FROM runs) AS n_listed, count(run_id) AS n_in_scope,
       count(DISTINCT group_name) AS n_groups, count(run_id) = 0 AS is_empty
FROM retrain_configs LEFT JOIN scopes USING (config_id) GROUP BY config_id
"""

LATEST_RUN_PER_GROUP = f"""
WITH {SCOPES_CTE}
SELECT config_id, group_name, t.run_id, t.display_name, t.training_ts, count(*) AS n_candidates
FROM templates t JOIN scopes USING (config_id, group_name) GROUP BY ALL
"""

TEMPLATE_AUDIT = f"""
WITH {SCOPES_CTE}, {COMPLETIONS_CTE}
SELECT config_id, group_name, t.run_id,
       starts_with(t.training_ts, '0000') OR t.training_ts IS DISTINCT FROM
           strftime(try_strptime(t.training_ts, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') AS bad_timestamp,
       bool_or(s.training_ts = t.training_ts AND s.run_id <> t.run_id) AS tied,
       bool_or(s.created_at > t.created_at) AS hides_later_run,
       t.run_id NOT IN (SELECT run_id FROM completions) AS never_completed
FROM templates t JOIN scopes s USING (config_id, group_name)
GROUP BY config_id, group_name, t.run_id, t.training_ts
"""
