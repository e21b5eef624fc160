"""The results of `snaptrain.queries.retraining` in DuckDB SQL."""

from snaptrain.queries.shared_sql import (
    VALIDATED_CONFIGS_CTE,
    ENTRIES_CTE,
    MERGED_CATALOG_CTE,
    PLAN_CTE,
    REQUESTS_CTE,
    SCOPES_CTE,
    common_versions,
    planned_lines,
)

_NEW_RUN_NAME_EXPR = """group_name || '_20250707080000_'
           || left(md5(concat_ws(':', config_id, run_id, asset_version)), 6)"""

_REBOUND_INPUTS_CTE = """
rebound AS (
    SELECT config_id, group_name, slot, input_path AS old_path,
           coalesce(asset || ':' || plan.asset_version, input_path) AS new_path,
           asset IS NOT NULL AS is_watched,
           asset IS NOT NULL AND asset_name IS DISTINCT FROM asset AS redirected
    FROM plan JOIN run_inputs USING (run_id)
    LEFT JOIN (SELECT config_id, slot, arg_max(asset, position) AS asset FROM watches GROUP BY ALL)
        USING (config_id, slot)),
clones AS (
    SELECT plan.*, coalesce(listed, []) AS new_inputs
    FROM plan LEFT JOIN (
        SELECT config_id, group_name, list_sort(list(concat_ws('=', slot, new_path))) AS listed
        FROM rebound GROUP BY ALL) USING (config_id, group_name))"""

RETRAIN_PLAN = f"""
WITH {PLAN_CTE}, {_REBOUND_INPUTS_CTE}
SELECT config_id, group_name, run_id AS parent_run_id, training_ts, asset_version, new_inputs,
       {_NEW_RUN_NAME_EXPR} AS new_display_name
FROM clones
"""

NAME_NEW_RUNS = f"""
WITH {PLAN_CTE} SELECT config_id, group_name, {_NEW_RUN_NAME_EXPR} AS new_display_name FROM plan
"""

REBIND_INPUTS = f"WITH {PLAN_CTE}, {_REBOUND_INPUTS_CTE} FROM rebound"

GROUP_COVERAGE = f"""
WITH {PLAN_CTE}
SELECT *, CASE n_configs WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'multiple' END AS coverage
FROM (SELECT group_name, count(*) AS n_runs, max(created_at) AS last_created_at,
             (SELECT count(*) FROM plan WHERE plan.group_name = named_runs.group_name) AS n_configs
      FROM named_runs GROUP BY group_name)
"""

# All `submit_runs` output columns except the generated IDs, which are implementation-defined.
SUBMITTED_RUNS_WITHOUT_IDS = f"""
WITH {PLAN_CTE}, {_REBOUND_INPUTS_CTE}, {VALIDATED_CONFIGS_CTE}
SELECT config_id, group_name, {_NEW_RUN_NAME_EXPR} AS display_name, run_id AS parent_run_id, asset_version,
       new_inputs, TIMESTAMPTZ '2025-07-07 08:00:00+00' AS created_at, experiment, compute_target,
       run_settings, timeout_s, delay_s
FROM clones JOIN checked_configs USING (config_id) WHERE problem IS NULL
"""

RESUME_BATCHES = f"""
WITH {SCOPES_CTE}
SELECT b.batch_id, group_name, config_id, asset_version,
       first(run_id ORDER BY training_ts DESC, list_pos, run_id) FILTER (created_at <= started_at)
           AS parent_run_id
FROM batches b JOIN scopes s USING (config_id) WHERE asset_version IS NOT NULL
GROUP BY b.batch_id, group_name, config_id, asset_version
HAVING bool_or(created_at <= started_at) AND bool_and(s.batch_id IS DISTINCT FROM b.batch_id)
"""

RETRY_FAILED_GROUPS = f"""
WITH {SCOPES_CTE}, {VALIDATED_CONFIGS_CTE},
last_batches AS (
    FROM batches
    QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY started_at DESC, batch_id DESC) = 1),
unfinished AS (
    SELECT config_id, group_name, batch_id AS failed_batch_id, asset_version
    FROM last_batches JOIN scopes USING (config_id, batch_id) JOIN checked_configs USING (config_id)
    LEFT JOIN status_events USING (run_id)
    WHERE problem IS NULL AND asset_version IS NOT NULL
        AND started_at + to_seconds(last_batches.timeout_s) < TIMESTAMPTZ '2025-07-07 08:00:00+00'
    GROUP BY config_id, group_name, batch_id, asset_version
    HAVING count(*) FILTER (status = 'Completed') = 0),
plan AS (FROM templates JOIN unfinished USING (config_id, group_name)),
{_REBOUND_INPUTS_CTE}
SELECT config_id, group_name, failed_batch_id, asset_version, run_id AS parent_run_id, new_inputs
FROM clones
"""

RETRAIN_MODELS = f"""
WITH {PLAN_CTE}, {VALIDATED_CONFIGS_CTE}, {planned_lines()},
trained AS (
    SELECT config_id, asset_version, count(*) AS n_runs,
           count(*) FILTER (status = 'Failed') AS n_failed,
           list(group_name ORDER BY group_name) FILTER (status = 'Failed') AS failed_groups
    FROM planned_lines JOIN checked_configs USING (config_id) WHERE problem IS NULL GROUP BY ALL)
SELECT config_id,
       CASE WHEN problem IS NOT NULL THEN 'invalid_config'
            WHEN config_id NOT IN (SELECT config_id FROM scopes) THEN 'no_scope'
            WHEN asset_version IS NULL THEN 'no_version'
            WHEN n_failed > 0 THEN 'failed' ELSE 'succeeded' END AS outcome,
       asset_version, coalesce(n_runs, 0) AS n_runs, coalesce(n_failed, 0) AS n_failed,
       coalesce(failed_groups, []) AS failed_groups
FROM checked_configs LEFT JOIN trained USING (config_id)
"""

REFRESH_CYCLE = f"""
WITH {REQUESTS_CTE}, {ENTRIES_CTE}, {MERGED_CATALOG_CTE}, {SCOPES_CTE}, {VALIDATED_CONFIGS_CTE},
{common_versions("entries")},
plan AS (
    FROM templates
    JOIN (SELECT config_id, max(asset_version) AS asset_version FROM common_versions GROUP BY ALL)
        USING (config_id)
    WHERE config_id IN (SELECT config_id FROM checked_configs WHERE problem IS NULL)),
{planned_lines("merged_catalog")}
SELECT * EXCLUDE (has_entry),
       if(bool_or(status = 'Failed') OVER (PARTITION BY config_id), 'failed', 'succeeded')
           AS verdict
FROM planned_lines
"""
