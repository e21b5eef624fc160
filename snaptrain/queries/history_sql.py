"""The results of `snaptrain.queries.history` in DuckDB SQL."""

from snaptrain.queries.shared_sql import (
    COMPLETIONS_CTE,
    DEFAULT_RUNS_CTE,
    INPUTS_CTE,
    seconds_between,
)

_RUN_ROOTS_CTE = """
rooted AS (
    SELECT run_id, run_id AS root_run_id, 0::BIGINT AS depth, parent_run_id IS NOT NULL AS truncated
    FROM runs WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT runs.run_id, root_run_id, depth + 1, truncated
    FROM rooted JOIN runs ON parent_run_id = rooted.run_id)"""

STALE_MODELS = f"""
WITH {DEFAULT_RUNS_CTE}, {COMPLETIONS_CTE}, {INPUTS_CTE},
current_models AS (
    SELECT group_name, run_id FROM default_runs JOIN completions USING (run_id)
    QUALIFY row_number() OVER (
        PARTITION BY group_name ORDER BY training_ts DESC, list_pos, run_id) = 1)
SELECT group_name, slot, run_id, i.asset_name, i.asset_version AS used_version,
       max(newer.asset_version) AS latest_version, count(*) AS versions_behind
FROM current_models JOIN run_inputs i USING (run_id)
SEMI JOIN assets USING (asset_name, asset_version)
JOIN assets newer ON newer.asset_name = i.asset_name AND newer.asset_version > i.asset_version
GROUP BY ALL
"""

MODEL_VERSION_HISTORY = f"""
WITH {DEFAULT_RUNS_CTE}, {COMPLETIONS_CTE}
SELECT run_id, group_name, training_ts, row_number() OVER models AS model_version,
       completed_at AS valid_from, lead(completed_at) OVER models AS valid_to,
       lead(run_id) OVER models IS NULL AS is_current,
       coalesce(list_sort(list_distinct(map_values(inputs))), []) AS data_refs
FROM default_runs JOIN completions USING (run_id)
WINDOW models AS (PARTITION BY group_name ORDER BY completed_at, run_id)
"""

RETRAIN_LATENCY = f"""
WITH {DEFAULT_RUNS_CTE}, {COMPLETIONS_CTE}, {INPUTS_CTE},
readiness AS (
    SELECT asset_name, asset_version, group_name,
           min({seconds_between("registered_at", "completed_at")}) AS ready_s
    FROM default_runs JOIN run_inputs USING (run_id) JOIN assets USING (asset_name, asset_version)
    LEFT JOIN completions USING (run_id) GROUP BY ALL)
SELECT asset_name, asset_version, count(*) AS n_groups, count(ready_s) AS n_ready,
       min(ready_s) AS first_ready_s, max(ready_s) AS last_ready_s
FROM readiness GROUP BY ALL
"""

GROUP_FAILURE_STREAKS = f"""
WITH {DEFAULT_RUNS_CTE},
outcomes AS (
    SELECT run_id, CASE WHEN bool_or(status = 'Completed') THEN 'C'
                        WHEN last(status ORDER BY event_ts, seq) = 'Failed' THEN 'F' END AS letter
    FROM status_events GROUP BY run_id),
streaks AS (
    SELECT group_name,
           [len(s) FOR s IN string_split(string_agg(letter, '' ORDER BY created_at, run_id), 'C')]
               AS lengths
    FROM default_runs JOIN outcomes USING (run_id) WHERE letter IS NOT NULL GROUP BY group_name)
SELECT group_name, len(lengths) - 1 AS n_completed, list_sum(lengths)::BIGINT AS n_failed,
       list_max(lengths) AS longest_streak, lengths[-1] AS current_streak
FROM streaks
"""

DUPLICATE_SUBMISSIONS = f"""
WITH {DEFAULT_RUNS_CTE}
SELECT run_id, group_name, batch_id,
       first_value(run_id) OVER (alike ORDER BY created_at, list_pos, run_id) AS original_run_id,
       count(*) OVER alike AS n_alike
FROM default_runs WHERE batch_id IS NOT NULL AND inputs IS NOT NULL
WINDOW alike AS (PARTITION BY group_name, list_sort(map_entries(inputs)))
QUALIFY run_id <> original_run_id
"""

RUN_LINEAGE = f"""
WITH RECURSIVE {_RUN_ROOTS_CTE}
SELECT run_id, root_run_id, depth, truncated FROM runs LEFT JOIN rooted USING (run_id)
"""

TEMPLATE_DESCENDANTS = f"""
WITH RECURSIVE {_RUN_ROOTS_CTE},
descents AS (
    SELECT parent_run_id AS run_id, 1::BIGINT AS steps, created_at AS cloned_at
    FROM runs JOIN rooted USING (run_id) WHERE depth > 0
    UNION ALL
    SELECT parent_run_id, steps + 1, cloned_at FROM descents JOIN runs USING (run_id))
SELECT run_id, count(*) FILTER (steps = 1) AS n_children, count(*) AS n_descendants,
       max(steps) AS generations, max(cloned_at) AS last_cloned_at
FROM descents SEMI JOIN runs USING (run_id) GROUP BY run_id
"""
