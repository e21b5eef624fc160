"""The results of `snaptrain.queries.models` in DuckDB SQL, where it can state them."""

from snaptrain.queries.shared_sql import (
    LINEAR_FIT_AGGREGATES,
    PLAN_CTE,
    RANKED_ENTRIES_CTE,
    planned_lines,
)

_POINTS_CTE = """
points AS (
    SELECT table_uri, committed_at, model_group, if(isfinite(x1) AND isfinite(y), x1, NULL) AS x1, y
    FROM training_rows WHERE model_group IS NOT NULL)"""

RETRAIN_GROUPS = f"""
WITH {PLAN_CTE}, {planned_lines()}
SELECT config_id, group_name, asset_version, n_rows, status, slope, intercept,
       CASE WHEN NOT has_entry THEN 'the catalog has no entry for the asset at this version'
            WHEN n_rows = 0 THEN 'the group has no usable rows'
            WHEN status = 'Failed' THEN 'x1 has only one value' END AS error
FROM planned_lines
"""

BACKFILL_MODELS = f"""
WITH {_POINTS_CTE}
SELECT asset_name, asset_version, model_group, {LINEAR_FIT_AGGREGATES}
FROM assets JOIN points USING (table_uri) WHERE committed_at <= as_of
GROUP BY asset_name, asset_version, model_group
"""

RETRAIN_GAIN = f"""
WITH {_POINTS_CTE}, {RANKED_ENTRIES_CTE},
lines AS (
    SELECT asset_name, asset_version, table_uri, as_of, recency, model_group, {LINEAR_FIT_AGGREGATES}
    FROM ranked_entries JOIN points USING (table_uri) WHERE committed_at <= as_of AND recency <= 2
    GROUP BY asset_name, asset_version, table_uri, as_of, recency, model_group
    HAVING status = 'Completed')
SELECT asset_name, n.model_group, o.asset_version AS old_version, n.asset_version AS new_version,
       count(*) AS n_test, sqrt(avg((y - o.intercept - o.slope * x1) ** 2)) AS old_rmse,
       sqrt(avg((y - n.intercept - n.slope * x1) ** 2)) AS new_rmse
FROM lines o JOIN lines n USING (asset_name, model_group)
JOIN points p ON p.table_uri = n.table_uri AND p.model_group = n.model_group
WHERE o.recency = 2 AND n.recency = 1 AND x1 IS NOT NULL
    AND committed_at > greatest(o.as_of, n.as_of)
GROUP BY ALL
"""

SCORE_ROWS_AS_OF = f"""
WITH lines AS (
    SELECT * FROM ({BACKFILL_MODELS}) JOIN assets USING (asset_name, asset_version)
    WHERE status = 'Completed')
SELECT a.asset_name, row_id, committed_at, r.model_group, asset_version,
       if(isfinite(x1), intercept + slope * x1, NULL) AS prediction
FROM (SELECT *, row_number() OVER () AS copy FROM training_rows) r
JOIN (SELECT DISTINCT asset_name, table_uri FROM assets WHERE as_of IS NOT NULL) a USING (table_uri)
LEFT JOIN lines m ON m.asset_name = a.asset_name AND m.table_uri = r.table_uri
    AND m.model_group = r.model_group AND as_of < committed_at
QUALIFY row_number() OVER (
    PARTITION BY a.asset_name, copy ORDER BY as_of DESC, asset_version DESC) = 1
"""
