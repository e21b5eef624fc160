"""The final results of `snaptrain.queries.streams` in DuckDB SQL."""

from snaptrain.queries import catalog_sql, status_sql
from snaptrain.queries.shared_sql import (
    VALIDATED_CONFIGS_CTE,
    SCOPES_CTE,
    common_versions,
    week_of,
)

STREAM_BATCH_VERDICT = status_sql.BATCH_VERDICT

STREAM_REGISTER_DATASETS = catalog_sql.REGISTER_DATASETS

STREAM_RUN_STATUS = """
SELECT run_id,
       if(bool_or(e.status = 'Completed'), 'Completed', last(e.status ORDER BY event_ts, seq))
           AS status,
       coalesce(min(event_ts) FILTER (e.status = 'Completed'), max(event_ts)) AS status_ts,
       count(DISTINCT seq) AS n_events, count(*) FILTER (e.status = 'Failed') > 0 AS ever_failed
FROM status_events e GROUP BY run_id
"""

STREAM_RETRAIN_ON_VERSION = f"""
WITH {SCOPES_CTE}, {VALIDATED_CONFIGS_CTE}, {common_versions()}
SELECT config_id, asset_version, group_name, run_id AS parent_run_id, ready_at
FROM common_versions JOIN templates USING (config_id) JOIN checked_configs USING (config_id)
WHERE problem IS NULL
"""

STREAM_LIVE_TABLE = """
SELECT table_uri, record_id, change_id, committed_at, tier, quantity, note FROM record_changes
QUALIFY op <> 'delete' AND row_number() OVER (
    PARTITION BY table_uri, record_id ORDER BY committed_at DESC, change_id DESC) = 1
"""

STREAM_NEW_DATA = f"""
SELECT table_uri, refresh_at,
       strftime(refresh_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS asset_version,
       count(*) AS n_new_rows, min(committed_at) AS first_commit, max(committed_at) AS last_commit
FROM (SELECT *, {week_of("committed_at - INTERVAL 1 MICROSECOND")} + INTERVAL 168 HOUR AS refresh_at
      FROM training_rows)
GROUP BY table_uri, refresh_at
"""
