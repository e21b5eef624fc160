"""The results of `snaptrain.queries.snapshots` in DuckDB SQL."""

from snaptrain.queries.shared_sql import INPUTS_CTE, RANKED_ENTRIES_CTE

_SNAPSHOT_TIME = "TIMESTAMPTZ '2025-04-07 08:00:00+00'"

_VERSION_RECORDS_CTE = """
version_records AS (
    SELECT asset_name, asset_version, record_id, tier, quantity, note
    FROM assets JOIN record_changes USING (table_uri) WHERE committed_at <= as_of
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY asset_name, asset_version, record_id
        ORDER BY committed_at DESC, change_id DESC) = 1)"""

_DIFFERENCES_CTE = """
differences AS (
    SELECT asset_name, record_id, coalesce(o.old_version, n.old_version) AS old_version,
           new_version,
           CASE WHEN o.record_id IS NULL THEN 'inserted' WHEN n.record_id IS NULL THEN 'deleted'
                WHEN o.tier IS DISTINCT FROM n.tier OR o.quantity IS DISTINCT FROM n.quantity
                    OR o.note IS DISTINCT FROM n.note THEN 'updated' END AS change_type,
           o.tier AS old_tier, n.tier AS new_tier, o.quantity AS old_quantity,
           n.quantity AS new_quantity, o.note AS old_note, n.note AS new_note
    FROM (FROM pairs JOIN version_records USING (asset_name) WHERE asset_version = old_version) o
    FULL JOIN
         (FROM pairs JOIN version_records USING (asset_name) WHERE asset_version = new_version) n
        USING (asset_name, new_version, record_id))"""

SNAPSHOT_AS_OF = f"FROM training_rows WHERE committed_at <= {_SNAPSHOT_TIME}"

KEYED_SNAPSHOT_AS_OF = f"""
SELECT table_uri, record_id, change_id, committed_at, tier, quantity, note
FROM record_changes WHERE committed_at <= {_SNAPSHOT_TIME}
QUALIFY op <> 'delete' AND row_number() OVER (
    PARTITION BY table_uri, record_id ORDER BY committed_at DESC, change_id DESC) = 1
"""

EXPORT_LATEST_SNAPSHOTS = f"""
WITH {RANKED_ENTRIES_CTE}
SELECT asset_name, asset_version, e.table_uri, as_of, count(committed_at) AS n_rows,
       count(DISTINCT model_group) AS n_groups, max(committed_at) AS last_commit
FROM ranked_entries e
LEFT JOIN training_rows r ON r.table_uri = e.table_uri AND committed_at <= as_of
WHERE recency = 1 GROUP BY ALL
"""

SNAPSHOT_SIZES = """
WITH sizes AS (
    SELECT asset_name, asset_version, table_uri, as_of,
           count(*) FILTER (committed_at <= as_of) AS n_rows,
           count(*) FILTER (committed_at > as_of) AS n_later_rows
    FROM assets JOIN training_rows USING (table_uri) WHERE as_of IS NOT NULL GROUP BY ALL)
SELECT asset_name, asset_version, lag(asset_version) OVER series AS previous_version, n_rows,
       n_rows - lag(n_rows, 1, 0) OVER series AS n_new_rows, n_later_rows
FROM sizes WINDOW series AS (PARTITION BY asset_name, table_uri ORDER BY as_of, asset_version)
"""

VERSION_CHANGE_COUNTS = f"""
WITH {_VERSION_RECORDS_CTE},
pairs AS (
    SELECT asset_name, asset_version AS new_version,
           lag(asset_version) OVER (
               PARTITION BY asset_name, table_uri ORDER BY as_of, asset_version) AS old_version
    FROM assets WHERE as_of IS NOT NULL AND table_uri IN (SELECT table_uri FROM record_changes)),
{_DIFFERENCES_CTE}
SELECT asset_name, new_version AS asset_version,
       count(record_id) FILTER (change_type IS DISTINCT FROM 'deleted') AS n_records,
       count(*) FILTER (change_type = 'inserted') AS n_inserted,
       count(*) FILTER (change_type = 'updated') AS n_updated,
       count(*) FILTER (change_type = 'deleted') AS n_deleted
FROM pairs LEFT JOIN differences USING (asset_name, new_version) GROUP BY ALL
"""

VERSION_DIFF = f"""
WITH {_VERSION_RECORDS_CTE}, {RANKED_ENTRIES_CTE},
pairs AS (
    SELECT asset_name, o.asset_version AS old_version, n.asset_version AS new_version
    FROM ranked_entries o JOIN ranked_entries n USING (asset_name)
    WHERE o.recency = 2 AND n.recency = 1),
{_DIFFERENCES_CTE}
FROM differences WHERE change_type IS NOT NULL
"""

RUN_INPUT_ROWS = f"""
WITH {INPUTS_CTE}
SELECT *, rows_seen = rows_now AS reproducible
FROM (SELECT run_id, slot, asset_name, asset_version, as_of IS NOT NULL AS is_pinned,
             count(*) FILTER (committed_at <= coalesce(as_of, created_at)) AS rows_seen,
             count(*) FILTER (committed_at <= coalesce(as_of, 'infinity')) AS rows_now
      FROM run_inputs JOIN assets USING (asset_name, asset_version)
      JOIN training_rows USING (table_uri) GROUP BY ALL)
"""
