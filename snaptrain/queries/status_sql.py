"""The results of `snaptrain.queries.status` in DuckDB SQL."""

from snaptrain.queries.shared_sql import seconds_between, week_of

_VERDICTS_CTE = """
polls AS (
    SELECT batch_id, started_at + to_seconds(unnest(range(0, timeout_s + 1::BIGINT, delay_s)))
               AS polled_at
    FROM batches WHERE delay_s > 0),
moments AS (
    SELECT run_id, event_ts, arg_max_null(status, seq) AS status FROM status_events GROUP BY ALL),
seen AS (
    SELECT batch_id, p.run_id, polled_at,
           if(bool_or(status = 'Completed') OVER (PARTITION BY p.run_id ORDER BY polled_at),
              'Completed', status) AS seen_status
    FROM (SELECT batch_id, run_id, polled_at FROM polls JOIN runs USING (batch_id)) p
    ASOF LEFT JOIN moments m ON m.run_id = p.run_id AND polled_at >= event_ts),
pending AS (FROM seen WHERE coalesce(seen_status, '') NOT IN ('Completed', 'Failed')),
settled AS (
    SELECT batch_id, min(polled_at) AS settled_at
    FROM polls ANTI JOIN pending USING (batch_id, polled_at) GROUP BY batch_id),
left_failed AS (
    SELECT run_id, batch_id, settled_at FROM seen JOIN settled USING (batch_id)
    WHERE polled_at = settled_at AND seen_status = 'Failed'),
verdicts AS (
    SELECT batch_id, count(run_id) AS n_runs,
           CASE WHEN s.settled_at IS NULL THEN 'timed_out'
                WHEN count(f.settled_at) > 0 THEN 'failed' ELSE 'succeeded' END AS verdict,
           s.settled_at, if(s.settled_at IS NULL, NULL, count(f.settled_at)) AS n_failed
    FROM batches LEFT JOIN settled s USING (batch_id) LEFT JOIN runs USING (batch_id)
    LEFT JOIN left_failed f USING (batch_id, run_id)
    WHERE delay_s > 0 GROUP BY batch_id, s.settled_at)"""

_STATUSES_CTE = """
statuses AS (
    SELECT r.run_id, batch_id, display_name,
           if(bool_or(e.status = 'Completed'), 'Completed', last(e.status ORDER BY event_ts, seq))
               AS status,
           coalesce(min(event_ts) FILTER (e.status = 'Completed'), max(event_ts)) AS status_ts
    FROM runs r JOIN batches USING (batch_id)
    LEFT JOIN status_events e ON e.run_id = r.run_id AND event_ts <= started_at + to_seconds(1500)
    GROUP BY r.run_id, batch_id, display_name)"""

_EVENT_LOG_CTE = """
log AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_ts, seq) AS position
    FROM (SELECT DISTINCT * FROM status_events))"""

BATCH_VERDICT = f"WITH {_VERDICTS_CTE} FROM verdicts"

RUN_STATUS_AS_OF = (
    f"WITH {_STATUSES_CTE} SELECT run_id, batch_id, status, status_ts FROM statuses"
)

UNFINISHED_RUNS = f"""
WITH {_STATUSES_CTE}
SELECT run_id, batch_id, display_name, status FROM statuses
WHERE status IS DISTINCT FROM 'Completed'
"""

BATCH_PROGRESS = f"""
WITH {_STATUSES_CTE}
SELECT batch_id, count(run_id) AS n_runs, count(*) FILTER (status = 'Completed') AS n_completed,
       count(*) FILTER (status = 'Failed') AS n_failed,
       n_runs - n_completed - n_failed AS n_pending, n_pending > 0 AS must_wait
FROM batches LEFT JOIN statuses USING (batch_id) GROUP BY batch_id
"""

FAILED_RUNS = f"""
WITH {_VERDICTS_CTE}
SELECT run_id, batch_id, display_name, settled_at
FROM left_failed JOIN runs USING (run_id, batch_id)
"""

TIMED_OUT_RUNS = f"""
WITH {_VERDICTS_CTE}
SELECT p.run_id, batch_id, seen_status, first(status ORDER BY event_ts, seq) AS late_status,
       min(event_ts) AS ended_at
FROM pending p
JOIN (SELECT batch_id, max(polled_at) AS polled_at FROM polls GROUP BY batch_id)
    USING (batch_id, polled_at)
ANTI JOIN settled USING (batch_id)
LEFT JOIN (FROM status_events WHERE status IN ('Completed', 'Failed')) e
    ON e.run_id = p.run_id AND event_ts > polled_at
GROUP BY p.run_id, batch_id, seen_status
"""

WEEKLY_REFRESH_REPORT = f"""
WITH {_VERDICTS_CTE}
SELECT {week_of("started_at")} AS week_start, count(*) AS n_batches,
       count(DISTINCT config_id) AS n_configs, sum(n_runs)::BIGINT AS n_runs,
       count(*) FILTER (verdict = 'succeeded') AS n_succeeded,
       count(*) FILTER (verdict = 'failed') AS n_failed,
       count(*) FILTER (verdict = 'timed_out') AS n_timed_out,
       avg({seconds_between("started_at", "settled_at")}) AS mean_wait_s
FROM verdicts JOIN batches USING (batch_id) GROUP BY week_start
"""

RUN_DURATIONS = f"""
WITH {_EVENT_LOG_CTE},
counted AS (
    FROM log QUALIFY position <= coalesce(
        min(position) FILTER (status = 'Completed') OVER (PARTITION BY run_id), position)),
summaries AS (
    SELECT run_id, created_at, last(status ORDER BY position) AS final_status,
           min(event_ts) FILTER (status = 'Running') AS running_at,
           if(final_status IN ('Completed', 'Failed', 'Canceled'), max(event_ts), NULL) AS ended_at,
           count(*) FILTER (status = 'Failed') AS n_failures
    FROM runs LEFT JOIN counted USING (run_id) GROUP BY run_id, created_at)
SELECT run_id, final_status, running_at, ended_at,
       {seconds_between("created_at", "running_at")} AS queue_s,
       {seconds_between("running_at", "ended_at")} AS run_s, n_failures,
       final_status IS NOT DISTINCT FROM 'Completed' AND n_failures > 0 AS recovered
FROM summaries
"""

STATUS_TRANSITIONS = f"""
WITH {_EVENT_LOG_CTE},
stays AS (
    FROM log WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY run_id ORDER BY position)),
moves AS (
    SELECT run_id, status AS from_status, lead(status) OVER run AS to_status,
           {seconds_between("event_ts", "lead(event_ts) OVER run")} AS stay_s
    FROM stays WINDOW run AS (PARTITION BY run_id ORDER BY position))
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT run_id) AS n_runs,
       avg(stay_s) AS mean_stay_s, max(stay_s) AS max_stay_s
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""

PEAK_CONCURRENT_RUNS = f"""
WITH {_EVENT_LOG_CTE},
intervals AS (
    SELECT compute_target, a.run_id, a.event_ts AS began_at, b.event_ts AS ended_at
    FROM log a JOIN runs USING (run_id)
    JOIN log b ON b.run_id = a.run_id AND b.position = a.position + 1
    WHERE a.status = 'Running' AND b.event_ts > a.event_ts AND compute_target IS NOT NULL),
loads AS (
    SELECT compute_target, moment,
           sum(step) OVER (PARTITION BY compute_target ORDER BY moment)::BIGINT AS active
    FROM (SELECT compute_target, unnest([began_at, ended_at]) AS moment, unnest([1, -1]) AS step
          FROM intervals))
FROM (SELECT compute_target, max(active) AS peak_runs,
             first(moment ORDER BY active DESC, moment) AS peak_at
      FROM loads GROUP BY compute_target)
JOIN (SELECT compute_target, count(DISTINCT run_id) AS n_runs,
             sum(epoch_us(ended_at) - epoch_us(began_at)) / 1e6 AS busy_s
      FROM intervals GROUP BY compute_target) USING (compute_target)
"""
