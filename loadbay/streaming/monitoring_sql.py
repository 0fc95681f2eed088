"""DuckDB SQL queries that reproduce the final tables of the `monitoring` streams."""

from loadbay.plans.fragments_sql import utc
from loadbay.plans.monitoring.runs_sql import STEPS

JOB_ALERT_STREAM = f"""
    SELECT job_name, job_execution_id,
           CASE WHEN bool_or(failed) THEN CASE WHEN bool_or(finishes) THEN 'hidden_failure' ELSE 'failed' END
                WHEN NOT bool_or(finishes)
                    AND max(exec_timestamp) + INTERVAL 1 HOUR < (SELECT max(exec_timestamp) FROM {STEPS})
                THEN 'stalled' END AS alert,
           max(exec_timestamp) AS last_seen_at, min(exec_timestamp) FILTER (failed) AS first_failed_at,
           first(step_name ORDER BY exec_timestamp, step_name) FILTER (failed) AS failed_step
    FROM {STEPS} GROUP BY job_name, job_execution_id HAVING alert IS NOT NULL
"""

LOOKUP_FAILURE_WINDOWS_STREAM = f"""
    SELECT endpoint, time_bucket(INTERVAL 15 MINUTE, {utc("fetched_at")}) - to_minutes(earlier) AS window_start,
           count(*) AS request_count, count(*) FILTER (status IS DISTINCT FROM 200) AS failed_count,
           count(*) FILTER (status = 429) AS throttled_count, failed_count / request_count AS failure_rate
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ticket_responses)
    GROUP BY endpoint, window_start HAVING failed_count > 0
"""
