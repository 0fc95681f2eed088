"""DuckDB SQL equivalents of the plans in `runs`."""

from loadbay.plans.fragments_sql import percentile, utc

STEPS = f"""(
    SELECT DISTINCT * REPLACE ({utc("exec_timestamp")} AS exec_timestamp),
           status = 'Failed' AS failed, step_name = 'finish' AND status = 'Success' AS finishes
    FROM job_steps
)"""

JOB_RUN_SUMMARY = f"""
    SELECT job_name, job_execution_id,
           CASE WHEN bool_or(finishes) THEN 'Success' WHEN bool_or(failed) THEN 'Failed'
               ELSE 'In Progress' END AS status,
           min(exec_timestamp) AS start_time, CASE
               WHEN bool_or(finishes OR failed) THEN max(exec_timestamp) END AS end_time,
           max(number_of_records) FILTER (finishes) AS number_of_records, count(*) AS step_count,
           count(*) FILTER (failed) AS failed_count,
           first(step_name ORDER BY exec_timestamp, step_name) FILTER (failed) AS first_failed_step
    FROM {STEPS} GROUP BY job_name, job_execution_id
"""

JOB_HEALTH_BOARD = f"""
    WITH runs AS (
        SELECT job_name, job_execution_id AS id, status,
               max(id) FILTER (status = 'Success') OVER (PARTITION BY job_name) AS last_success_id,
               row_number() OVER (PARTITION BY job_name ORDER BY id) - row_number() OVER (PARTITION BY job_name,
                   status ORDER BY id)
                   AS streak
        FROM ({JOB_RUN_SUMMARY})
    )
    SELECT job_name, count(*) AS run_count, count(*) FILTER (status = 'Failed') AS failed_runs,
           max(id) AS latest_run_id,
           arg_max(status, id) AS latest_status, last_success_id,
           count(*) FILTER (coalesce(id > last_success_id, true)) AS runs_since_success,
           coalesce(max(length) FILTER (status = 'Failed'), 0) AS longest_failure_streak
    FROM (SELECT *, count(*) OVER (PARTITION BY job_name, status, streak) AS length FROM runs) GROUP BY job_name,
    last_success_id
"""

JOB_STEP_DURATIONS = f"""
    WITH merged AS (
        SELECT job_name, job_execution_id, step_name, epoch_us(max(exec_timestamp)) AS ended, bool_or(failed) AS failed
        FROM {STEPS} GROUP BY ALL
    )
    SELECT job_name, step_name, count(*) AS step_count, count(*) FILTER (failed) AS failed_count,
           count(micros) AS timed_count,
           {percentile("micros", 50)} AS median_micros, {percentile("micros", 95)} AS p95_micros,
           max(micros) AS max_micros
    FROM (SELECT *, ended - lag(ended) OVER (PARTITION BY job_name, job_execution_id ORDER BY ended,
        step_name) AS micros FROM merged)
    GROUP BY job_name, step_name
"""

JOB_OVERLAPPING_RUNS = f"""
    WITH runs AS (
        SELECT job_name, job_execution_id, min(exec_timestamp) AS start_time, max(exec_timestamp) AS end_time
        FROM {STEPS} GROUP BY ALL
    )
    SELECT run.*, count(*) AS overlap_count
    FROM runs run JOIN runs other ON other.job_name = run.job_name AND other.job_execution_id <> run.job_execution_id
        AND other.start_time <= run.end_time AND run.start_time <= other.end_time
    GROUP BY ALL
"""

JOB_VOLUME_ANOMALIES = f"""
    WITH runs AS (
        SELECT job_name, job_execution_id, max(number_of_records) AS number_of_records
        FROM {STEPS} WHERE finishes AND number_of_records IS NOT NULL GROUP BY ALL
    ), compared AS (
        SELECT *, list(number_of_records) OVER (
            PARTITION BY job_name ORDER BY job_execution_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING
        ) AS recent
        FROM runs
    )
    SELECT job_name, job_execution_id, number_of_records, list_sort(recent)[5] AS usual_records,
           CASE WHEN number_of_records > 3 * usual_records THEN 'high'
               WHEN 3 * number_of_records < usual_records THEN 'low' END
               AS direction
    FROM compared WHERE len(recent) = 9 AND direction IS NOT NULL
"""
