"""DuckDB SQL equivalents of `service_levels`."""

from loadbay.plans.fragments_sql import (
    REPORT_TIME,
    current,
    instant,
    latest_responses,
    percentile,
    parse_response_json,
    utc,
)

_TICKETS = f"(SELECT *, id AS ticket_id FROM {current('ticket_export')} WHERE status IS DISTINCT FROM 'deleted')"

GROUP_REPLY_TIMES = f"""
    SELECT group_id, priority, count(*) AS ticket_count, count(minutes) AS measured_count, avg(minutes) AS mean_minutes,
           {percentile("minutes", 50)} AS median_minutes, {percentile("minutes", 90)} AS p90_minutes
    FROM {_TICKETS} LEFT JOIN (
        SELECT ticket_id, (answer->>'$.ticket_metric.reply_minutes.calendar')::INT AS minutes
        FROM {latest_responses("metrics")}
    ) USING (ticket_id)
    GROUP BY group_id, priority
"""

SLA_STATUS_REPORT = f"""
    WITH entries AS (
        SELECT ticket_id, entry->>'metric' AS metric, entry->>'stage' AS stage, entry->>'breach_at' AS breach_at
        FROM (SELECT ticket_id, unnest(answer->'$.ticket.slas.policy_metrics[*]') AS entry FROM {latest_responses("slas")})
        WHERE json_type(entry) <> 'NULL'
    )
    SELECT organization_id, metric, count(*) AS entry_count, count(*) FILTER (stage = 'achieved') AS achieved,
           count(*) FILTER (stage = 'paused') AS paused, count(*) FILTER (stage = 'active') AS active,
           count(*) FILTER (stage = 'active' AND due_at < {REPORT_TIME}) AS breached,
           min(due_at) FILTER (stage = 'active' AND due_at < {REPORT_TIME}) AS oldest_breach_at
    FROM {_TICKETS} JOIN (SELECT *, {instant("breach_at")} AS due_at FROM entries) USING (ticket_id) GROUP BY ALL
"""

TICKET_SLA_TARGETS = f"""
    SELECT id, pos::INT AS pos, sla.metric AS sla_metric, sla.stage AS sla_stage,
           sla.target.minutes AS sla_target_minutes
    FROM (
        SELECT id, generate_subscripts(slas.policy_metrics, 1) - 1 AS pos, unnest(slas.policy_metrics) AS sla
        FROM {current("ticket_export")}
    ) WHERE sla IS NOT NULL
"""

STALE_TICKET_METRICS = f"""
    SELECT id AS ticket_id, {utc("max(synced_at)")} AS last_synced_at, {utc("max(fetched_at)")} AS last_fetched_at
    FROM ticket_export LEFT JOIN (
        SELECT ticket_id, max(fetched_at) AS fetched_at FROM ticket_responses
        WHERE endpoint = 'metrics' AND (({parse_response_json()})->>'ticket_metric') IS NOT NULL GROUP BY ticket_id
    ) answers ON answers.ticket_id = id
    GROUP BY id HAVING coalesce(last_fetched_at < last_synced_at, true)
"""
