"""DuckDB SQL reference queries for `ticket_lookups`."""

from loadbay.plans.fragments_sql import (
    FIRST_LOAD_AT,
    REPORT_TIME,
    latest_responses,
    utc,
)

_UNDELETED = "(SELECT DISTINCT id AS ticket_id FROM ticket_export WHERE status IS DISTINCT FROM 'deleted')"
_ALL_TICKETS = "(SELECT DISTINCT id AS ticket_id FROM ticket_export)"

# Given a per-ticket `rows` CTE, select what each of the two runs appends. An empty first run sets no watermark.
_APPENDED_CTES = f"""
    synced AS (SELECT id AS ticket_id, {utc("synced_at")} AS synced_at FROM ticket_export),
    early AS (FROM synced WHERE synced_at < {FIRST_LOAD_AT}),
    first_run AS (
        SELECT 1 AS load_run, *, (SELECT max(synced_at) FROM early) AS max_ticket_sync
        FROM rows SEMI JOIN early USING (ticket_id)
    ),
    later AS (FROM synced WHERE coalesce(synced_at > (SELECT max(max_ticket_sync) FROM first_run), true)),
    appended AS (
        FROM first_run UNION ALL SELECT 2, *, (SELECT max(synced_at) FROM synced)
        FROM rows SEMI JOIN later USING (ticket_id)
    )
"""

TICKET_METRICS_INCREMENTAL_LOAD = f"""
    WITH metrics AS (
        SELECT ticket_id, answer->'ticket_metric' AS metric, unnest(['calendar', 'business']) AS type
        FROM {latest_responses("metrics")}
    ), rows AS (
        SELECT ticket_id, type, (metric->>'replies')::INT AS replies, (metric->>'reopens')::INT AS reopens,
               (metric->'reply_minutes'->>type)::INT AS reply_minutes,
               (metric->'resolution_minutes'->>type)::INT AS resolution_minutes,
               (metric->'wait_minutes'->>type)::INT AS wait_minutes
        FROM metrics
        WHERE json_exists(metric, '$.reply_minutes.' || type) OR json_exists(metric, '$.resolution_minutes.' || type)
           OR json_exists(metric, '$.wait_minutes.' || type)
    ), {_APPENDED_CTES}
    FROM appended
"""

TICKET_SLA_INCREMENTAL_LOAD = f"""
    WITH lists AS (SELECT ticket_id, answer->'$.ticket.slas.policy_metrics[*]' AS entries FROM {latest_responses("slas")}),
    rows AS (
        FROM (SELECT ticket_id, generate_subscripts(entries, 1) AS pos, unnest(entries) AS entry FROM lists)
        WHERE json_type(entry) <> 'NULL'
    ), {_APPENDED_CTES}
    SELECT load_run, row_number() OVER (PARTITION BY load_run ORDER BY ticket_id, pos) - 1 AS type, ticket_id AS id,
           entry->>'metric' AS slas_policy_metrics_metric, entry->>'stage' AS slas_policy_metrics_stage,
           entry->>'breach_at' AS slas_policy_metrics_breach_at,
           (entry->>'$.target.minutes')::INT AS slas_policy_metrics_target_minutes,
           (entry->>'$.target.business_hours')::BOOLEAN AS slas_policy_metrics_target_business_hours, max_ticket_sync
    FROM appended
"""

TICKET_SIDE_CONVERSATIONS_LOAD = f"""
    WITH lists AS (
        SELECT ticket_id, answer->'$.side_conversations[*]' AS entries
        FROM {latest_responses("side_conversations")} SEMI JOIN {_UNDELETED} USING (ticket_id)
    )
    SELECT ticket_id, pos::INT AS pos, entry->>'id' AS conversation_id, entry->>'subject' AS subject,
           entry->>'state' AS state, entry->>'created_at' AS created_at, entry->>'participants' AS participants,
           json_array_length(entry->>'participants')::INT AS participant_count, {REPORT_TIME} AS date_inserted
    FROM (SELECT ticket_id, generate_subscripts(entries, 1) - 1 AS pos, unnest(entries) AS entry FROM lists)
    WHERE json_type(entry) <> 'NULL'
"""


def _failures(tickets_sql: str, endpoint: str, payload_key: str) -> str:
    return f"""
        SELECT ticket_id, '{endpoint}' AS endpoint, 1::BIGINT AS run_id,
               CASE WHEN fetched_at IS NULL THEN 'no_answer'
                    WHEN answer_status IS DISTINCT FROM 200 THEN 'bad_status' ELSE 'bad_body' END AS reason,
               answer_status AS status, fetched_at AS failed_at
        FROM {tickets_sql} LEFT JOIN {latest_responses(endpoint)} USING (ticket_id) WHERE (answer->>'{payload_key}') IS NULL
    """


FAILED_LOOKUP_LOG = " UNION ALL ".join(
    [
        _failures(_ALL_TICKETS, "metrics", "ticket_metric"),
        _failures(_ALL_TICKETS, "slas", "ticket"),
        _failures(_UNDELETED, "side_conversations", "side_conversations"),
    ]
)

FAILED_LOOKUP_RETRY = f"""
    WITH first_load AS (
        WITH ticket_export AS (FROM main.ticket_export WHERE {utc("synced_at")} < {FIRST_LOAD_AT}),
        ticket_responses AS (FROM main.ticket_responses WHERE {utc("fetched_at")} < {FIRST_LOAD_AT})
        {_failures(_ALL_TICKETS, "metrics", "ticket_metric")}
    )
    SELECT ticket_id, first_load.reason AS first_reason, retry.reason AS open_reason, open_reason IS NULL AS recovered
    FROM first_load LEFT JOIN ({_failures(_ALL_TICKETS, "metrics", "ticket_metric")}) retry USING (ticket_id)
"""
