"""DuckDB SQL equivalents of `ticket_history`."""

from loadbay.plans.fragments_sql import (
    REPORT_TIME,
    UNSOLVED,
    current,
    instant,
    versions,
)

_VERSIONS = versions("ticket_export")
_VERSION_WINDOW = "WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)"

TICKET_CURRENT_VIEW = f"""
    SELECT id, updated_at, export_id, status, priority, organization_id, assignee_id, group_id, subject
    FROM {current("ticket_export")}
"""

TICKET_HISTORY_VIEW = f"""
    SELECT id, (row_number() OVER in_time)::INT AS version_no, updated_at AS valid_from,
           lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current, export_id, status, priority,
           assignee_id
    FROM {_VERSIONS} {_VERSION_WINDOW}
"""

TICKET_STATUS_DURATIONS = f"""
    SELECT id, status, sum(date_diff('second', updated_at, left_at))::BIGINT AS total_seconds,
           count(*) FILTER (enters) AS entries, min(updated_at) AS first_entered_at
    FROM (
        SELECT id, status, updated_at, lead(updated_at, 1, {REPORT_TIME}) OVER in_time AS left_at,
               row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time AS enters
        FROM {_VERSIONS} WHERE updated_at < {REPORT_TIME} {_VERSION_WINDOW}
    ) GROUP BY ALL
"""

TICKET_DAILY_BACKLOG = f"""
    SELECT day::DATE AS backlog_date, priority, count(*) AS ticket_count,
           count(*) FILTER (assignee_id IS NULL) AS unassigned_count
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) days(day)
    JOIN ({TICKET_HISTORY_VIEW}) ON valid_from < day + INTERVAL 1 DAY
        AND day + INTERVAL 1 DAY <= coalesce(valid_to, 'infinity')
    WHERE status IN {UNSOLVED} GROUP BY ALL
"""

TICKET_ORGANIZATION_AS_OF = f"""
    SELECT ticket.id, created_at, organization_id, organization.updated_at AS organization_updated_at,
           name AS organization_name, organization_fields.plan AS plan
    FROM (SELECT id, {instant("created_at")} AS created_at, organization_id FROM {current("ticket_export")}) ticket
    LEFT JOIN {versions("organization_export")} organization
        ON organization.id = organization_id AND organization.updated_at <= created_at
    QUALIFY row_number() OVER (PARTITION BY ticket.id ORDER BY organization.updated_at DESC) = 1
"""
