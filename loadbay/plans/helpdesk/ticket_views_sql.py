"""DuckDB SQL equivalent of `ticket_views`."""

from loadbay.plans.fragments_sql import current, versions

TICKET_VIEWS_REFRESH = f"""
    SELECT ticket.id, ticket.updated_at, status, priority, version_count, first_updated_at, ticket.organization_id,
           organization.name AS organization_name, account_id, organization_fields.plan AS plan,
           requester_id, requester.name AS requester_name, requester.role AS requester_role
    FROM {current("ticket_export")} ticket
    JOIN (
        SELECT id, count(*) AS version_count, min(updated_at) AS first_updated_at FROM {versions("ticket_export")}
        GROUP BY id
    ) ages ON ages.id = ticket.id
    LEFT JOIN {current("organization_export")} organization ON organization.id = ticket.organization_id
    LEFT JOIN {current("user_export")} requester ON requester.id = requester_id
    WHERE status IS DISTINCT FROM 'deleted'
"""
