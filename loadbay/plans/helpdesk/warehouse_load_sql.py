"""DuckDB SQL equivalent of `warehouse_load`."""

from loadbay.plans.fragments_sql import filled, two_run_versions


def _current_by_run(feed_name: str) -> str:
    """Return SQL for each record's latest stored version, version count and first update time as of each `view_run`."""
    return f"""(
        SELECT *, count(*) OVER record AS version_count, min(updated_at) OVER record AS first_updated_at
        FROM {two_run_versions(feed_name)} JOIN (VALUES (1), (2)) runs (view_run) ON load_run <= view_run
        WINDOW record AS (PARTITION BY view_run, id)
        QUALIFY updated_at = max(updated_at) OVER record
    )"""


HELPDESK_WAREHOUSE_LOAD = f"""
    SELECT ticket.view_run AS load_run, ticket.id, ticket.updated_at, {filled("status")} AS status,
           {filled("priority")} AS priority, ticket.version_count, ticket.first_updated_at,
           ticket.organization_id, nullif(organization.name, '') AS organization_name, account_id,
           nullif(organization_fields.plan, '') AS plan,
           requester_id, requester.name AS requester_name, requester.role AS requester_role
    FROM {_current_by_run("ticket_export")} ticket
    LEFT JOIN {_current_by_run("organization_export")} organization
        ON organization.id = ticket.organization_id AND organization.view_run = ticket.view_run
    LEFT JOIN {_current_by_run("user_export")} requester
        ON requester.id = requester_id AND requester.view_run = ticket.view_run
    WHERE status IS DISTINCT FROM 'deleted'
"""
