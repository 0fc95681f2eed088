"""DuckDB SQL queries that reproduce the final tables of the `helpdesk` streams."""

from loadbay.plans.fragments_sql import (
    current,
    with_valid_updated_at,
    encode_email,
    field_value,
    filled,
    list_to_string,
    parse_response_json,
    utc,
)

TICKET_STREAM_LOAD = f"""
    SELECT DISTINCT export_id, id, updated_at, synced_at, {filled("status")} AS status, {filled("subject")} AS subject,
           NULL::VARCHAR AS description, {field_value("fields", "tier_id")} AS tier,
           {field_value("fields", "area_id")} AS product_area, {filled(list_to_string("tags", quote=True))} AS tags,
           via.source.from_.ticket_id AS parent_id
    FROM {with_valid_updated_at("ticket_export")}, (
        SELECT min(id) FILTER (title = 'Tier') AS tier_id, min(id) FILTER (title = 'Product Area') AS area_id
        FROM ticket_fields
    )
"""

USER_STREAM_UPSERT = f"""
    SELECT id, updated_at, export_id, name, {encode_email("email")} AS email, role, active, organization_id
    FROM {current("user_export")}
"""

CLOSED_TICKET_METRICS_STREAM = f"""
    SELECT export_id, response_id, id AS ticket_id, synced_at, fetched_at, resolution_minutes
    FROM (SELECT DISTINCT export_id, id, {utc("synced_at")} AS synced_at FROM ticket_export WHERE status = 'closed')
    LEFT JOIN (
        SELECT response_id, ticket_id, {utc("fetched_at")} AS fetched_at,
               (({parse_response_json()})->>'$.ticket_metric.resolution_minutes.calendar')::INT AS resolution_minutes
        FROM ticket_responses WHERE endpoint = 'metrics' AND status = 200
    ) fetches ON fetches.ticket_id = id AND fetched_at BETWEEN synced_at AND synced_at + INTERVAL 1 HOUR
"""
