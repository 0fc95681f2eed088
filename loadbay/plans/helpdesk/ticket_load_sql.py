"""DuckDB SQL reference queries for `ticket_load`."""

from loadbay.plans.fragments_sql import (
    field_value,
    filled,
    list_to_string,
    two_run_versions,
)

TICKET_INCREMENTAL_LOAD = f"""
    WITH stored AS {two_run_versions("ticket_export")},
    titled AS (
        SELECT min(id) FILTER (title = 'Tier') AS tier_id, min(id) FILTER (title = 'Renewal Risk') AS risk_id
        FROM ticket_fields
    ), children AS (
        SELECT parent_id AS id, string_agg(child_id, ',' ORDER BY child_id) AS child_ids
        FROM (SELECT DISTINCT via.source.from_.ticket_id AS parent_id, id AS child_id FROM stored WHERE load_run = 2)
        GROUP BY parent_id
    )
    SELECT id, updated_at, export_id, load_run, {filled("status")} AS status, organization_id,
           {filled("subject")} AS subject, NULL::VARCHAR AS description, NULL::VARCHAR AS current_summary,
           {field_value("fields", "tier_id")} AS tier, {field_value("fields", "risk_id")} AS renewal_risk,
           {filled(list_to_string("tags", quote=True))} AS tags,
           {filled(list_to_string("collaborator_ids"))} AS collaborator_ids,
           {filled(list_to_string("follower_ids"))} AS follower_ids,
           {filled(list_to_string("email_cc_ids"))} AS email_cc_ids,
           {filled(list_to_string("sharing_agreement_ids"))} AS sharing_agreement_ids,
           coalesce({filled(list_to_string("followup_ids"))}, CASE WHEN load_run = 1
               AND status = 'closed' THEN child_ids END)
               AS followup_ids,
           via.source.from_.ticket_id AS parent_id
    FROM titled, stored LEFT JOIN children USING (id)
"""
