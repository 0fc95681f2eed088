"""DuckDB SQL reference queries for `ticket_rows`."""

from loadbay.plans.fragments_sql import FIRST_LOAD_AT, field_value, utc

TICKET_FLATTEN_REDACT = """
    WITH private AS (SELECT coalesce(list(id), []) AS private_ids FROM ticket_fields WHERE title = 'Current Summary')
    SELECT DISTINCT export_id, id, subject, NULL::VARCHAR AS description,
           to_json(tags)::VARCHAR AS tags, to_json(followup_ids)::VARCHAR AS followup_ids,
           to_json(list_transform(fields, lambda field:
               CASE WHEN list_contains(private_ids, field.id) THEN {'id': field.id, 'value': NULL} ELSE field END
           ))::VARCHAR AS fields,
           via.channel AS via_channel, via.source.from_.ticket_id AS via_source_from__ticket_id,
           to_json(slas.policy_metrics)::VARCHAR AS slas_policy_metrics
    FROM ticket_export, private
"""

TICKET_SCHEMA_EVOLUTION = f"""
    WITH loads AS (
        SELECT id AS field_id, title, CASE WHEN {utc("created_at")} < {FIRST_LOAD_AT} THEN 1 ELSE 2 END AS added_in_load
        FROM ticket_fields
    ), named AS (
        SELECT *, 'fields.' || title || CASE
                   WHEN row_number() OVER (PARTITION BY lower(title) ORDER BY added_in_load, field_id) > 1
                   THEN '_' || field_id ELSE '' END AS column_name
        FROM loads
    ), cells AS (
        SELECT field_id, {field_value("fields", "field_id")} AS cell
        FROM named, (SELECT DISTINCT export_id, synced_at, fields FROM ticket_export)
        WHERE title <> 'Current Summary' AND (added_in_load = 1 OR {utc("synced_at")} >= {FIRST_LOAD_AT})
    )
    SELECT field_id, column_name, added_in_load, count(cell) AS filled, count(DISTINCT cell) AS distinct_values
    FROM named LEFT JOIN cells USING (field_id) GROUP BY ALL
"""
