"""DuckDB SQL equivalents of `field_reports`, except for the pivoted table, whose schema depends on the data."""

from loadbay.plans.fragments_sql import current, field_value, versions

TICKET_FIELD_VALUES = f"""
    SELECT ticket_id, field_id, title, title IS NOT NULL AS known,
           CASE WHEN title IS DISTINCT FROM 'Current Summary' THEN {field_value("fields", "field_id")} END
               AS field_value
    FROM (
        SELECT id AS ticket_id, fields,
               unnest(list_distinct(list_transform(fields, lambda field: field.id))) AS field_id
        FROM {current("ticket_export")}
    ) LEFT JOIN ticket_fields ON ticket_fields.id = field_id
"""

TICKET_FIELD_CHANGES = f"""
    SELECT ticket_id, changed_at, field_id, title,
           {field_value("fields_before", "field_id")} AS old_value, {field_value("fields", "field_id")} AS new_value
    FROM (
        SELECT id AS ticket_id, updated_at AS changed_at, fields, lag(fields) OVER in_time AS fields_before
        FROM {versions("ticket_export")}
        WINDOW in_time AS (PARTITION BY id ORDER BY updated_at) QUALIFY row_number() OVER in_time > 1
    ), (SELECT id AS field_id, title FROM ticket_fields WHERE title <> 'Current Summary')
    WHERE old_value IS DISTINCT FROM new_value
"""

CUSTOM_FIELD_USAGE = f"""
    SELECT coalesce(id, field_id) AS field_id, ticket_fields.title, count(ticket_id) AS ticket_count,
           count(field_value) AS filled_count, count(DISTINCT field_value) AS distinct_values
    FROM ticket_fields FULL JOIN ({TICKET_FIELD_VALUES}) ON field_id = id GROUP BY ALL
"""
