"""DuckDB SQL equivalent of `json_shapes`."""

from loadbay.plans.fragments_sql import parse_response_json

JSON_SCHEMA_DISCOVERY = f"""
    WITH RECURSIVE answers AS MATERIALIZED (
        SELECT 'page ' || page_id AS row_id, entity AS source, {parse_response_json()} AS node FROM api_pages
        UNION ALL SELECT 'response ' || response_id, endpoint, {parse_response_json()} FROM ticket_responses
    ), nodes AS (
        SELECT row_id, source, '' AS path, node FROM answers WHERE json_type(node) = 'OBJECT'
        UNION ALL
        SELECT row_id, source, path || coalesce('.' || unnest(json_keys(node)), '[]'),
               unnest(CASE json_type(node) WHEN 'OBJECT' THEN node->'$.*' ELSE node->'$[*]' END)
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    ), typed AS (
        SELECT row_id, source, path[2:] AS path,
               CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object'
                    WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                        ELSE 'number' END AS json_type
        FROM nodes WHERE path <> ''
    )
    SELECT source, path, json_type, count(*) AS occurrences, count(DISTINCT row_id) AS bodies,
           count(*) FILTER (json_type <> 'null') OVER (PARTITION BY source, path) > 1 AS conflicting
    FROM typed GROUP BY source, path, json_type
"""
