"""DuckDB SQL equivalent of the plan in `lookup_tables`."""

from loadbay.plans.fragments_sql import REPORT_TIME, parse_response_json
from loadbay.plans.projects.records import MAIN_WORKSPACE

PROJECT_LOOKUPS_RELOAD = f"""
    WITH pages AS (
        FROM (SELECT entity, listing_id, page_no, page_id, {parse_response_json()} AS page FROM api_pages)
        WHERE entity IN ('stages', 'workspaces', 'territories', 'metas') AND json_type(page->'data') = 'ARRAY'
        QUALIFY row_number() OVER (PARTITION BY entity, listing_id, page_no ORDER BY page_id DESC) = 1
    ), whole AS (
        FROM pages JOIN (
            SELECT entity, listing_id, greatest((page->>'$.meta.last_page')::INT, 1) AS last_page FROM pages
            WHERE page_no = 1
        ) USING (entity, listing_id)
        WHERE page_no BETWEEN 1 AND last_page QUALIFY count(*) OVER (PARTITION BY entity, listing_id) = last_page
    )
    SELECT entity, record->>'id' AS id, record->>(CASE entity WHEN 'metas' THEN 'value' ELSE 'name' END) AS name,
           record->>'status' AS status, record->>'color' AS color, (record->>'order')::INT AS stage_order,
           record->>'created_at' AS created_at, record->>'updated_at' AS updated_at,
           CASE WHEN entity <> 'stages' THEN {REPORT_TIME} END AS date_inserted
    FROM (SELECT entity, unnest(page->'$.data[*]') AS record FROM whole)
    WHERE json_type(record) <> 'NULL' AND CASE entity WHEN 'stages' THEN (record->>'workspace_id') = '{MAIN_WORKSPACE}'
                                                      WHEN 'metas' THEN (record->>'type') = 'project_result'
                                                          ELSE true END
"""
