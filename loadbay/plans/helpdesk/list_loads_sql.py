"""DuckDB SQL equivalents of `list_loads`."""

from loadbay.plans.fragments_sql import UNSOLVED, current, parse_response_json

_PAGINATION_CTES = f"""
    WITH RECURSIVE attempts AS (
        SELECT *, coalesce(json_type(page->entity) = 'ARRAY', false) AS usable
        FROM (SELECT entity, listing_id, page_id, page_cursor, {parse_response_json()} AS page FROM api_pages)
        WHERE entity IN ('groups', 'group_memberships', 'organization_fields', 'organization_memberships')
    ), pages AS (
        SELECT *, coalesce((page->>'$.meta.has_more')::BOOLEAN, false) AS has_more, page->>'$.links.next' AS next_cursor
        FROM attempts WHERE usable
        QUALIFY row_number() OVER (PARTITION BY entity, listing_id, page_cursor ORDER BY page_id DESC) = 1
    ), links AS (
        SELECT this.page_id, following.page_id AS next_id
        FROM pages this JOIN pages following USING (entity, listing_id)
        WHERE this.has_more AND following.page_cursor IS NOT DISTINCT FROM this.next_cursor
    ), walk AS (
        SELECT page_id FROM pages WHERE page_cursor IS NULL
        UNION SELECT next_id FROM walk JOIN links USING (page_id)
    ), visited AS (FROM pages JOIN walk USING (page_id) LEFT JOIN links USING (page_id)),
    outcomes AS (
        SELECT entity, listing_id, count(*) AS pages_read,
               CASE WHEN NOT bool_and(has_more) THEN 'complete'
                   WHEN count(next_id) = count(*) THEN 'loop' END AS outcome
        FROM visited GROUP BY ALL
    ), records AS (
        FROM (SELECT entity, listing_id, page_id, unnest(page->entity->'$[*]') AS record FROM visited)
        WHERE json_type(record) <> 'NULL'
    )
"""


def _full_load_query(entity: str, columns: str) -> str:
    return f"""{_PAGINATION_CTES}
        SELECT (record->>'id')::BIGINT AS id, {columns}, record->>'created_at' AS created_at,
               record->>'updated_at' AS updated_at
        FROM records JOIN outcomes USING (entity, listing_id) WHERE entity = '{entity}' AND outcome = 'complete'
    """


_IS_DEFAULT = "(record->>'default')::BOOLEAN AS is_default"
_USER = "(record->>'user_id')::BIGINT AS user_id"

GROUPS_FULL_LOAD = _full_load_query(
    "groups",
    f"""record->>'name' AS name, record->>'description' AS description, {_IS_DEFAULT},
        (record->>'deleted')::BOOLEAN AS is_deleted""",
)
GROUP_MEMBERSHIPS_FULL_LOAD = _full_load_query(
    "group_memberships",
    f"{_USER}, (record->>'group_id')::BIGINT AS group_id, {_IS_DEFAULT}",
)
ORGANIZATION_MEMBERSHIPS_FULL_LOAD = _full_load_query(
    "organization_memberships",
    f"{_USER}, (record->>'organization_id')::BIGINT AS organization_id, {_IS_DEFAULT}",
)
ORGANIZATION_FIELDS_FULL_LOAD = _full_load_query(
    "organization_fields",
    """record->>'key' AS field_key, record->>'title' AS title, record->>'type' AS field_type,
       (record->>'active')::BOOLEAN AS active, record->>'options' AS options,
       json_array_length(record->>'options')::INT AS option_count""",
)

CURSOR_LISTING_AUDIT = f"""{_PAGINATION_CTES}
    SELECT entity, listing_id, coalesce(outcome, 'missing') AS outcome, coalesce(pages_read, 0) AS pages_read,
           coalesce(record_count, 0) AS record_count, coalesce(distinct_ids, 0) AS distinct_ids,
           coalesce(page_count, 0) - coalesce(pages_read, 0) AS stray_pages, unusable_rows
    FROM (SELECT entity, listing_id, count(*) FILTER (NOT usable) AS unusable_rows FROM attempts GROUP BY ALL)
    LEFT JOIN (SELECT entity, listing_id, count(*) AS page_count FROM pages GROUP BY ALL) USING (entity, listing_id)
    LEFT JOIN outcomes USING (entity, listing_id)
    LEFT JOIN (
        SELECT entity, listing_id, count(*) AS record_count, count(DISTINCT record->>'id') AS distinct_ids
        FROM records GROUP BY ALL
    ) USING (entity, listing_id)
"""

REPEATED_LIST_RECORDS = f"""{_PAGINATION_CTES}
    SELECT entity, (record->>'id')::BIGINT AS id, count(*) AS copies,
           min(page_id) AS first_page_id, max(page_id) AS last_page_id
    FROM records JOIN outcomes USING (entity, listing_id) WHERE outcome = 'complete' AND id IS NOT NULL
    GROUP BY ALL HAVING copies > 1
"""

TICKET_ASSIGNMENT_AUDIT = f"""
    WITH members AS ({GROUP_MEMBERSHIPS_FULL_LOAD})
    SELECT group_id, assignee_id, count(*) AS ticket_count, min(updated_at) AS oldest_change,
           EXISTS (FROM members WHERE members.group_id = ticket.group_id AND user_id = assignee_id) AS is_member
    FROM {current("ticket_export")} ticket
    WHERE status IN {UNSOLVED} AND group_id IS NOT NULL AND assignee_id IS NOT NULL GROUP BY group_id, assignee_id
"""
