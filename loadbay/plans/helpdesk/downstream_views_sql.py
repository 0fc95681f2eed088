"""DuckDB SQL equivalent of `downstream_views`: rebuilds every view per run and diffs it against the previous run."""

from loadbay.plans.fragments_sql import FIRST_LOAD_AT, with_valid_updated_at


def _current_by_run(feed: str) -> str:
    return f"""(
        FROM runs JOIN {with_valid_updated_at(feed)} ON synced_at < seen_until
        QUALIFY row_number() OVER (PARTITION BY load_run, id ORDER BY updated_at DESC, export_id DESC) = 1
    )"""


DOWNSTREAM_VIEWS_MAINTENANCE = f"""
    WITH runs (load_run, seen_until) AS (
        VALUES (1, {FIRST_LOAD_AT}), (2, TIMESTAMP '2024-06-24'), (3, TIMESTAMP 'infinity')
    ),
    users AS (SELECT load_run AS user_run, id AS user_id, name AS user_name FROM {_current_by_run("user_export")}),
    organizations AS (
        SELECT load_run, id AS organization_id, name AS organization_name FROM {_current_by_run("organization_export")}
    ),
    tickets AS (
        FROM {_current_by_run("ticket_export")} LEFT JOIN organizations USING (load_run, organization_id)
        WHERE status IS DISTINCT FROM 'deleted'
    ),
    views AS (
        SELECT load_run, view_name, id,
               struct_pack(status, organization_name, user_name, ticket_count, last_updated_at) AS content
        FROM (
            SELECT load_run, 'customer' AS view_name, id, status, organization_name, user_name
            FROM tickets LEFT JOIN users ON user_run = load_run AND user_id = requester_id
            UNION ALL BY NAME
            SELECT load_run, 'support' AS view_name, id, status, user_name
            FROM tickets LEFT JOIN users ON user_run = load_run AND user_id = assignee_id
            UNION ALL BY NAME
            SELECT load_run, 'organization' AS view_name, organization_id AS id, organization_name,
                   count(*) AS ticket_count, max(updated_at) AS last_updated_at
            FROM tickets WHERE organization_id IS NOT NULL GROUP BY load_run, organization_id, organization_name
        )
    ),
    earlier AS (SELECT load_run + 1 AS load_run, view_name, id, content AS old_content FROM views WHERE load_run < 3)
    SELECT load_run, view_name, id,
           CASE WHEN old_content IS NULL THEN 'insert' WHEN content IS NULL THEN 'delete' ELSE 'update' END AS change,
           unnest(coalesce(content, old_content))
    FROM views FULL JOIN earlier USING (load_run, view_name, id)
    WHERE content IS DISTINCT FROM old_content
"""
