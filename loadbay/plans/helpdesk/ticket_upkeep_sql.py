"""DuckDB SQL reference queries for `ticket_upkeep`."""

from loadbay.plans.fragments_sql import (
    with_valid_updated_at,
    instant,
    drop_null_items,
    utc,
)

TICKET_CURRENT_UPSERT = f"""
    WITH best AS (
        SELECT *, date_trunc('quarter', synced_at)::DATE AS batch FROM {with_valid_updated_at("ticket_export")}
        QUALIFY row_number() OVER (PARTITION BY id, batch ORDER BY updated_at DESC, export_id DESC) = 1
    ), ranked AS (SELECT *, rank() OVER (PARTITION BY id ORDER BY updated_at, export_id) AS standing FROM best),
    applied AS (FROM ranked QUALIFY standing = max(standing) OVER (PARTITION BY id ORDER BY batch))
    SELECT id, updated_at, export_id, status, assignee_id, (count(*) OVER (PARTITION BY id))::INT AS times_applied,
           batch AS last_batch
    FROM applied QUALIFY batch = max(batch) OVER (PARTITION BY id) AND status IS DISTINCT FROM 'deleted'
"""

TICKET_LOG_COMPACTION = f"""
    WITH log AS (
        SELECT *, {instant("updated_at")} AS changed_at,
               coalesce(len({drop_null_items("followup_ids")}), 0)::INT AS followup_count
        FROM ticket_export
    )
    SELECT export_id, id, updated_at, {utc("synced_at")} AS synced_at, status, followup_count,
           count(*) OVER copies - 1 AS removed
    FROM log
    WINDOW copies AS (PARTITION BY id, changed_at, CASE WHEN changed_at IS NULL THEN export_id END)
    QUALIFY row_number() OVER (copies ORDER BY followup_count > 0 DESC, log.synced_at DESC, export_id DESC) = 1
"""
