"""DuckDB SQL equivalents of `followups`."""

from loadbay.plans.fragments_sql import current

_TICKETS = f"(SELECT id, status, followup_ids, via.source.from_.ticket_id AS parent_id FROM {current('ticket_export')})"

FOLLOWUP_CHAIN_ROOTS = f"""
    WITH RECURSIVE tickets AS MATERIALIZED {_TICKETS}, chains AS (
        SELECT id, id AS root_id, 0 AS depth FROM tickets WHERE parent_id IS NULL
               OR parent_id NOT IN (SELECT id FROM tickets)
        UNION ALL SELECT tickets.id, root_id, depth + 1 FROM chains JOIN tickets ON parent_id = chains.id
    )
    SELECT id, root_id, depth, chain_size
    FROM tickets LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size FROM chains) USING (id)
"""

TICKET_FOLLOWUP_REPAIR = f"""
    WITH tickets AS {_TICKETS}, lists AS (
        SELECT id, list_distinct(coalesce(followup_ids, [])) AS listed,
               list_sort(list_distinct(list_concat(listed, children))) AS whole
        FROM tickets JOIN (SELECT parent_id AS id, list(id) AS children FROM tickets WHERE parent_id <> id
            GROUP BY parent_id) USING (id)
        WHERE status = 'closed'
    )
    SELECT id, array_to_string(whole, ',') AS followup_ids, len(listed)::INT AS listed_count,
           (len(whole) - len(listed))::INT AS added_count
    FROM lists WHERE added_count > 0
"""
