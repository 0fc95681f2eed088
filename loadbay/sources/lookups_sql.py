"""DuckDB SQL equivalent of `lookups.lookup_retry_outcomes`."""

LOOKUP_RETRY_OUTCOMES = """
    WITH attempts AS (
        SELECT *, row_number() OVER (PARTITION BY ticket_id, endpoint ORDER BY response_id) AS attempts,
               count(*) OVER (PARTITION BY ticket_id, endpoint) AS recorded,
               status IS NULL OR status = 429 OR status >= 500 AS passing
        FROM ticket_responses
    )
    SELECT ticket_id, endpoint, attempts::INT AS attempts, response_id, status,
           CASE WHEN status = 200 THEN 'ok' WHEN passing THEN 'gave_up' ELSE 'refused' END AS outcome
    FROM attempts WHERE NOT passing OR attempts IN (3, recorded)
    QUALIFY row_number() OVER (PARTITION BY ticket_id, endpoint ORDER BY response_id) = 1
"""
