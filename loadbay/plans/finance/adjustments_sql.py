"""DuckDB SQL equivalents of the `adjustments` plans."""

from loadbay.plans.fragments_sql import utc

_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5) + "$"

# `typed` has one row per data line; `accepted` excludes files with an invalid line or a duplicate account ID.
TYPED_LINES = f"""
    cut AS (
        SELECT *, list_transform(
            [{", ".join(f"regexp_extract(line_text, '{_LINE_PATTERN}', {group})" for group in range(1, 6))}],
            lambda cell: nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        ) AS cells
        FROM adjustment_lines WHERE line_no <> 1 AND line_text <> ''
    ), judged AS (
        SELECT *, CASE WHEN NOT regexp_matches(line_text, '{_LINE_PATTERN}') THEN 'shape'
                       WHEN NOT regexp_full_match(coalesce(cells[1], ''), '[0-9]{{1,18}}([.]0)?') THEN 'account_id'
                       WHEN NOT regexp_full_match(cells[4],
                           '-?[0-9]{{1,16}}([.][0-9]{{1,2}})?') THEN 'balance' END AS problem,
               CASE WHEN problem IS NULL THEN cells END AS good
        FROM cut
    ), typed AS (
        SELECT line_id, file_name, line_no, {utc("dropped_at")} AS dropped_at,
               string_split(good[1], '.')[1]::BIGINT AS account_id,
               good[2] AS segment, good[3] AS owner, good[4]::DECIMAL(18, 2) AS balance, good[5] AS note, problem
        FROM judged
    ), accepted AS (
        FROM typed SEMI JOIN (
            SELECT file_name FROM typed GROUP BY file_name HAVING count(DISTINCT account_id) = count(*)
        ) USING (file_name)
    )
"""

ADJUSTMENT_CSV_INGEST = f"WITH {TYPED_LINES} SELECT * EXCLUDE (dropped_at) FROM typed"


def _changes(name: str) -> str:
    return f"""
        SELECT line_id, '{name}' AS column_name, account_id, file_name, dropped_at,
               coalesce(lag(accepted.{name}) OVER (PARTITION BY account_id ORDER BY dropped_at, line_id),
                   accounts.{name})::VARCHAR
                   AS old_value,
               accepted.{name}::VARCHAR AS new_value
        FROM accepted JOIN accounts USING (account_id) WHERE accepted.{name} IS NOT NULL
        QUALIFY old_value IS DISTINCT FROM new_value
    """


ACCOUNT_ADJUSTMENT_AUDIT = f"WITH {TYPED_LINES} " + " UNION ALL ".join(
    map(_changes, ("segment", "owner", "balance"))
)
