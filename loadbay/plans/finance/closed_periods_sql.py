"""DuckDB SQL equivalents of the `closed_periods` plans."""

from loadbay.plans.fragments_sql import total

_POSTED_PERIOD_FILTER = (
    "isposting = 'T' AND id IN (SELECT postingperiod FROM planned_revenue)"
)

CLOSED_PERIOD_REVENUE_LOAD = f"""
    WITH chosen AS (
        SELECT id FROM accounting_periods WHERE {_POSTED_PERIOD_FILTER} AND enddate + 1 IN (DATE '2023-12-31', DATE '2024-01-31')
        ORDER BY id DESC LIMIT 2
    )
    SELECT *, TIMESTAMP '2024-02-15' AS date_inserted FROM planned_revenue
    WHERE postingperiod IN (FROM chosen) OR NOT EXISTS (FROM chosen)
"""

CLOSED_PERIOD_BACKFILL = f"""
    WITH choices AS (
        SELECT month::DATE AS as_of, count(id)::INT AS candidates, list(id ORDER BY id DESC) AS ids
        FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) months(month)
        LEFT JOIN (FROM accounting_periods WHERE {_POSTED_PERIOD_FILTER})
            ON enddate + 1 IN (last_day(month - INTERVAL 1 MONTH), last_day(month - INTERVAL 2 MONTH))
        GROUP BY month
    )
    SELECT as_of, candidates, ids[1] AS first_period, ids[2] AS second_period, candidates = 0 AS loads_everything,
           count(id) AS line_count, {total("amount")} AS amount
    FROM choices LEFT JOIN planned_revenue ON candidates = 0 OR postingperiod IN (ids[1], ids[2]) GROUP BY ALL
"""
