"""DuckDB SQL equivalents of the `revenue` plans."""

from loadbay.plans.fragments_sql import total

REVENUE_FEED_REFRESH = """
    SELECT postingperiod, owner, segment, periodname, count(*) AS line_count,
           count(DISTINCT line.account_id) AS account_count, sum(amount) AS amount
    FROM planned_revenue line
    JOIN accounting_periods period ON period.id = postingperiod AND isposting = 'T' AND year(startdate) = 2024
    LEFT JOIN accounts ON accounts.account_id = line.account_id
    GROUP BY ALL
"""

REVENUE_PERIOD_ROLLUP = f"""
    WITH RECURSIVE reached AS (
        SELECT id AS postingperiod, id AS period_id FROM accounting_periods
        UNION SELECT postingperiod, parent_id FROM reached JOIN accounting_periods ON id = period_id
    )
    SELECT period_id, product, periodname, count(*) AS line_count, count(DISTINCT account_id) AS account_count,
           {total("amount")} AS amount, {total("line.amount", "postingperiod = period_id")} AS own_amount
    FROM planned_revenue line JOIN reached USING (postingperiod) JOIN accounting_periods period ON period.id = period_id
    GROUP BY period_id, product, periodname
"""

ACCOUNT_REVENUE_MOVEMENT = """
    WITH earned AS (
        SELECT account_id, date_trunc('month', startdate)::DATE AS revenue_month, sum(amount) AS amount
        FROM planned_revenue JOIN accounting_periods period ON period.id = postingperiod
        WHERE account_id IS NOT NULL AND isposting = 'T' AND startdate IS NOT NULL GROUP BY ALL
    ), calendar AS (
        SELECT account_id,
               unnest(generate_series(min(revenue_month), DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS revenue_month
        FROM earned GROUP BY account_id
    ), months AS (
        SELECT account_id, revenue_month, greatest(coalesce(amount, 0), 0)::DECIMAL(38, 2) AS amount
        FROM calendar LEFT JOIN earned USING (account_id, revenue_month)
    ), compared AS (
        SELECT *, lag(amount, 1, 0) OVER in_order AS previous_amount,
               max(amount) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
        FROM months WINDOW in_order AS (PARTITION BY account_id ORDER BY revenue_month)
    )
    SELECT account_id, revenue_month, amount, previous_amount,
           CASE WHEN amount = 0 THEN 'churn' WHEN previous_amount = 0 AND best_before > 0 THEN 'returning'
                WHEN previous_amount = 0 THEN 'new' WHEN amount > previous_amount THEN 'expansion'
                    ELSE 'contraction' END AS movement
    FROM compared WHERE amount <> previous_amount
"""

_MOVEMENT_TOTALS = ", ".join(
    total("amount - previous_amount", f"movement = '{movement}'")
    + f" AS {movement}_amount"
    for movement in ("new", "returning", "expansion", "contraction", "churn")
)

REVENUE_MONTHLY_BRIDGE = f"""
    WITH movements AS MATERIALIZED ({ACCOUNT_REVENUE_MOVEMENT}), months AS (
        SELECT revenue_month,
               (SELECT {total("amount - previous_amount")} FROM movements
                   WHERE revenue_month < this.revenue_month) AS opening_amount,
               {_MOVEMENT_TOTALS},
               (SELECT sum(amount - previous_amount) FROM movements
                   WHERE revenue_month <= this.revenue_month) AS closing_amount
        FROM movements this GROUP BY revenue_month
    )
    SELECT *, (closing_amount - new_amount - returning_amount) / nullif(opening_amount, 0) AS net_retention FROM months
"""

# New York is four or five hours behind UTC; an offset is valid if the local timestamp round-trips through UTC with it.
REVENUE_TIMES_TO_UTC = r"""
    WITH readings AS (
        SELECT id, CASE WHEN regexp_full_match(lastmodified, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                        THEN TRY_CAST(lastmodified AS TIMESTAMP) END AS reading
        FROM planned_revenue
    ), tried AS (
        SELECT *, timezone('America/New_York', timezone('UTC', reading + INTERVAL 4 HOUR)) = reading AS in_summer,
               timezone('America/New_York', timezone('UTC', reading + INTERVAL 5 HOUR)) = reading AS in_winter
        FROM readings
    )
    SELECT id, CASE WHEN reading IS NULL THEN 'unreadable' WHEN in_summer AND in_winter THEN 'doubled'
                    WHEN in_summer OR in_winter THEN 'plain' ELSE 'skipped' END AS kind,
           reading + to_hours(CASE WHEN in_summer THEN 4 ELSE 5 END) AS modified_at,
           epoch(modified_at)::BIGINT AS modified_epoch, last_day(reading) AS local_month_end,
           last_day(modified_at) AS utc_month_end
    FROM tried
"""
