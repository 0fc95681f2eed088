"""DuckDB reference queries for `accounts`."""

from loadbay.plans.fragments_sql import CURRENT_PROJECTS, UNSOLVED, current, total

_RECOGNIZED_REVENUE = f"""(
    SELECT {total("amount")} FROM planned_revenue WHERE account_id = accounts.account_id AND isrecognized = 'T'
)"""

ACCOUNT_OVERVIEW = f"""
    WITH organizations AS {current("organization_export")},
    tickets AS (SELECT account_id, status FROM {current("ticket_export")} JOIN organizations
        ON organizations.id = organization_id),
    projects AS (FROM {CURRENT_PROJECTS} WHERE status IN ('Queue', 'Active', 'Completed'))
    SELECT account_id, segment,
           (SELECT count(*) FROM organizations WHERE account_id = accounts.account_id) AS organization_count,
           (SELECT count(*) FROM tickets WHERE account_id = accounts.account_id) AS ticket_count,
           (SELECT count(*) FROM tickets WHERE account_id = accounts.account_id
               AND status IN {UNSOLVED}) AS unsolved_count,
           (SELECT count(*) FROM projects WHERE customer_id = account_id::VARCHAR) AS project_count,
           (SELECT {total("deal_amount")} FROM projects WHERE customer_id = account_id::VARCHAR) AS deal_amount,
           {_RECOGNIZED_REVENUE} AS recognized_revenue
    FROM accounts
"""

ACCOUNT_HIERARCHY_ROLLUP = f"""
    WITH RECURSIVE own AS (SELECT account_id, {_RECOGNIZED_REVENUE} AS own_revenue FROM accounts), lines AS (
        SELECT account_id, [account_id] AS line FROM accounts
        WHERE parent_account_id IS NULL OR parent_account_id NOT IN (SELECT account_id FROM accounts)
        UNION ALL
        SELECT accounts.account_id, list_append(line, accounts.account_id)
        FROM lines JOIN accounts ON parent_account_id = lines.account_id
    ), below AS (
        SELECT above AS account_id, count(*) - 1 AS descendants, sum(own_revenue) AS total_revenue
        FROM (SELECT unnest(line) AS above, own_revenue FROM lines JOIN own USING (account_id)) GROUP BY above
    )
    SELECT account_id, line[1] AS top_account_id, (len(line) - 1)::INT AS depth, descendants, own_revenue, total_revenue
    FROM own LEFT JOIN lines USING (account_id) LEFT JOIN below USING (account_id)
"""
