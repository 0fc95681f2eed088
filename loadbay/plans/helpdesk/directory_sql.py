"""DuckDB SQL equivalents of the `directory` plans."""

import string

from loadbay.plans.fragments_sql import FIRST_LOAD_AT, current, utc, versions

ORGANIZATION_CHANGE_HISTORY = f"""
    WITH states AS (
        SELECT id, updated_at, nullif(name, '') AS name, account_id,
               nullif(organization_fields.plan, '') AS plan, nullif(organization_fields.region, '') AS region
        FROM {versions("organization_export")}
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at)
                  - row_number() OVER (PARTITION BY id, name, account_id, plan, region ORDER BY updated_at) AS spell
        FROM states
    )
    SELECT id, min(updated_at) AS valid_from,
           lead(min(updated_at)) OVER (PARTITION BY id ORDER BY min(updated_at)) AS valid_to,
           name, account_id, plan, region, count(*) AS version_count
    FROM numbered GROUP BY id, spell, name, account_id, plan, region
"""

ORGANIZATION_MEMBER_LISTS = f"""
    SELECT organization_id, count(*) AS member_count, string_agg(id, ',' ORDER BY id) AS member_ids,
           string_agg(id, ',' ORDER BY id) FILTER (role = 'agent') AS agent_ids
    FROM {current("user_export")} WHERE organization_id IS NOT NULL AND active IS NOT false GROUP BY ALL
"""

_TAGS = "['billing', 'login', 'outage', 'upgrade', 'api']"

ORGANIZATIONS_WITH_ALL_TAGS = f"""
    SELECT organization_id, count(*) AS ticket_count, count(*) FILTER (list_has_any(tags, {_TAGS})) AS tagged_count
    FROM {current("ticket_export")} WHERE organization_id IS NOT NULL
    GROUP BY organization_id HAVING list_has_all(flatten(list(tags)), {_TAGS})
"""

DUPLICATE_USER_ADDRESSES = f"""
    SELECT id, min(id) OVER (PARTITION BY address) AS kept_id, count(*) OVER (PARTITION BY address) AS user_count
    FROM (
        SELECT id, translate(trim(email, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS address
        FROM {current("user_export")}
    ) WHERE address <> '' QUALIFY user_count > 1
"""

_DIFFERING = ", ".join(
    f"CASE WHEN stale.{name} IS DISTINCT FROM fresh.{name} THEN '{name}' END"
    for name in ("email", "name", "organization_id", "role", "tags")
)

USER_SNAPSHOT_DIFF = f"""
    WITH early AS (FROM user_export WHERE {utc("synced_at")} < {FIRST_LOAD_AT})
    SELECT id, CASE WHEN stale.export_id IS NULL THEN 'insert' WHEN fresh.export_id IS NULL THEN 'delete'
           ELSE 'update' END
               AS change_type,
           CASE WHEN change_type = 'update' THEN concat_ws(',', {_DIFFERING}) END AS changed_columns,
           stale.export_id AS old_export_id, fresh.export_id AS new_export_id
    FROM (FROM {current("early")} WHERE active IS NOT false) stale
    FULL JOIN (FROM {current("user_export")} WHERE active IS NOT false) fresh USING (id)
    WHERE changed_columns IS DISTINCT FROM ''
"""
