"""DuckDB SQL equivalents of `version_loads`."""

from loadbay.plans.fragments_sql import (
    FIRST_LOAD_AT,
    REPORT_TIME,
    with_valid_updated_at,
    encode_email,
    latest_deliveries,
    list_to_string,
    two_run_versions,
    versions,
)

_DATE_INSERTED = (
    f"CASE load_run WHEN 1 THEN {FIRST_LOAD_AT} ELSE {REPORT_TIME} END AS date_inserted"
)

USER_INCREMENTAL_LOAD = f"""
    SELECT id, updated_at, export_id, name, {encode_email("email")} AS email, role, active, organization_id,
           {list_to_string("tags", quote=True)} AS tags, photo.file_name AS photo_file_name,
           to_json(photo.thumbnails)::VARCHAR AS photo_thumbnails, {_DATE_INSERTED}
    FROM {two_run_versions("user_export")}
"""

ORGANIZATION_INCREMENTAL_LOAD = f"""
    SELECT id, updated_at, export_id, nullif(name, '') AS name, account_id,
           nullif({list_to_string("domain_names", quote=True)}, '') AS domain_names,
           nullif({list_to_string("tags", quote=True)}, '') AS tags,
           nullif({encode_email("organization_fields.contact_email")}, '') AS contact_email,
           nullif(organization_fields.plan, '') AS plan, nullif(organization_fields.region, '') AS region,
           {_DATE_INSERTED}
    FROM {two_run_versions("organization_export")}
"""


def _after_run_cte(run_id: int, run_date: str) -> str:
    previous_cte = f"after_run_{run_id - 1}"
    incoming_subquery = f"""(
        FROM feed, (SELECT max(updated_at) AS mark FROM {previous_cte})
        WHERE synced_at < TIMESTAMP '{run_date}' AND coalesce(updated_at >= mark - INTERVAL 7 DAY, true)
    )"""
    return f"""after_run_{run_id} AS MATERIALIZED (
        FROM {previous_cte} UNION ALL
        SELECT id, updated_at, export_id, status, DATE '{run_date}', coalesce(updated_at < mark, false)
        FROM {latest_deliveries(incoming_subquery)} taken ANTI JOIN {previous_cte} USING (id, updated_at)
    )"""


_RUN_DAYS = (
    "2023-04-01",
    "2023-07-01",
    "2023-10-01",
    "2024-01-01",
    "2024-04-01",
    "2024-07-01",
)

TICKET_LOOKBACK_APPEND = f"""
    WITH feed AS (SELECT id, updated_at, export_id, status, synced_at FROM {with_valid_updated_at("ticket_export")}),
    after_run_0 AS (SELECT id, updated_at, export_id, status, NULL::DATE AS run_date, false AS recovered FROM feed
        WHERE false),
    {", ".join(_after_run_cte(run_id, run_date) for run_id, run_date in enumerate(_RUN_DAYS, 1))}
    FROM after_run_{len(_RUN_DAYS)}
"""

USER_LOAD_RECONCILIATION = f"""
    SELECT id, updated_at, feed.export_id, stored.export_id AS stored_export_id,
           CASE WHEN stored.export_id IS NULL THEN 'missed' ELSE 'redelivered' END AS finding
    FROM {versions("user_export")} feed LEFT JOIN {two_run_versions("user_export")} stored USING (id, updated_at)
    WHERE feed.export_id IS DISTINCT FROM stored.export_id
"""
