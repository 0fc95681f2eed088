"""DuckDB SQL equivalents of the plans in `wide_table`."""

from loadbay.plans.fragments_sql import CURRENT_PROJECTS, REPORT_TIME
from loadbay.plans.projects.child_tables_sql import PROJECT_CHILD_TABLES
from loadbay.plans.projects.records import MAIN_WORKSPACE

_TIMESTAMP_FIELDS = ("created_at", "updated_at")
_AUDIT_FIELDS = (
    *_TIMESTAMP_FIELDS,
    "created_by_type",
    "created_by_id",
    "updated_by_type",
    "updated_by_id",
)
_LINKED_FIELDS = (
    "color",
    *_TIMESTAMP_FIELDS,
    "association.id",
    "association.target_id",
)
_STAGE_FIELDS = (
    "id",
    "name",
    "status",
    "is_active",
    "order",
    "workspace_id",
    *_AUDIT_FIELDS,
)
_STAGE_CHANGE_FIELDS = (
    "id",
    "stage_from_id",
    "stage_to_id",
    "status_from",
    "status_to",
    "days",
    *_AUDIT_FIELDS,
)


def _columns(prefix: str, paths: tuple[str, ...]) -> str:
    return ", ".join(f'item.{path} AS "{prefix}{path}"' for path in paths)


def _child_query(child: str, join_key: str, columns: str) -> str:
    unnest_query = f"(SELECT id, unnest({child}) AS item FROM projects)"
    return f"(SELECT DISTINCT {join_key} AS id, {columns} FROM {unnest_query} WHERE item IS NOT NULL)"


_SOURCE_ID = "item.association.source_id"
_STAGE_COLUMNS = _columns(
    "",
    tuple(
        f"{side}.{name}"
        for side in ("stage_from", "stage_to")
        for name in _STAGE_FIELDS
    ),
)

_BRIDGE_SERVICES_QUERY = """
    SELECT id, item.service AS bridge_service,
           string_agg(item.resource_id, ' ' ORDER BY pos) FILTER (item.type = 'linked') AS linked,
           string_agg(item.resource_id, ' ' ORDER BY pos) FILTER (item.type = 'parent') AS parent
    FROM (SELECT id, generate_subscripts(bridges, 1) AS pos, unnest(bridges) AS item FROM projects)
    WHERE item.service IS NOT NULL AND item.type IS NOT NULL GROUP BY id, item.service
"""

PROJECT_WIDE_LOAD = f"""
    WITH projects AS (
        SELECT unnest(cast_to_type(replace(to_json(served), '''', '')::JSON, served)) FROM {CURRENT_PROJECTS} served
        WHERE workspace_id = '{MAIN_WORKSPACE}' AND status IN ('Queue', 'Active', 'Completed')
    ), results AS (
        SELECT DISTINCT {_columns("result_", ("id", "value", "status", *_TIMESTAMP_FIELDS))}, item.id AS result_id_new
        FROM (SELECT result AS item FROM projects)
    ), services AS ({_BRIDGE_SERVICES_QUERY})
    SELECT *, NULL::VARCHAR AS stage_from, NULL::VARCHAR AS stage_to, {REPORT_TIME} AS date_inserted
    FROM (SELECT * EXCLUDE (export_id, bridges, tags, territories, stage_history, result, result_reasons) FROM projects)
    LEFT JOIN results USING (result_id)
    FULL JOIN services USING (id)
    FULL JOIN {_child_query("tags", _SOURCE_ID, _columns("tags_", ("id", "label", *_LINKED_FIELDS)))} USING (id)
    FULL JOIN {_child_query("territories", _SOURCE_ID, _columns("territories_", ("id", "name", *_LINKED_FIELDS)))} USING (id)
    FULL JOIN {_child_query("stage_history", "item.project_id", _columns("stage_history_", _STAGE_CHANGE_FIELDS) + ", " + _STAGE_COLUMNS)}
        USING (id)
    LEFT JOIN {_child_query("result_reasons", "id", _columns("result_reasons_", ("id", "title", *_TIMESTAMP_FIELDS)))} USING (id)
"""

PROJECT_BRIDGE_PIVOT = f"WITH projects AS {CURRENT_PROJECTS} {_BRIDGE_SERVICES_QUERY}"

PROJECT_RESULT_CONFLICTS = f"""
    SELECT *, count(*) OVER (PARTITION BY result_id) AS content_count FROM (
        SELECT {_columns("result_", ("id", "value", "status", *_TIMESTAMP_FIELDS))}, count(*) AS project_count
        FROM (SELECT result AS item FROM {CURRENT_PROJECTS}) WHERE item.id IS NOT NULL GROUP BY ALL
    ) QUALIFY content_count > 1
"""

PROJECT_ORPHAN_CHILDREN = f"""
    SELECT named_project_id, child, count(*) AS child_count
    FROM ({PROJECT_CHILD_TABLES}) ANTI JOIN project_export ON id = named_project_id GROUP BY ALL
"""
