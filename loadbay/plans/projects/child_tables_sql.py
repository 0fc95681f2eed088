"""DuckDB SQL equivalent of the plan in `child_tables`."""

from loadbay.plans.fragments_sql import CURRENT_PROJECTS


def _child_query(
    child: str,
    child_id: str,
    label: str,
    foreign_key: str = "holder",
    items: str | None = None,
) -> str:
    items = items or child
    return f"""
        SELECT holder AS project_id, '{child}' AS child, pos::INT AS pos, item.{child_id} AS child_id,
               item.{label} AS label,
               {foreign_key} AS named_project_id, {foreign_key} IS DISTINCT FROM holder AS misfiled
        FROM (SELECT id AS holder, generate_subscripts({items}, 1) - 1 AS pos, unnest({items}) AS item FROM projects)
        WHERE item IS NOT NULL
    """


_RESULT = """[
    CASE WHEN coalesce(result.id, result.value, result.status, result.created_at, result.updated_at) IS NOT NULL
         THEN result END
]"""

PROJECT_CHILD_TABLES = f"WITH projects AS {CURRENT_PROJECTS} " + " UNION ALL ".join(
    [
        _child_query("bridges", "resource_id", "service"),
        _child_query("tags", "id", "label", "item.association.source_id"),
        _child_query("territories", "id", "name", "item.association.source_id"),
        _child_query("stage_history", "id", "stage_to.name", "item.project_id"),
        _child_query("result_reasons", "id", "title"),
        _child_query("result", "id", "value", items=_RESULT),
    ]
)
